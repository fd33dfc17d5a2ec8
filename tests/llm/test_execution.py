"""Test that the shared joins preserve all rows and spread hot keys across partitions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlift.llm.documents import document_key
from orderlift.llm.execution import settle, join_document_results


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_id", ["-1", "NULL"])
def test_hot_key_is_spread_across_partitions(spark, hot_id):
    docs = spark.range(0, 3000, 1, 24).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id",
        "if(id % 3 = 0, 'again', string(id)) AS text",
    )
    keyed_docs = docs.withColumn("key", document_key())
    doc_results = (
        keyed_docs.filter("text <> '1'")
        .select("key", F.col("text").alias("found"))
        .distinct()
    )
    joined = join_document_results(keyed_docs, settle(doc_results)).withColumn(
        "task", F.spark_partition_id()
    )
    result = joined.collect()
    assert len(result) == 3000
    assert all(row.found == (None if row.text == "1" else row.text) for row in result)
    assert (
        max(Counter(row.task for row in result if row.text == "again").values()) < 500
    )
