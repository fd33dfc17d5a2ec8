"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Words are lowercased (ASCII only) and grouped into shingles, keeping duplicates; a text shorter than
one shingle is treated as a single shingle. A fingerprint bit is set if it is set in more than half
of the shingles' XXH64 hashes. A text with no words has fingerprint 0, which is matched like any
other. Fingerprints are deduplicated before the search, so exact copies contribute only one row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlift.llm.documents import PassthroughColumns, document_key, text_or_empty
from orderlift.llm.execution import make_batched_udf, skew_aware_join, settle
from orderlift.llm.hamming import find_close_pairs
from orderlift.llm.kernels.fingerprints import compute_fingerprints, contract_to_stars
from orderlift.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Number of edges a task contracts in memory at once, to reduce passes over the full edge list.
BLOCK_LINKS = 500_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a signed long) and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. The component
    id is the smallest ``doc_id`` in the connected component, and is null only if all its ids are
    null. Duplicate rows are preserved, and sharing an id does not connect two rows.
    """
    fingerprints = _compute_document_fingerprints(docs, shingle_words)
    representatives = _find_group_representatives(fingerprints, max_distance)
    grouped = skew_aware_join(
        fingerprints, representatives, ["fingerprint"], spread_by="row"
    )
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    representatives = _find_group_representatives(
        _compute_document_fingerprints(docs, shingle_words), max_distance
    )
    retained_keys = representatives.filter(F.col("first") == F.col("leader")).select(
        F.col("first").alias("key")
    )
    passthrough = PassthroughColumns(docs)
    unique_docs = passthrough.rows.withColumn("key", document_key()).dropDuplicates(
        ["key"]
    )
    return passthrough.restore(unique_docs.join(retained_keys, "key", "left_semi"))


def _compute_document_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash_udf = make_batched_udf(
        lambda texts: compute_fingerprints(texts, shingle_words), "long"
    )
    fingerprints = docs.select(
        document_key().alias("key"), simhash_udf(text_or_empty()).alias("fingerprint")
    )
    return settle(fingerprints.withColumn("row", F.monotonically_increasing_id()))


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each fingerprint's minimum document key (``first``) and its group's (``leader``)."""
    distinct = settle(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    components = _find_components(settle(find_close_pairs(distinct, max_distance)))
    connected = settle(
        distinct.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    representatives = connected.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = skew_aware_join(
        connected, representatives, ["component"], spread_by="fingerprint"
    )
    all_fingerprints = distinct.join(
        assignments.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return all_fingerprints.withColumn("leader", F.coalesce("leader", "first"))


def _find_components(edges: DataFrame) -> DataFrame:
    block_size = BLOCK_LINKS
    edge_blocks = edges.coalesce(max(math.ceil(edges.count() / block_size), 1))
    star_edges = edge_blocks.mapInArrow(
        lambda batches: contract_to_stars(batches, block_size), "high long, low long"
    )
    return connected_components(star_edges, "high", "low")
