"""Pack documents into fixed-length training sequences, splitting only oversized documents.

Uses best-fit packing from Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024).
Packing runs hierarchically over bounded groups, so a task holds only one group's lengths at a time.
"""

from __future__ import annotations

import math
from functools import reduce
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlift.llm.documents import PassthroughColumns, text_or_empty
from orderlift.llm.execution import make_batched_udf, settle
from orderlift.llm.kernels.best_fit import PLACEMENT_SCHEMA, pack_group
from orderlift.llm.kernels.pieces import ID_BYTES, ChunkingTokenizer
from orderlift.llm.kernels.workers import WorkerSingleton, to_list_array

SEQUENCE_TOKENS = 2048


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of ``capacity`` tokens.

    The last chunk may be shorter. Each chunk has a ``doc_id``, a chunk index ``piece``, a ``start``
    offset in the document, a ``length``, and token ``ids`` encoded as little-endian uint32. Null or
    empty text yields one chunk containing only ``end_id``. Duplicate rows yield duplicate chunks.
    ``tokenizer_path`` points to a ``tokenizers`` library file, which is only read on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = WorkerSingleton(
        docs.sparkSession, ChunkingTokenizer, tokenizer_json, end_id, capacity
    )
    tokenize_udf = make_batched_udf(
        lambda texts: tokenizer.get().cut(texts), "array<binary>"
    )
    chunks_df = docs.select(
        "doc_id", F.posexplode(tokenize_udf(text_or_empty())).alias("piece", "ids")
    )
    return chunks_df.select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    *,
    min_fill_ratio: float = 0.99,
    group_size: int = 65_536,
    fan_in: int = 8,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, contiguous from 0 in each sequence.

    Chunks are hash-partitioned into groups of about ``group_size``, and each group is packed by
    ``length`` using best-fit decreasing. Bins that reach ``min_fill_ratio`` are closed. Open bins
    become items at the next level, which merges ``fan_in`` groups, until one group remains. Each
    group promotes at most its ``group_size / fan_in`` emptiest bins and closes the rest as they are.

    Every row is placed, including duplicates, except that rows whose length is null or outside 1 to
    ``capacity`` get nulls. Ties in length are broken by input order, so the result depends on the
    input partitioning. Placements are materialized so that task retries cannot change them.
    """
    if fan_in < 2 or group_size < fan_in:
        raise ValueError("fan_in must be at least 2 and at most group_size")
    passthrough = PassthroughColumns(chunks, ("length",))
    indexed_df = settle(
        passthrough.rows.withColumn("item", F.monotonically_increasing_id())
    )
    num_groups = max(math.ceil(indexed_df.count() / group_size), 1)
    fill_threshold = math.ceil(min_fill_ratio * capacity)
    max_open_bins = group_size // fan_in

    def pack_level(items_df: DataFrame) -> DataFrame:
        grouped = items_df.toDF("group", "item", "size").groupBy("group")
        return settle(
            grouped.applyInArrow(
                lambda group: pack_group(
                    group, capacity, fill_threshold, max_open_bins
                ),
                PLACEMENT_SCHEMA,
            )
        )

    # Hash partitioning mixes long and short chunks regardless of the input sort order.
    leaf_items_df = indexed_df.filter(F.col("length").between(1, capacity)).select(
        F.pmod(F.xxhash64("item"), F.lit(num_groups)),
        "item",
        F.col("length").cast("long"),
    )
    levels = [pack_level(leaf_items_df)]
    while num_groups > 1:
        open_bins_df = levels[-1].filter(
            F.col("is_open") & (F.col("item") == F.col("bin"))
        )
        levels.append(
            pack_level(
                open_bins_df.select(F.floor(F.col("group") / fan_in), "bin", "fill")
            )
        )
        num_groups = math.ceil(num_groups / fan_in)

    placements_df = reduce(
        _propagate_placements,
        [level.select("item", "bin", "offset") for level in levels[::-1]],
    )
    packed_df = indexed_df.join(placements_df, "item", "left")
    return passthrough.restore(
        packed_df, sequence_id=F.col("bin"), offset=F.col("offset")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with token ``ids``, chunk ``doc_ids`` and ``offsets``."""
    concat_ids_udf = make_batched_udf(
        lambda batch: to_list_array(
            [np.frombuffer(b"".join(buffers), "<u4") for buffers in batch.to_pylist()],
            np.int32,
        ),
        "array<int>",
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences_df = (
        packed_chunks.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_chunks)
    )
    return sequences_df.select(
        "sequence_id",
        concat_ids_udf(F.col("parts.ids")).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _propagate_placements(upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Resolve final bins and offsets for a level's items from the placements of its promoted bins."""
    joined_df = lower.join(upper.toDF("bin", "final_bin", "shift"), "bin", "left")
    return joined_df.select(
        "item",
        F.coalesce("final_bin", "bin").alias("bin"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
