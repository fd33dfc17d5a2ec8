"""Find all pairs of 64-bit fingerprints within a Hamming distance, using multi-index hashing.

Implements the method from Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with
Multi-Index Hashing" (CVPR 2012). Fingerprints that differ in at most d bits differ in at most
d // 2 bits in one of their halves. Each half is therefore indexed as a hash table, which a
fingerprint probes at every value in the Hamming ball of that radius around its own half. Skewed
buckets are not compared pairwise: they are split recursively in the same way on the bits not yet
fixed by the bucket key, until no bucket exceeds the size limit.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlift.llm.execution import skew_aware_join, settle

FINGERPRINT_BITS = 64
# Maximum number of fingerprints that a single probe is compared with.
MAX_BUCKET = 256

# Bucket key: the offset of the free bits and the value of all other bits.
_BUCKET_COLUMNS = ["free_from", "fixed_bits"]


def find_close_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return all (``high``, ``low``) pairs of distinct ``fingerprint`` values within the distance.

    The result may contain duplicate pairs. Each fingerprint generates about 34 probes for a
    distance of 2 or 3, and about 530 for 4 or 5.
    """
    entries = probes = fingerprints.select(
        "fingerprint", F.col("fingerprint").alias("target"), F.lit(0).alias("free_from")
    )
    pair_dfs, width = [], FINGERPRINT_BITS
    while True:
        width //= 2
        entries = _bucket_by_half(entries, width, 0)
        probes = _bucket_by_half(probes, width, max_distance)
        bucket_sizes = entries.groupBy(_BUCKET_COLUMNS).count()
        skewed_buckets = settle(
            bucket_sizes.filter(F.col("count") > MAX_BUCKET).select(_BUCKET_COLUMNS)
        )
        if skewed_buckets.isEmpty():
            return reduce(
                DataFrame.union,
                pair_dfs,
                _verify_candidates(probes, entries, max_distance),
            )
        probes, unskewed_probes = _split_by_buckets(probes, skewed_buckets)
        entries, unskewed_entries = _split_by_buckets(entries, skewed_buckets)
        pair_dfs.append(
            _verify_candidates(unskewed_probes, unskewed_entries, max_distance)
        )


def _bucket_by_half(rows: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Assign each row to buckets for both halves of its free bits, each ``width`` bits wide.

    ``target`` is the fingerprint with all bit flips so far applied. Up to half of the remaining
    distance is used for further flips in the half being fixed.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range(max_distance // 2 + 1)
        for bits in combinations(range(width), n_flips)
    ]
    expanded = rows.withColumn("side", F.explode(F.lit([0, width]))).withColumn(
        "flip", F.explode(F.lit(flip_masks).cast("array<long>"))
    )
    used_distance = _hamming_distance(F.col("fingerprint"), F.col("target"))
    flipped = F.col("target").bitwiseXOR(F.expr("shiftleft(flip, free_from + side)"))
    # Break symmetry: only the fingerprint that is larger where a pair first differs needs to probe.
    is_canonical_direction = (used_distance > 0) | (flipped <= F.col("target"))
    bucketed = expanded.filter(
        (used_distance + 2 * F.bit_count("flip") <= max_distance)
        & is_canonical_direction
    ).select(
        "fingerprint",
        flipped.alias("target"),
        (F.col("free_from") + width - F.col("side")).alias("free_from"),
    )
    free_bits_mask = F.expr(f"shiftleft({(1 << width) - 1}L, free_from)")
    return bucketed.withColumn(
        "fixed_bits", F.col("target").bitwiseAND(F.bitwise_not(free_bits_mask))
    )


def _split_by_buckets(
    rows: DataFrame, buckets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that belong to the given buckets and those that do not."""
    matched = skew_aware_join(
        rows, buckets, _BUCKET_COLUMNS, "left_semi", spread_by="fingerprint"
    )
    return settle(matched), skew_aware_join(
        rows, buckets, _BUCKET_COLUMNS, "left_anti", spread_by="fingerprint"
    )


def _verify_candidates(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    index_df = entries.select(*_BUCKET_COLUMNS, F.col("fingerprint").alias("other"))
    candidates = skew_aware_join(
        probes.drop("target"), index_df, _BUCKET_COLUMNS, spread_by="fingerprint"
    )
    pair = F.col("fingerprint"), F.col("other")
    close_pairs = candidates.filter(_hamming_distance(*pair).between(1, max_distance))
    return close_pairs.select(
        F.greatest(*pair).alias("high"), F.least(*pair).alias("low")
    )


def _hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))
