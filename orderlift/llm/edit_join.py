"""Find lines within a small edit distance of an earlier line, using segment partitioning.

Implements the filter from Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2012). With t edits, one of a
line's t + 1 segments is unchanged, and segment i (zero-based) can be assumed to have at most i
edits before it and t - i after it. The first half of the segments is therefore anchored at the
start of the line and the rest at the end, and a probe's shift is bounded by the nearer end. Lengths
are indexed in bands that share a segment layout, so three edits need 8 keys per line instead of 30.

A line allows one edit per ``chars_per_edit`` characters, up to ``max_edits``, and a pair uses the
threshold of its shorter line. Short lines thus have fewer segments, long enough to be selective.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlift.llm.arrays import with_columns_evaluated_once
from orderlift.llm.execution import skew_aware_join, settle
from orderlift.llm.kernels.edit_distance import places_with_earlier_match

# Number of characters each segment grows by from one length band to the next. Short lines
# use narrower bands because they cannot afford to leave characters unindexed.
SEGMENT_STEP = 4
# Approximate size limits for one slice of a bucket. A task holds two slices at a time.
SLICE_LINES = 2_000
SLICE_CHARS = 8_000_000


def allowed_edits(length: Column, max_edits: int, chars_per_edit: int) -> Column:
    """Return the edit distance threshold for a line of the given length."""
    return F.least((length / chars_per_edit).cast("int"), F.lit(max_edits))


def with_postings(
    lines: DataFrame,
    column: str,
    max_edits: int,
    edit_threshold: Callable[[Column], Column],
    step: int = SEGMENT_STEP,
) -> DataFrame:
    """Add a ``postings`` struct with each line's index buckets (``segments``) and ``probes``.

    ``edit_threshold`` maps a length to its allowed edits and must be non-decreasing. A line with a
    threshold of zero can only have exact duplicates, so it has no postings.
    """
    line, length = F.col(column), F.col("chars")
    wide_band = step * (max_edits + 1)
    narrow_band = min(step, 2) * (max_edits + 1)

    def band_start(n_chars: Column) -> Column:
        return n_chars - n_chars % F.when(
            n_chars < 2 * wide_band, narrow_band
        ).otherwise(wide_band)

    def segment_layout(band: str) -> dict[str, Column]:
        start = F.col(band)
        edits = edit_threshold(
            start + F.when(start < 2 * wide_band, narrow_band).otherwise(wide_band) - 1
        )
        return {
            f"{band}_edits": edits,
            f"{band}_width": (start / (edits + 1)).cast("int"),
        }

    def bucket_keys(band: str, unshifted: bool) -> Column:
        edits = F.col(f"{band}_edits")
        width = F.col(f"{band}_width")
        keys = []
        # Segments alternate between the two ends, so a lower threshold needs only the first keys.
        for segment_no in range(max_edits + 1):
            depth, from_end = divmod(segment_no, 2)
            start = length - (depth + 1) * width if from_end else depth * width
            shifts = [
                shift for shift in range(-depth, depth + 1) if (shift == 0) == unshifted
            ]
            # Empty segments are identical, so they share one bucket.
            index = F.when(width > 0, segment_no)
            keys += [
                F.xxhash64(band, index, line.substr(start + (x + 1), width))
                for x in shifts
            ]
        n_keys = edits + 1 if unshifted else F.shiftright(edits * edits, 1)
        return F.slice(F.array(*keys).cast("array<long>"), 1, n_keys)

    segments = F.array_distinct(bucket_keys("own", True))
    needs_shorter_band = (F.col("shorter") < F.col("own")) & (
        F.col("shorter_edits") > 0
    )
    shorter_band_probes = F.concat(
        bucket_keys("shorter", True), bucket_keys("shorter", False)
    )
    shorter_band_probes = F.when(needs_shorter_band, shorter_band_probes).otherwise(
        F.array()
    )
    probes = F.concat(bucket_keys("own", False), shorter_band_probes)
    postings = F.struct(segments.alias("segments"), probes.alias("probes"))
    # Computing the length scans the whole line, so do it once in a separate projection.
    with_bands = lines.withColumn("chars", F.length(line)).withColumns(
        {
            "own": band_start(length),
            "shorter": band_start(F.greatest(length - max_edits, F.lit(0))),
        }
    )
    with_layouts = with_bands.withColumns(
        segment_layout("own") | segment_layout("shorter")
    )
    return with_layouts.select(
        *lines.columns, F.when(edit_threshold(length) > 0, postings).alias("postings")
    )


def find_candidate_buckets(lines: DataFrame) -> DataFrame:
    """Return one row per line and ``bucket`` of its ``postings`` that contains a candidate match.

    ``lines`` must be materialized and have a unique ``entry`` id, the only column shuffled with the
    postings. ``indexed`` is true for a segment and false for a probe.
    """
    segments = F.col("postings.segments")
    probes = F.col("postings.probes")
    exploded_buckets = F.posexplode(F.array_union(segments, probes)).alias(
        "position", "bucket"
    )
    postings = lines.select(
        "entry", F.size(segments).alias("n_segments"), exploded_buckets
    ).select(
        "entry", "bucket", (F.col("position") < F.col("n_segments")).alias("indexed")
    )
    is_shared = (F.count("*") > 1) & F.bool_or("indexed")
    shared_buckets = (
        postings.groupBy("bucket").agg(is_shared.alias("is_shared")).filter("is_shared")
    )
    candidates = skew_aware_join(
        postings,
        shared_buckets.select("bucket"),
        ["bucket"],
        "left_semi",
        spread_by="entry",
    )
    return candidates.join(lines.drop("postings"), "entry").drop("entry")


def find_near_duplicate_lines(
    candidates: DataFrame, max_edits: int, chars_per_edit: int
) -> DataFrame:
    """Return the ``place`` of each ``line`` within the threshold of an earlier line in its bucket.

    ``candidates`` holds materialized rows from ``find_candidate_buckets`` with their text. A bucket
    larger than one slice is first re-indexed on the substring in which its lines differ. Buckets
    that are still too large are compared in tiles of two slices, which is exact. Pairs are never
    materialized, and a line's search within a tile stops at its first match. The result may contain
    duplicate ``place`` values.
    """
    sliced = _with_slice_counts(candidates)
    if sliced is None:
        tiled = candidates.withColumn("tile", F.col("bucket"))
    else:
        rebucketed = _split_skewed_buckets(
            settle(sliced.filter(F.col("slices") > 1)), max_edits, chars_per_edit
        )
        candidates = settle(
            sliced.filter(F.col("slices") == 1).drop("slices").unionByName(rebucketed)
        )
        tiled = _replicate_to_tiles(
            _with_slice_counts(candidates) or candidates.withColumn("slices", F.lit(1))
        )
    sorted_tiles = tiled.repartition("tile").sortWithinPartitions("tile", "place")
    schema = candidates.select("place").schema
    verify = partial(
        places_with_earlier_match, max_edits=max_edits, chars_per_edit=chars_per_edit
    )
    return sorted_tiles.select("tile", "place", "indexed", "line").mapInArrow(
        verify, schema
    )


def _with_slice_counts(candidates: DataFrame) -> DataFrame | None:
    """Add the number of ``slices`` each row's bucket needs, or return None if all fit in one."""
    load_factor = F.greatest(
        F.count("*") / SLICE_LINES, F.sum(F.length("line")) / SLICE_CHARS
    )
    slice_counts = candidates.groupBy("bucket").agg(
        F.least(F.ceil(load_factor), F.count("*")).alias("slices")
    )
    skewed_buckets = settle(slice_counts.filter(F.col("slices") > 1))
    if skewed_buckets.isEmpty():
        return None
    return skew_aware_join(
        candidates, skewed_buckets, ["bucket"], "left", spread_by="place"
    ).fillna({"slices": 1})


def _split_skewed_buckets(
    skewed_rows: DataFrame, max_edits: int, chars_per_edit: int = 1
) -> DataFrame:
    """Split buckets by re-segmenting their lines after stripping the common prefix and suffix.

    Templated lines fall into the same bucket but differ in their variable part. The common prefix
    of the lexicographically smallest and largest lines is shared by every line in the bucket.
    """
    line = F.col("line")
    reversed_line = F.reverse("line")
    bucket_stats = skewed_rows.groupBy("bucket").agg(
        _common_prefix_length(F.min(line), F.max(line)).alias("head"),
        _common_prefix_length(F.min(reversed_line), F.max(reversed_line)).alias("tail"),
        F.min(F.length(line)).alias("shortest"),
        allowed_edits(F.max(F.length(line)), max_edits, chars_per_edit).alias("edits"),
    )
    with_stats = skew_aware_join(
        skewed_rows, bucket_stats, ["bucket"], spread_by="place"
    )
    affix_length = F.least(F.col("head") + F.col("tail"), F.col("shortest"))
    stripped = with_columns_evaluated_once(
        with_stats, core=line.substr(F.col("head") + 1, F.length(line) - affix_length)
    )
    reindexed = with_postings(
        stripped, "core", max_edits, lambda _: F.col("edits"), step=1
    )
    sub_bucket_keys = [
        F.transform(f"postings.{field}", lambda key: F.xxhash64("bucket", key)).alias(
            field
        )
        for field in ("segments", "probes")
    ]
    postings = reindexed.select(
        "place", "line", F.struct(*sub_bucket_keys).alias("postings")
    )
    return find_candidate_buckets(
        settle(postings.withColumn("entry", F.monotonically_increasing_id()))
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two strings, using binary search."""

    def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
        next_length = prefix_length + F.pow(2, exponent).cast("int")
        is_match = (next_length <= F.length(left)) & (
            F.left(left, next_length) == F.left(right, next_length)
        )
        return F.when(is_match, next_length).otherwise(prefix_length)

    return F.aggregate(F.sequence(F.lit(30), F.lit(0)), F.lit(0), extend_prefix)


def _replicate_to_tiles(candidates: DataFrame) -> DataFrame:
    """Replicate each row to the tiles that pair its slice with every slice of its bucket."""
    slice_id = F.pmod(F.xxhash64("place"), F.col("slices"))
    replicated = candidates.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    tile = F.array("bucket", F.least(slice_id, "other"), F.greatest(slice_id, "other"))
    return replicated.withColumn("tile", tile)
