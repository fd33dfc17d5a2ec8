"""Find and replace text spans in near-linear time using built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlift.llm.arrays import bind_once, prefix_scan

_CODE_POINT_BYTES = 4
# The UTF-32 decoder strips a leading byte order mark, so prepend one to preserve any in the text.
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def matches(text: Column, pattern: str, base_offset: Column | int = 0) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each leftmost, non-overlapping regex match.

    Offsets are shifted by ``base_offset``. The pattern must not match the empty string.
    """

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_scan(
            F.zip_with(gaps, values, lambda gap, x: F.length(gap) + F.length(x))
        )
        return F.zip_with(values, ends, build_span)

    def build_span(value: Column, end: Column) -> Column:
        start = base_offset + end - F.length(value)
        return F.struct(
            start.alias("start"), (base_offset + end).alias("end"), value.alias("value")
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def extract_gaps(text: Column, spans: Column) -> Column:
    """Return the ``start`` and ``value`` of the text before each span and after the last one.

    Spans must be sorted by start and may overlap. The text is sliced as UTF-32 for constant-time
    offset lookup; with UTF-8, every slice would scan from the start of the string.
    """
    starts = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    ends = F.array_append(spans["start"], F.length(text))

    def slice_gaps(encoded: Column) -> Column:
        def build_gap(start: Column, end: Column) -> Column:
            n_bytes = F.greatest(end - start, F.lit(0)) * _CODE_POINT_BYTES
            gap_bytes = F.concat(
                F.lit(_BYTE_ORDER_MARK),
                encoded.substr(start * _CODE_POINT_BYTES + 1, n_bytes),
            )
            return F.struct(
                start.alias("start"), F.decode(gap_bytes, "UTF-32").alias("value")
            )

        return F.zip_with(starts, ends, build_gap)

    return bind_once(F.encode(text, "UTF-32"), slice_gaps)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its ``replacement``. Spans must be sorted by start."""
    parts = F.zip_with(
        extract_gaps(text, spans),
        spans,
        lambda gap, x: F.concat_ws("", gap["value"], x["replacement"]),
    )
    return F.concat_ws("", parts)
