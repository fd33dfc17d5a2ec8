"""Candidate verification for an edit-distance join, one bounded tile of lines at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import attrgetter
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_LETTER_CLASSES = 64
_ROWS_PER_BATCH = 10_000


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance, in code points, is at most ``max_edits``.

    Uses the banded form of Myers' bit-vector algorithm from Hyyrö, "A Bit-Vector Algorithm for
    Computing Levenshtein and Damerau Edit Distances" (2003). Each bit represents a diagonal within
    ``max_edits`` of the main one. The distance is tracked along the diagonal ending in the last
    cell, where it never decreases, so most pairs are rejected after a few steps.
    """
    distance = abs(len(left) - len(right))
    if distance > max_edits:
        return False
    # Strip the common prefix and suffix, which do not affect the distance.
    for _ in range(2):
        prefix_len = len(commonprefix([left, right]))
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]

    band_mask = (1 << (2 * max_edits + 1)) - 1
    last_diagonal = 1 << (max_edits + len(left) - len(right))
    # As in the paper, vp/vn and hp/hn mark positive/negative vertical and horizontal deltas,
    # and d0 marks zero diagonal deltas.
    vn = (1 << max_edits) - 1
    vp = band_mask ^ vn
    for column, char in enumerate(right):
        top_row = column - max_edits
        window = enumerate(
            left[max(top_row, 0) : column + max_edits + 1], max(-top_row, 0)
        )
        match_mask = sum(1 << bit for bit, left_char in window if left_char == char)
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        distance += not d0 & last_diagonal
        if distance > max_edits:
            return False
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
        vn = d0 >> 1 & hp
    return True


class _BucketMember(NamedTuple):
    tile: object
    indexed: bool
    line: str
    place: pa.Scalar


def places_with_earlier_match(
    batches: Iterable[pa.RecordBatch], max_edits: int, chars_per_edit: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``place`` of each line that is a near-duplicate of an earlier line in its tile.

    Input rows must be sorted by ``tile`` and ``place``.
    """
    members = chain.from_iterable(map(_iter_members, batches))
    tiles = (list(tile) for _, tile in groupby(members, attrgetter("tile")))
    matches = (_find_matches_in_tile(tile, max_edits, chars_per_edit) for tile in tiles)
    for chunk in batched(chain.from_iterable(matches), _ROWS_PER_BATCH):
        yield pa.record_batch({"place": pa.concat_arrays(chunk)})


def _iter_members(batch: pa.RecordBatch) -> Iterator[_BucketMember]:
    columns = (batch[name].to_pylist() for name in ("tile", "indexed", "line"))
    return map(_BucketMember, *columns, batch["place"])


def _find_matches_in_tile(
    members: list[_BucketMember], max_edits: int, chars_per_edit: int
) -> Iterator[pa.Array]:
    _, indexed_flags, lines, places = zip(*members)
    indexed_mask = np.array(indexed_flags)
    histograms = np.array([_build_char_histogram(line) for line in lines], np.int32)
    budgets = [min(len(line) // chars_per_edit, max_edits) for line in lines]
    for i in range(1, len(members)):
        is_similar = (
            np.abs(histograms[:i] - histograms[i]).sum(axis=1) <= 2 * budgets[i]
        )
        (candidates,) = (
            is_similar if indexed_flags[i] else is_similar & indexed_mask[:i]
        ).nonzero()
        if any(
            is_within_edit_distance(lines[j], lines[i], min(budgets[j], budgets[i]))
            for j in candidates[::-1]
        ):
            yield pa.repeat(places[i], 1)


def _build_char_histogram(line: str) -> np.ndarray:
    """Return a line's bucketed character counts, followed by its length.

    A single edit changes this vector by at most 2 in L1 distance.
    """
    buckets = np.frombuffer(line.encode("utf-32-le"), "<u4") % _LETTER_CLASSES
    counts = np.bincount(buckets, minlength=_LETTER_CLASSES + 1)
    counts[-1] = len(line)
    return counts
