"""Segment a text into normalized, hashed units and remove duplicate spans."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

# A span is packed into a long: start offset in the high 32 bits, end offset in the low 32 bits.
_HALF_BITS = 32
_PASSAGE_FIELDS = ("word", "high", "low")
_UNIT_FIELDS = ("span", "high", "low", "anchor", "anchor_uses")
_PUNCTUATION = string.punctuation.encode()

PASSAGES_TYPE = f"array<struct<{' long, '.join(_PASSAGE_FIELDS)} long>>"
UNITS_TYPE = f"array<struct<{' long, '.join(_UNIT_FIELDS)} long>>"
REMOVAL_RESULT_TYPE = "struct<text string, spans array<struct<start int, end int>>>"


class _HashedWords:
    """Hashes of a text's normalized words, with each word's offsets in the original text."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.starts, self.ends = _word_offsets(text)

    @cached_property
    def hashes(self) -> np.ndarray:
        return _hash_words(self.text)

    def hashed(self, ranges: Collection[tuple[int, int]]) -> np.ndarray:
        """Return one row per word range: its packed span and both halves of its 128-bit digest."""
        word_hashes = memoryview(self.hashes)
        digests = b"".join(
            [xxhash.xxh3_128_digest(word_hashes[a:b]) for a, b in ranges]
        )
        start, stop = np.array(list(ranges), np.int64).reshape(-1, 2).T
        digest_halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
        return np.column_stack([self.spans(start, stop), digest_halves])

    def spans(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return self.starts[start] << _HALF_BITS | self.ends[stop - 1]

    def passages_in(self, spans: np.ndarray, passage_words: int) -> np.ndarray:
        """Return the index of the first word of each passage contained in one of the spans."""
        bounds = self.starts.searchsorted(np.divmod(spans, 1 << _HALF_BITS)).T.tolist()
        return np.concatenate(
            [np.arange(start, stop - passage_words + 1) for start, stop in bounds]
        )


@dataclass(frozen=True)
class TextSegmenter:
    """Split text into delimited segments and runs of overlapping passages that share an anchor."""

    separator: str
    min_words: int
    passage_words: int | None

    def of_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return the units of each text.

        ``anchor_uses`` is the number of times a run's anchor occurs in its text, or 0 for units
        that are not runs.
        """
        results = []
        for text in texts.to_pylist():
            words = _HashedWords(text)
            units = dict.fromkeys(self._separated(text, words), (0, 0)) | self._runs(
                words
            )
            anchors = np.array(list(units.values()), np.int64).reshape(-1, 2)
            results.append(np.hstack([words.hashed(units), anchors]))
        return _to_struct_list_array(results, _UNIT_FIELDS)

    def passages(self, rows: pa.StructArray) -> pa.ListArray:
        """Return the individual passages of each ``text`` contained in its ``contested`` spans.

        Passages have a fixed length, so each is identified by the index of its first ``word``, and
        its digest can be computed as two weighted sums of word hashes with fixed odd weights.
        """
        results, passage_words = [], self.passage_words
        weights = (
            _hash_words(" ".join(map(str, range(2 * passage_words)))).reshape(
                2, passage_words
            )
            | 1
        )
        for text, spans in zip(rows.field("text").to_pylist(), rows.field("contested")):
            words = _HashedWords(text)
            passage_starts = words.passages_in(spans.values.to_numpy(), passage_words)
            digests = (
                sliding_window_view(words.hashes, passage_words)[passage_starts]
                @ weights.T
            )
            results.append(np.column_stack([passage_starts, digests]))
        return _to_struct_list_array(results, _PASSAGE_FIELDS)

    def _separated(self, text: str, words: _HashedWords) -> list[tuple[int, int]]:
        separator_offsets = [
            match.start() for match in re.finditer(self.separator, text)
        ]
        boundaries = words.starts.searchsorted(
            [0, *separator_offsets, len(text)]
        ).tolist()
        return [(a, b) for a, b in pairwise(boundaries) if b - a >= self.min_words]

    def _runs(self, words: _HashedWords) -> dict[tuple[int, int], tuple[int, int]]:
        """Group consecutive passages by anchor, mapping each word range to (anchor, count).

        A passage's anchor is its minimizer: the smallest hash among its word n-grams, where n is
        two fifths of the passage length.
        """
        if self.passage_words is None or len(words.hashes) < self.passage_words:
            return {}
        n_passages = len(words.hashes) - self.passage_words + 1
        ngram_size = max(self.passage_words * 2 // 5, 1)
        prefix_sums = np.append(0, np.cumsum(words.hashes))
        ngram_hashes = prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
        anchors = sliding_window_view(ngram_hashes, n_passages).min(axis=0)
        boundaries = [
            0,
            *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(),
            n_passages,
        ]
        anchors = anchors[boundaries[:-1]]
        sorted_hashes = np.sort(ngram_hashes)
        counts = sorted_hashes.searchsorted(
            anchors, "right"
        ) - sorted_hashes.searchsorted(anchors)
        ranges = (
            (start, stop + self.passage_words - 1)
            for start, stop in pairwise(boundaries)
        )
        return dict(zip(ranges, zip(anchors.tolist(), counts.tolist())))


def cut_units(rows: pa.StructArray, passage_words: int | None = None) -> pa.StructArray:
    """Remove the duplicates listed in ``found`` from each ``text``.

    Returns the remaining text and the merged removed spans, or null if there are no duplicates.
    Duplicates are the ``spans`` plus, when ``passage_words`` is set, the passages within the
    ``contested`` spans whose first word is not listed in ``staying``.
    """
    results = [
        (
            None
            if text is None
            else _remove_spans(
                text, _find_duplicate_spans(text, duplicates, passage_words)
            )
        )
        for text, duplicates in zip(rows.field("text").to_pylist(), rows.field("found"))
    ]
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return pa.array(
        results, pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
    )


def _find_duplicate_spans(
    text: str, duplicates: pa.StructScalar, passage_words: int | None
) -> np.ndarray:
    spans = duplicates["spans"].values.to_numpy()
    if passage_words is None or not len(duplicates["contested"]):
        return spans
    words = _HashedWords(text)
    candidate_starts = words.passages_in(
        duplicates["contested"].values.to_numpy(), passage_words
    )
    duplicate_starts = candidate_starts[
        ~np.isin(candidate_starts, duplicates["staying"].values.to_numpy())
    ]
    return np.append(
        spans, words.spans(duplicate_starts, duplicate_starts + passage_words)
    )


def _remove_spans(text: str, spans: np.ndarray) -> dict | None:
    if not len(spans):
        return None
    starts, ends = np.sort(np.divmod(spans, 1 << _HALF_BITS))
    has_gap = starts[1:] > ends[:-1]
    starts, ends = (
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    )
    remaining_text = "".join(
        text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])
    )
    return {"text": remaining_text, "spans": list(zip(starts, ends))}


def _to_struct_list_array(
    matrices: list[np.ndarray], field_names: tuple[str, ...]
) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, matrices)], dtype=np.int32)
    rows = np.vstack([np.empty((0, len(field_names)), np.int64), *matrices])
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(rows.T), field_names)
    )


def _hash_words(text: str) -> np.ndarray:
    words = unicodedata.normalize("NFC", text).casefold().encode().split()
    stripped_words = map(bytes.strip, words, repeat(_PUNCTUATION))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, stripped_words), np.uint64).view(
        np.int64
    )


def _word_offsets(text: str) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    is_space = (code_points == ord(" ")) | (
        (code_points >= ord("\t")) & (code_points <= ord("\r"))
    )
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[::2], boundaries[1::2]
