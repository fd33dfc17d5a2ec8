"""Sparse document features: structural statistics, hashed metadata and a hashed bag of words."""

from __future__ import annotations

import string
from zlib import crc32

import numpy as np
import pyarrow as pa

from orderlift.llm.kernels.workers import to_list_array

FEATURES_TYPE = "struct<slots array<int>, values array<float>>"

_STRUCTURE_SLOTS = 16
_METADATA_SLOTS = 1 << 10
_WORD_SLOTS = 1 << 14
NUM_FEATURE_SLOTS = _STRUCTURE_SLOTS + _METADATA_SLOTS + _WORD_SLOTS

_SENTENCE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = [
    list(characters.encode())
    for characters in (
        string.ascii_uppercase,
        string.digits,
        _SENTENCE_PUNCTUATION,
        "!?",
        "".join(sorted(set(string.punctuation) - set(_SENTENCE_PUNCTUATION + "!?"))),
    )
]


def features(rows: pa.StructArray) -> pa.StructArray:
    """Build a sparse vector (``slots``, ``values``) from each ``text`` and its ``metadata``."""
    texts = rows.field("text").cast(pa.binary()).to_pylist()
    vectors = list(
        map(_build_feature_vector, texts, rows.field("metadata").to_pylist())
    )
    slots = to_list_array([slots for slots, _ in vectors], np.int32)
    values = to_list_array([values for _, values in vectors], np.float32)
    return pa.StructArray.from_arrays([slots, values], ["slots", "values"])


def _build_feature_vector(
    text: bytes, metadata: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    word_hashes = np.fromiter(map(crc32, text.lower().split()), np.int64)
    word_slots, counts = np.unique(word_hashes % _WORD_SLOTS, return_counts=True)
    tag_slots = sorted(
        {_STRUCTURE_SLOTS + crc32(tag.encode()) % _METADATA_SLOTS for tag in metadata}
    )
    structure = _compute_structure_features(text, word_hashes)
    slots = np.append(
        [*range(len(structure)), *tag_slots],
        word_slots + NUM_FEATURE_SLOTS - _WORD_SLOTS,
    )
    # Square-root scaling spreads out small ratios and gives the word features unit L2 norm.
    ratios = np.append(
        np.minimum(structure + [0.1] * len(tag_slots), 1),
        counts / max(len(word_hashes), 1),
    )
    return slots, np.sqrt(ratios)


def _compute_structure_features(text: bytes, word_hashes: np.ndarray) -> list[float]:
    """Return structural ratios and scaled lengths, mostly in the range 0 to 1."""
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    n_bytes, n_words, n_lines = (
        max(len(parts), 1) for parts in (text, word_hashes, lines)
    )
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    trigrams = np.sort(
        word_hashes[:-2] + (word_hashes[1:-1] << 15) + (word_hashes[2:] << 30)
    )
    return [
        *(byte_counts[byte_class].sum() / n_bytes for byte_class in _BYTE_CLASSES),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / n_words,
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(not line.endswith((b".", b"!", b"?")) for line in lines) / n_lines,
        len(lines) / n_words,
        len(text) / n_words / 20,
        np.log(n_words) / 15,
        float(not lines),
    ]
