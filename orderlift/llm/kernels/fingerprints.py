"""Per-text SimHash fingerprints and union-find contraction of blocks of edges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, chain, repeat

import numpy as np
import pyarrow as pa
import xxhash

SEED = 42
# Per-bit counts within a chunk of shingles must fit in 16 bits.
_CHUNK_SHINGLES = 50_000


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Int64Array:
    """Return each text's 64-bit SimHash as a signed integer."""
    encoded = texts.cast(pa.binary()).to_pylist()
    packed = b"".join(_simhash(text, shingle_words) for text in encoded)
    return pa.array(np.frombuffer(packed, np.int64))


def _simhash(text: bytes, shingle_words: int) -> bytes:
    # On bytes, lower() and split() only recognize ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _CHUNK_SHINGLES):
        bits = np.unpackbits(hashes[start : start + _CHUNK_SHINGLES].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def contract_to_stars(
    batches: Iterable[pa.RecordBatch], edges_per_block: int
) -> Iterator[pa.RecordBatch]:
    """Contract each block of edges so that nodes link to the smallest node in their component."""
    edges = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    for block in batched(edges, edges_per_block):
        parents: dict[int, int] = {}
        for edge in block:
            low, high = sorted(_find_root(parents, node) for node in edge)
            if low != high:
                parents[high] = low
        nodes = list(parents)
        roots = [_find_root(parents, node) for node in nodes]
        yield pa.record_batch(
            [pa.array(x, pa.int64()) for x in (nodes, roots)], ["high", "low"]
        )


def _find_root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
