"""Byte-level BPE encoding and decoding, one text at a time."""

from __future__ import annotations

from array import array
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from orderlift.llm.kernels.workers import BoundedCache, to_list_array

# Sentinel greater than any token rank.
NO_RANK = 1 << 23


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a piece as token IDs by merging the leftmost lowest-rank pair until none has a rank.

    Leaf ``i`` of a segment tree holds the rank and position of the pair starting at byte ``i``.
    Each internal node holds the minimum of its children, so the root is the next merge. A merge
    updates three leaves, so a piece of n bytes takes O(n log n) time.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # Linked list of current tokens, indexed by start byte: token end and previous token's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size - 1))

    no_pair = NO_RANK * size
    leaves = [get_rank(piece[i : i + 2], NO_RANK) * size + i for i in range(size - 1)]
    tree = [no_pair] * size + leaves + [no_pair]
    for node in range(size - 1, 0, -1):
        left_min = tree[2 * node]
        right_min = tree[2 * node + 1]
        tree[node] = left_min if left_min < right_min else right_min

    while size and tree[1] < no_pair:
        left = tree[1] % size
        right = ends[left]
        end = ends[left] = ends[right]
        next_pair = no_pair
        if end < size:
            prev_starts[end] = left
            next_pair = get_rank(piece[left : ends[end]], NO_RANK) * size + left
        updates = [(size + right, no_pair), (size + left, next_pair)]
        if left:
            prev = prev_starts[left]
            updates.append(
                (size + prev, get_rank(piece[prev:end], NO_RANK) * size + prev)
            )
        for node, value in updates:
            while node and tree[node] != value:
                tree[node] = value
                if (sibling := tree[node ^ 1]) < value:
                    value = sibling
                node >>= 1

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : ends[start]]])
        start = ends[start]
    return ids


class Codec:
    """BPE encoder and decoder that caches the token IDs of previously seen pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self._split = partial(regex.compile(pattern).findall, concurrent=False)
        self._ids = BoundedCache(
            lambda piece: array("i", merge_pairs(piece.encode(), ranks)).tobytes()
        )
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        packed = (
            b"".join(map(self._ids.__getitem__, self._split(x)))
            for x in texts.to_pylist()
        )
        return to_list_array([np.frombuffer(ids, np.int32) for ids in packed], np.int32)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each ID list to bytes, or to null if it is null or has a null or unknown ID."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0))).astype(
            np.int32
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])
