"""Best-fit-decreasing bin packing for one bounded group of items."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa

PLACEMENT_SCHEMA = (
    "group long, item long, bin long, offset long, fill long, is_open boolean"
)


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the fullest bin that can hold it.

    Returns each item's bin, identified by the index of the bin's first item, and its offset in it.
    """
    bins_by_free_space = defaultdict(list)
    # Bit r is set while some bin has exactly r units of free space.
    free_space_mask = 0
    bins, offsets = [], []
    for item, size in enumerate(sizes):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bins, offsets


def pack_group(
    items: pa.Table, capacity: int, full_from: int, most_open: int
) -> pa.Table:
    """Pack a group's items, marking up to ``most_open`` of the emptiest underfull bins as open."""
    items = items.sort_by([("size", "descending"), ("item", "ascending")])
    sizes = items["size"].to_numpy()
    bins, offsets = best_fit(sizes.tolist(), capacity)
    fills = np.bincount(bins, sizes).astype(np.int64)
    underfull_bins = np.flatnonzero((fills > 0) & (fills < full_from))
    open_bins = underfull_bins[
        np.argsort(fills[underfull_bins], kind="stable")[:most_open]
    ]
    return pa.table(
        {
            "group": items["group"],
            "item": items["item"],
            "bin": items["item"].take(bins),
            "offset": offsets,
            "fill": fills[bins],
            "is_open": np.isin(bins, open_bins),
        }
    )
