"""Helpers for bounding memory use and initializing state once per Python worker."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import count
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 4 << 20
MEMO_ENTRIES = 650_000
MAX_CACHE_KEY_LENGTH = 40


def map_in_slices(
    func: Callable[[pa.Array], pa.Array], batches: Iterable[pa.Array]
) -> Iterator:
    """Apply ``func`` to batch slices that fit in ``SLICE_BYTES`` or contain a single row."""
    for batch in batches:
        if batch.nbytes <= SLICE_BYTES or len(batch) == 1:
            yield func(batch)
        else:
            mid = len(batch) // 2
            yield from map_in_slices(func, (batch[:mid], batch[mid:]))


def to_list_array(rows: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow list array with one list per input array."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.concatenate([np.empty(0, dtype), *rows], dtype=dtype, casting="unsafe")
    return pa.ListArray.from_arrays(offsets, values)


class WorkerSingleton:
    """An object built lazily once per worker from broadcast arguments and reused across tasks."""

    def __init__(
        self, spark: SparkSession, build: Callable[..., Any], *arguments: Any
    ) -> None:
        self._build = build
        self._state = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        state = self._state.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class BoundedCache(dict):
    """Memoize a function for the first short keys seen, which tend to include the frequent ones.

    The cache is cleared once misses far exceed its capacity, in case the input distribution has
    shifted.
    """

    def __init__(self, compute: Callable[[Any], bytes]) -> None:
        self._compute = compute
        self._misses = count(1)

    def __missing__(self, key: str | bytes) -> bytes:
        value = self._compute(key)
        if next(self._misses) % (8 * MEMO_ENTRIES) == 0:
            self.clear()
        if len(self) < MEMO_ENTRIES and len(key) <= MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value
