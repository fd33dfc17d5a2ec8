"""Random sampling from one block of a table that is distributed across tasks.

This module is pickled by value for the executors, so it must not import from the package.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BLOCK_ROWS = 2048
_HYPERGEOMETRIC_LIMIT = 10**9


def sample_block_sums(
    values: np.ndarray,
    block_index: int,
    n_rows: int,
    n_draws: int,
    replace: bool,
    replicates: int,
    seed: Sequence[int],
) -> np.ndarray:
    """Return the column sums of the rows sampled from this block, per replicate.

    The block range is bisected until only this block remains, and the table's ``n_draws`` draws
    are split randomly at each step. All tasks use the same seed for a given step, so the per-block
    counts add up to exactly ``n_draws`` without any communication between tasks.
    """
    low, high = 0, -(-n_rows // BLOCK_ROWS)
    draw_counts = np.full(replicates, n_draws, dtype=np.int64)
    while high - low > 1:
        mid = (low + high) // 2
        n_left = (mid - low) * BLOCK_ROWS
        n_right = min(high * BLOCK_ROWS, n_rows) - mid * BLOCK_ROWS
        left_draws = _split(
            np.random.default_rng([*seed, low, high]),
            n_left,
            n_right,
            draw_counts,
            replace,
        )
        if block_index < mid:
            high, draw_counts = mid, left_draws
        else:
            low, draw_counts = mid, draw_counts - left_draws
    rng = np.random.default_rng([*seed, low, high])
    samples = (
        rng.choice(len(values), size, replace=replace, shuffle=False)
        for size in draw_counts
    )
    columns = np.ascontiguousarray(values.T)
    return np.array([columns.take(indices, axis=1).sum(axis=1) for indices in samples])


def _split(
    rng: np.random.Generator,
    n_left: int,
    n_right: int,
    draw_counts: np.ndarray,
    replace: bool,
) -> np.ndarray:
    """Randomly split the draws between two row ranges and return the counts for the left one."""
    if replace:
        return rng.binomial(draw_counts, n_left / (n_left + n_right))
    # NumPy's hypergeometric sampler has a population limit. Treat the sample as the rows with the
    # smallest random keys: a fair binomial draw counts the rows in each half of the key range,
    # and only the half that contains the cutoff needs further sampling.
    left = np.full_like(draw_counts, n_left)
    right = np.full_like(draw_counts, n_right)
    left_draws = np.zeros_like(draw_counts)
    while max(left.max(), right.max()) >= _HYPERGEOMETRIC_LIMIT:
        lower_left = rng.binomial(left, 0.5)
        lower_right = rng.binomial(right, 0.5)
        exceeds_lower_half = draw_counts > lower_left + lower_right
        left_draws += exceeds_lower_half * lower_left
        draw_counts = draw_counts - exceeds_lower_half * (lower_left + lower_right)
        left = np.where(exceeds_lower_half, left - lower_left, lower_left)
        right = np.where(exceeds_lower_half, right - lower_right, lower_right)
    return left_draws + rng.hypergeometric(left, right, draw_counts)
