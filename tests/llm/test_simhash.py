"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from orderlift.llm import hamming, queries, simhash
from tests.compare import assert_same_rows
from tests.llm import samples
from tests.support import table


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in samples.split_words(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(x), 42).intdigest() for x in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def group_near_duplicates(rows: list[tuple]) -> list[list[tuple]]:
    groups = []
    for row in ((*row, reference_simhash(row[1])) for row in rows):
        matches = [
            group
            for group in groups
            if any((x[2] ^ row[2]).bit_count() <= 3 for x in group)
        ]
        groups = [group for group in groups if group not in matches] + [
            sum(matches, [row])
        ]
    return groups


def get_min_id(group: list[tuple]) -> int | None:
    return min((row[0] for row in group if row[0] is not None), default=None)


@pytest.fixture(scope="module")
def rows(mixed_rows):
    """Return ``mixed_rows`` plus a chain of texts, each differing from the previous by one word."""
    words = samples.prose(10, 400).split()
    replacements = samples.prose(11, 400).split()
    return mixed_rows + [
        (5000 - n, " ".join(replacements[:n] + words[n:])) for n in range(60)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_fingerprints_and_components_match_reference(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(simhash, "BLOCK_LINKS", 40)
    groups = group_near_duplicates(rows)
    assert any(
        (a[2] ^ b[2]).bit_count() > 3
        for group in groups
        for a, b in combinations(group, 2)
    )
    assert_same_rows(
        queries.simhash_groups(spark, samples.write_corpus(tmp_path, documents=rows)),
        [
            (i, f"{fingerprint:016x}", get_min_id(group))
            for group in groups
            for i, _, fingerprint in group
        ],
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows):
    docs_df = samples.with_conflicting_columns(samples.create_documents_df(spark, rows))
    deduped = simhash.drop_near_duplicates(docs_df).collect()
    samples.assert_columns_preserved(deduped)
    assert_same_rows(
        [row[:1] for row in deduped],
        [(get_min_id(x),) for x in group_near_duplicates(rows)],
    )


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 999), (3, 999), (3, 20), (4, 999)]
)
def test_find_close_pairs_matches_brute_force(
    spark, monkeypatch, max_distance, max_bucket
):
    monkeypatch.setattr(hamming, "MAX_BUCKET", max_bucket)
    rng = random.Random(2)
    # Generate sparse clusters, plus a dense one whose members differ only in the top nine bits.
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    bit_flips = [rng.sample(range(64), rng.randrange(4)) for _ in range(240)]
    values = {rng.choice(centers) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    values |= {centers[2] ^ rng.getrandbits(9) << 55 for _ in range(120)}
    signed_values = sorted(np.array(list(values), np.uint64).view(np.int64).tolist())
    fingerprints_df = table(
        spark, [(value,) for value in signed_values], "fingerprint long"
    )
    assert set(hamming.find_close_pairs(fingerprints_df, max_distance).collect()) == {
        (high, low)
        for low, high in combinations(signed_values, 2)
        if ((high ^ low) % 2**64).bit_count() <= max_distance
    }
