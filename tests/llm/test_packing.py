"""Test sequence packing against direct tokenization and a global best-fit reference."""

from __future__ import annotations

import random
import struct
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlift.llm import packing, queries
from orderlift.llm.kernels.best_fit import best_fit, pack_group
from orderlift.llm.kernels.pieces import ChunkingTokenizer
from tests.compare import assert_same_rows
from tests.llm import samples
from tests.support import table


def reference_best_fit(sizes: list[int], capacity: int) -> list[int]:
    fills = []
    for size in sizes:
        if candidates := [fill for fill in fills if fill + size <= capacity]:
            fills[fills.index(max(candidates))] += size
        else:
            fills.append(size)
    return sorted(fills)


def get_sequence_lengths(chunks: list, capacity: int) -> list[int]:
    """Return the sequence lengths, asserting that each is contiguous and within capacity."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def tokenize_rows(rows: list[tuple], tokenizer_name: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(tokenizer_name))
    return [
        (i, [*tokenizer.encode(x or "", add_special_tokens=False).ids, 0])
        for i, x in rows
    ]


@given(st.lists(st.integers(1, 20)))
def test_best_fit_chooses_fullest_bin_with_capacity(sizes):
    bins, offsets = best_fit(sizes, 20)
    fills = {
        bin_id: offset + size for bin_id, offset, size in zip(bins, offsets, sizes)
    }
    assert sorted(fills.values()) == reference_best_fit(sizes, 20)


@pytest.mark.parametrize("added", [[], ["ab"], ["a b"]])
def test_chunking_tokenizer_matches_full_text_encoding(added):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    tokenizer.add_tokens(added)
    rng = random.Random(6)
    alphabet = [*map(chr, range(0x400)), *"ab .,!?'s#)" * 60, "<|endoftext|>"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(20_000)]
    actual = (
        ChunkingTokenizer(tokenizer.to_str(), 0, 2048)
        .cut(pa.array(texts))
        .flatten()
        .to_pylist()
    )
    expected = (
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    )
    assert actual == [struct.pack(f"<{len(ids)}I", *ids) for ids in expected]


def test_each_chunk_is_packed_exactly_once(spark, mixed_rows, tmp_path):
    rows = [*mixed_rows, (3000, "a " * 2047), (3001, "a " * 2048)]
    corpus_dir = samples.write_corpus(tmp_path, documents=rows)
    packed = queries.best_fit_packing(spark, corpus_dir).collect()
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(chunk),
            zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
        )
        for doc_id, ids in tokenize_rows(rows, queries.PACKING_TOKENIZER)
        for start in range(0, len(ids), 2048)
        for chunk in [ids[start : start + 2048]]
    ]
    assert_same_rows([chunk[:5] for chunk in packed], expected)
    sizes = sorted((chunk.length for chunk in packed), reverse=True)
    assert sorted(get_sequence_lengths(packed, 2048)) == reference_best_fit(sizes, 2048)


@pytest.mark.usefixtures("as_if_large")
def test_hierarchical_packing_is_close_to_global_best_fit(spark):
    rng = random.Random(1)
    sizes = sorted(
        [rng.randint(1, 70) for _ in range(2_000)] + [9] * 1_000, reverse=True
    )
    chunks_df = table(spark, [(size,) for size in sizes], "length int")
    packed = packing.pack_chunks(chunks_df, 100, group_size=400, fan_in=3).collect()
    assert sorted((chunk.length for chunk in packed), reverse=True) == sizes
    assert len(get_sequence_lengths(packed, 100)) <= 1.01 * len(
        reference_best_fit(sizes, 100)
    )


def test_underfull_bins_merge_up_to_root(spark):
    chunks_df = table(spark, [(1,)] * 64 + [(None,), (0,), (65,)], "length long")
    conflicting_df = samples.with_conflicting_columns(chunks_df, "offset")
    packed = packing.pack_chunks(conflicting_df, 64, group_size=8, fan_in=2).collect()
    samples.assert_columns_preserved(packed)
    assert get_sequence_lengths(
        [chunk for chunk in packed if chunk.length == 1], 64
    ) == [64]
    assert [chunk.sequence_id for chunk in packed if chunk.length != 1] == [None] * 3


def test_pack_group_leaves_only_least_filled_bins_open():
    items = pa.table(
        {"group": [0] * 5, "item": range(5), "size": [100, 70, 55, 60, 80]}
    )
    packed = pack_group(items, capacity=100, full_from=99, most_open=2).to_pylist()
    assert sorted(row["fill"] for row in packed if row["is_open"]) == [55, 60]
    assert len(packed) == 5


def test_documents_round_trip_through_sequences(spark, standard_rows):
    rows = standard_rows[:40]
    tokenizer_name = "byte_bpe_50k.json"
    expected = dict(tokenize_rows(rows, tokenizer_name))
    capacity = max(map(len, expected.values()))
    docs_df = samples.create_documents_df(spark, rows)
    chunks_df = packing.tokenize_into_chunks(
        docs_df, queries.resolve_tokenizer_path(tokenizer_name), capacity
    )
    sequences = packing.assemble_sequences(
        packing.pack_chunks(chunks_df, capacity)
    ).collect()
    actual = {
        doc_id: row.ids[start:end]
        for row in sequences
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        )
    }
    assert actual == expected
    assert len(sequences) < len(rows)
