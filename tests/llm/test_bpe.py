"""Test byte-level BPE against tiktoken and a naive reference implementation."""

from __future__ import annotations

import hashlib
import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from orderlift.llm import queries
from orderlift.llm.bpe import SPLIT_PATTERN, BytePairEncoding
from orderlift.llm.kernels import workers
from orderlift.llm.kernels.byte_pairs import Codec, merge_pairs
from tests.compare import assert_same_rows
from tests.llm import samples
from tests.support import table

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def encoding():
    return BytePairEncoding.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_RANKS)
    )


@pytest.fixture(scope="module")
def library(encoding):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=encoding.ranks, special_tokens={}
    )


def reference_bpe_merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while True:
        pairs = [left + right for left, right in zip(parts, parts[1:])]
        candidates = [(ranks[pair], i) for i, pair in enumerate(pairs) if pair in ranks]
        if not candidates:
            return [ranks[part] for part in parts]
        _, i = min(candidates)
        parts[i : i + 2] = [pairs[i]]


@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.text("ab", max_size=50),
)
def test_merges_leftmost_lowest_rank_pair_first(tokens, piece):
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert merge_pairs(piece.encode(), ranks) == reference_bpe_merge(
        piece.encode(), ranks
    )


def test_character_classes_match_tiktoken(encoding, library):
    printable = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isprintable()
    ]
    texts = [
        f"a{x}'s {x}\n\n{x}1"
        for x in [*map(chr, range(0x300)), *printable[::17], "\u3000"]
    ]
    actual = Codec(encoding.ranks, SPLIT_PATTERN).encode(pa.array(texts)).to_pylist()
    assert actual == list(map(library.encode_ordinary, texts))


def test_digests_match_tiktoken(spark, mixed_rows, library, tmp_path):
    def compute_digests(text: str) -> tuple:
        ids = library.encode_ordinary(text)
        parts = (" ".join(map(str, ids)), text)
        return len(ids), *(hashlib.sha256(part.encode()).hexdigest() for part in parts)

    corpus_dir = samples.write_corpus(tmp_path, documents=mixed_rows)
    expected = [(doc_id, *compute_digests(text or "")) for doc_id, text in mixed_rows]
    assert_same_rows(queries.byte_pair_round_trip(spark, corpus_dir), expected)


def test_encode_decode_round_trip(spark, encoding):
    docs = samples.with_conflicting_columns(
        samples.create_documents_df(spark, samples.EDGE_CASE_ROWS), "ids"
    )
    rows = encoding.decode(encoding.encode(docs)).collect()
    samples.assert_columns_preserved(rows)
    assert all(row.decoded.decode() == (row.text or "") for row in rows)


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[97, 98], [], None, [97, None], [256], [-1]]
    encoded = table(spark, enumerate(id_lists), "number int, ids array<int>")
    decoded = BytePairEncoding(SINGLE_BYTES).decode(encoded).orderBy("number").collect()
    assert [row.decoded for row in decoded] == [b"ab", b"", None, None, None, None]


def test_invalid_utf8_bytes_are_replaced(spark):
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    decoded = (
        BytePairEncoding(SINGLE_BYTES).round_trip(docs).select("decoded").first()[0]
    )
    assert decoded.decode() == "a\ufffd"


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        BytePairEncoding({b"a": 0})


def test_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(workers, "MEMO_ENTRIES", 3)
    cache = workers.BoundedCache(str.encode)
    keys = ["x" * 100, *"abcdefg"]
    assert [cache[key] for key in keys] == [key.encode() for key in keys]
    assert list(cache) == ["a", "b", "c"]
    assert {cache["z"] for _ in range(30)} == {b"z"}
    assert list(cache) == ["z"]
