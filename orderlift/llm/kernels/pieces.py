"""Tokenize texts and split their token IDs into chunks."""

from __future__ import annotations

import re
import struct

import pyarrow as pa
from tokenizers import Tokenizer

from orderlift.llm.kernels.workers import BoundedCache

ID_BYTES = 4
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
_TRAILING_PUNCTUATION = b'.,:;!?)]}"#$%&*'
# The per-word fast path is used only if it yields the same IDs for this text as full-text encoding.
_PROBE_TEXT = "It's  one\ttext, of THE\r\n\nyear 20 25 , with\x0bwhite\x0cspace!? Über Façades: iPod..."


class ChunkingTokenizer:
    """Tokenizer that emits chunks of token IDs, packed as little-endian unsigned 32-bit integers.

    If the tokenizer ignores whitespace, token IDs are cached per distinct word. Normalization and
    pre-tokenization would dominate the remaining cost, so their output is precomputed for each
    Latin letter and words made of those letters are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str, eos_token_id: int, capacity: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._end = _pack_ids([eos_token_id])
        self._piece_bytes = capacity * ID_BYTES
        self._word_ids = BoundedCache(self._one_word)
        self._spellings = _spellings(self._tokenizer)
        self._encode = self._at_once
        if self._spellings:
            letters = "".join(map(chr, self._spellings))
            self._plain = re.compile(f"[{letters}]+").fullmatch
            added_tokens = (
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
            word_chars = set(letters + _TRAILING_PUNCTUATION.decode())
            misses_added_token = any(
                set(token) <= word_chars or token.split() != [token]
                for token in added_tokens
            )
            probe = _PROBE_TEXT.encode()
            if not misses_added_token and self._word_by_word(probe) == self._at_once(
                probe
            ):
                self._encode = self._word_by_word

    def cut(self, texts: pa.Array) -> pa.ListArray:
        chunk_bytes = self._piece_bytes
        encoded = (
            self._encode(text) + self._end
            for text in texts.cast(pa.binary()).to_pylist()
        )
        chunks = [
            [ids[i : i + chunk_bytes] for i in range(0, len(ids), chunk_bytes)]
            for ids in encoded
        ]
        return pa.array(chunks, pa.list_(pa.binary()))

    def _at_once(self, text: bytes) -> bytes:
        return _pack_ids(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )

    def _word_by_word(self, text: bytes) -> bytes:
        return b"".join(map(self._word_ids.__getitem__, text.split()))

    def _one_word(self, word: bytes) -> bytes:
        stripped = word.rstrip(_TRAILING_PUNCTUATION)
        letters = stripped.decode()
        if not self._plain(letters):
            return self._at_once(word)
        if len(stripped) < len(word):
            return self._word_ids[stripped] + self._word_ids[word[len(stripped) :]]
        tokens = self._model.tokenize(letters.translate(self._spellings))
        return _pack_ids([token.id for token in tokens])


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin letter to its normalized form, skipping those the pre-tokenizer splits on."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    splits = {
        ord(letter): pre_tokenize(normalize(f"a{letter}a")) for letter in _LATIN_LETTERS
    }
    return {
        code_point: parts[0][0][1:-1]
        for code_point, parts in splits.items()
        if len(parts) == 1
    }


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
