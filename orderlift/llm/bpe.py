"""Shuffle-free byte-level BPE encoding and decoding using a table of merge ranks."""

from __future__ import annotations

import base64
from pathlib import Path

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlift.llm.documents import PassthroughColumns, text_or_empty
from orderlift.llm.execution import make_batched_udf
from orderlift.llm.kernels.byte_pairs import NO_RANK, Codec
from orderlift.llm.kernels.workers import WorkerSingleton

# Standard pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class BytePairEncoding:
    """A BPE tokenizer over ranked byte strings. Token ids match tiktoken's for ordinary text.

    Each row is processed independently, including duplicates. Only the fixed-size vocabulary is
    broadcast.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        if max(ranks.values()) >= NO_RANK:
            raise ValueError(f"ranks must be below {NO_RANK}")
        if regex.compile(pattern).groups:
            raise ValueError("the split pattern must not have capturing groups")
        self.ranks, self.pattern = ranks, pattern

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairEncoding:
        """Load a ``.tiktoken`` file, which only needs to exist on the machine submitting the job."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add each text's token ``ids``, with no special tokens. Empty or null text yields no ids."""
        codec = self._codec(docs)
        passthrough = PassthroughColumns(docs)
        encode_udf = make_batched_udf(
            lambda texts: codec.get().encode(texts), "array<int>"
        )
        return passthrough.restore(passthrough.rows, ids=encode_udf(text_or_empty()))

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add the bytes ``decoded`` from ``ids``; null for a null array or a null or unknown id."""
        codec = self._codec(encoded)
        passthrough = PassthroughColumns(encoded, ("ids",))
        decode_udf = make_batched_udf(lambda ids: codec.get().decode(ids), "binary")
        return passthrough.restore(passthrough.rows, decoded=decode_udf(F.col("ids")))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` with one transfer to Python instead of two."""
        codec = self._codec(docs)
        passthrough = PassthroughColumns(docs)
        round_trip_udf = make_batched_udf(
            lambda texts: codec.get().round_trip(texts),
            "struct<ids array<int>, decoded binary>",
        )
        rows = passthrough.rows.withColumn("both", round_trip_udf(text_or_empty()))
        return passthrough.restore(
            rows, ids=F.col("both.ids"), decoded=F.col("both.decoded")
        )

    def _codec(self, df: DataFrame) -> WorkerSingleton:
        return WorkerSingleton(df.sparkSession, Codec, self.ranks, self.pattern)
