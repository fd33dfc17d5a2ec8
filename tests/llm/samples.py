"""Synthetic documents and helpers for building test DataFrames and data directories."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import create_arrow_table, table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "embeddings": "vec_id long, embedding array<float>",
}
# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *"key row item bin group size lines removed staying report both cut starts ends".split(),
    *"mentions terms between term_spans label fingerprint first _carried_3 a.b `c`".split(),
)


def prose(seed: int, n_words: int = 60) -> str:
    """Generate a line of random words mixed with English stop words, different for each seed."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopé"
    random_words = (
        "".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(n_words)
    )
    words = [
        rng.choice(["the", "of", "and"]) if i % 4 == 1 else w
        for i, w in enumerate(random_words)
    ]
    return " ".join(words).capitalize() + "."


EDGE_CASE_ROWS = [
    (1001, None),
    (1002, ""),
    (1003, " \t\n\x0b\x0c\r\n"),
    (1004, "word"),
    (1005, "Two WORDS"),
    (
        1006,
        "\ufeffÀ İ ǅ ΟΔΟΣ ß e\u0301 😀\u00a0no\u2028break\x1c\x00\x85 <|endoftext|> it's 12 ",
    ),
    (1007, "one line\r\none line\r\n\r\n  one line\none line"),
    (None, prose(1)),
    (None, prose(2)),
    (None, None),
    (1008, prose(3)),
    (1008, prose(3)),
    (1008, prose(4)),
    (-5, prose(5)),
    (2**62, prose(5)),
    (1009, prose(6, 30_000)),
    (1010, "\n".join(f"short {i % 2000}" for i in range(5_000))),
    (1011, "ab" * 20_000),
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_distinct_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Deduplicate rows and sort them by ID, nulls last."""
    return sorted(dict.fromkeys(rows), key=lambda row: (row[0] is None, row[0] or 0))


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with internal and output columns, each set to its own name."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)),
    )


def assert_columns_preserved(rows: Sequence) -> None:
    """Assert that input columns named like internal columns are unchanged."""
    assert rows
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given rows to a data directory and return its path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = create_arrow_table(
            tables.get(name, []), StructType.fromDDL(schema)
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)
