"""Shared document fixtures for the corpus tests. All edge-case rows are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def standard_rows(small_dir: str) -> list[tuple]:
    """Return the ``(doc_id, text)`` rows of the smallest standard corpus."""
    docs = pq.read_table(Path(small_dir) / "documents.parquet")
    return list(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))


@pytest.fixture(scope="session")
def mixed_rows(standard_rows: list[tuple]) -> list[tuple]:
    return standard_rows + EDGE_CASE_ROWS
