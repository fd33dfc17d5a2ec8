"""DuckDB reference implementations of the queries, run over views named after the input tables.

The SQL uses the naive definitions (join every order, sort every group) rather than mirroring the
Spark plans, which makes it an independent check. A ``{{name}}`` placeholder inlines ``<name>.sql``.
"""

from __future__ import annotations

import re
from importlib import resources


def load_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding its placeholders into subqueries."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", text)
