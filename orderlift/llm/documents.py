"""Shared helpers for operator input: text sanitizing, document keys and passthrough columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def has_unique_ids(docs: DataFrame) -> bool:
    """Return whether ``doc_id`` is non-null and unique across all rows."""
    n_rows, n_ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    return n_rows == n_ids


def document_key(*order_by: Column, unique_ids: bool = False) -> Column:
    """Build a key that identifies documents and sorts by ``order_by``, then id, with nulls last.

    The key is never null, and rows share it only if their sort values, id and text all match. Null
    or duplicate ids therefore cause neither incorrect join matches nor skew. With ``unique_ids``
    and no ``order_by``, the id alone is sufficient and much smaller.
    """
    if unique_ids and not order_by:
        return F.col("doc_id")
    sort_fields = [
        part
        for value in (*order_by, F.col("doc_id"))
        for part in (value.isNull(), value)
    ]
    names = [
        *(f"order_{i}" for i in range(len(sort_fields) - 1)),
        "doc_id",
        "text_hash",
    ]
    # Force nullability to match fields read from storage, or a join would cast the key and reshuffle.
    values = (
        F.nullif(part, F.lit(None))
        for part in (*sort_fields, F.xxhash64(text_or_empty()))
    )
    return F.struct(*(value.alias(name) for value, name in zip(values, names)))


def aggregate_per_document(df: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate by ``key``. A leading numeric hash speeds up the sort Spark uses to collect lists."""
    return (
        df.groupBy(F.xxhash64("key").alias("key_hash"), "key")
        .agg(agg_expr)
        .drop("key_hash")
    )


class PassthroughColumns:
    """Gives a DataFrame's unused columns temporary aliases to avoid name collisions."""

    def __init__(
        self, df: DataFrame, used_columns: tuple[str, ...] = ("doc_id", "text")
    ) -> None:
        self._names = {
            name.lower() if name.lower() in used_columns else f"_carried_{i}": name
            for i, name in enumerate(df.columns)
        }
        self.rows = df.toDF(*self._names)

    def column(self, name: str) -> Column:
        """Look up a column of ``rows`` by its original name."""
        return F.col(
            {original.lower(): alias for alias, original in self._names.items()}[
                name.lower()
            ]
        )

    def restore(self, rows: DataFrame, **results: Column) -> DataFrame:
        """Restore the original columns. Each result replaces a same-named column or is appended."""
        columns = []
        for alias, original in self._names.items():
            name = original.lower()
            is_replaced = name in results
            columns.append(
                results.pop(name).alias(name)
                if is_replaced
                else F.col(alias).alias(original)
            )
        return rows.select(
            *columns, *(value.alias(name) for name, value in results.items())
        )
