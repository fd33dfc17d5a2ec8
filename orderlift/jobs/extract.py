"""Extract and load orders for an allowlist of customers from raw JSON Lines.

Provides one lenient extract and two loads. All of them keep every field that is not in the drop
list, including fields the schema does not declare.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlift import schemas
from orderlift.jobs.folder import JobFolder
from orderlift.jobs.ingest import KNOWN_CUSTOMER_ORDERS
from orderlift.operators.limits import limit_matching_rows, limit_scanned_rows
from orderlift.plans.audience import known_orders
from orderlift.sources.json_lines import (
    OTHER_FIELDS_COL,
    parse_all_fields,
    with_undeclared_columns,
)
from orderlift.workspace import materialize

log = logging.getLogger(__name__)

EXTRACT = "orders_extract"
RAW_ORDERS = "raw_orders"
INGESTION_DATE_COLUMN = "ingestion_date"
# Default maximum number of orders in an extract.
DEFAULT_ROW_LIMIT = 50_000


def extract_orders(
    feed: DataFrame,
    allowed: DataFrame,
    out: JobFolder,
    load_date: date,
    drop: Collection[str] = schemas.PII_OR_UNUSED_FIELDS,
    cap: int | None = DEFAULT_ROW_LIMIT,
) -> DataFrame:
    """Write the first ``cap`` orders of the allowed customers, ordered by ``line_no``.

    Malformed lines are skipped. Dropped fields are never stored, and lines far beyond the limit
    are not parsed. If no order matches, nothing is written, any previous extract is preserved,
    and an empty DataFrame is returned.
    """
    schema = _build_order_schema(drop)

    def parse_matching_orders(lines: DataFrame) -> DataFrame:
        parsed = parse_all_fields(lines, schema, drop)
        # With a cap, the matching orders are already materialized while the limit is applied.
        return known_orders(parsed if cap else materialize(parsed), allowed)

    orders = with_undeclared_columns(
        limit_matching_rows(feed, "line_no", cap, parse_matching_orders),
        [INGESTION_DATE_COLUMN],
    )
    output_df = _drop_customer_id_if_requested(orders, drop).withColumn(
        INGESTION_DATE_COLUMN, F.lit(load_date.isoformat())
    )
    if output_df.isEmpty():
        log.warning("no order matches the allowed customers; nothing was written")
        return output_df
    return out.table(EXTRACT, lambda: output_df)


def load_orders(
    feed: DataFrame,
    allowed: DataFrame,
    out: JobFolder,
    load_date: date,
    max_lines: int | None = None,
    drop: Collection[str] = schemas.PII_OR_UNUSED_FIELDS,
) -> DataFrame:
    """Write the allowed customers' orders from the first ``max_lines`` lines (default: all).

    The job fails if a line in that range is not a JSON object. Numeric ids are read as strings,
    and an unquoted NaN is accepted as an amount.
    """
    lines = (
        limit_scanned_rows(feed, "line_no", max_lines).drop("scan_position")
        if max_lines
        else feed
    )
    parsed = materialize(
        parse_all_fields(lines, _build_order_schema(drop), drop, "fail", lenient=True)
    )
    orders = _drop_customer_id_if_requested(
        known_orders(with_undeclared_columns(parsed, [INGESTION_DATE_COLUMN]), allowed),
        drop,
    )
    return out.table(
        KNOWN_CUSTOMER_ORDERS, lambda: _with_ingestion_date(orders, load_date)
    )


def load_raw_orders(
    feed: DataFrame,
    allowed: DataFrame,
    out: JobFolder,
    load_date: date,
    drop: Collection[str] = schemas.PII_OR_UNUSED_FIELDS,
) -> DataFrame:
    """Write the allowed customers' orders in a format that tolerates any schema drift.

    Each order has a ``fields`` map holding the ``json_type`` and ``text`` of every value, so a
    field's type may vary between lines. Malformed lines are skipped.
    """
    parsed = parse_all_fields(feed, schemas.struct(), set(drop) - {"customer_id"})
    customer_id_field = F.col(OTHER_FIELDS_COL)["customer_id"]
    keyed = parsed.withColumns(
        {
            "customer_id": F.when(
                customer_id_field["json_type"] == "string", customer_id_field["text"]
            ),
            "fields": F.map_filter(
                OTHER_FIELDS_COL, lambda name, _: ~name.isin(list(drop))
            ),
        }
    )
    orders = known_orders(materialize(keyed.drop(OTHER_FIELDS_COL)), allowed).drop(
        "customer_id"
    )
    return out.table(RAW_ORDERS, lambda: _with_ingestion_date(orders, load_date))


def _build_order_schema(drop: Collection[str]) -> StructType:
    return schemas.drop_fields(schemas.ORDER_JSON_SCHEMA, set(drop) - {"customer_id"})


def _drop_customer_id_if_requested(
    orders: DataFrame, drop: Collection[str]
) -> DataFrame:
    """Drop ``customer_id`` if listed. It is kept until now because order filtering needs it."""
    return orders.drop("customer_id") if "customer_id" in drop else orders


def _with_ingestion_date(orders: DataFrame, load_date: date) -> DataFrame:
    return orders.withColumn(
        INGESTION_DATE_COLUMN, F.lit(load_date.isoformat()).cast(schemas.DATE)
    )
