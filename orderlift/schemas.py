"""Input schemas and keys. Explicit schemas let Spark skip schema inference."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def drop_fields(schema: StructType, names: Collection[str]) -> StructType:
    """Return the schema without the given fields. Names not in the schema are ignored."""
    return StructType([field for field in schema if field.name not in names])


CONSUMERS_SCHEMA = struct(
    customer_id=STRING, active=BOOLEAN, created_at=TIMESTAMP_NTZ, customer_name=STRING
)
ASSIGNMENTS_SCHEMA = struct(customer_id=STRING, is_target=STRING)
ORDERS_SCHEMA = struct(
    record_no=LONG,
    order_id=STRING,
    customer_id=STRING,
    merchant_id=STRING,
    order_created_at=TIMESTAMP_NTZ,
    order_total_amount=DOUBLE,
    cpf=STRING,
    customer_name=STRING,
    delivery_address_city=STRING,
    delivery_address_country=STRING,
    delivery_address_district=STRING,
    delivery_address_external_id=STRING,
    delivery_address_latitude=DOUBLE,
    delivery_address_longitude=DOUBLE,
    delivery_address_state=STRING,
    delivery_address_zip_code=STRING,
    items=ArrayType(struct(product=STRING, quantity=INT, price=DOUBLE, note=STRING)),
    merchant_latitude=DOUBLE,
    merchant_longitude=DOUBLE,
    merchant_timezone=STRING,
    order_scheduled=BOOLEAN,
    order_scheduled_date=TIMESTAMP_NTZ,
    origin_platform=STRING,
)
ORDER_FEED_SCHEMA = struct(line_no=LONG, line_text=STRING)
SOURCE_FILES_SCHEMA = struct(file_path=STRING, dataset=STRING, file_bytes=BinaryType())

# JSON orders have no record number, and their timestamps are strings.
ORDER_JSON_SCHEMA = struct(
    **{
        field.name: STRING if field.dataType == TIMESTAMP_NTZ else field.dataType
        for field in drop_fields(ORDERS_SCHEMA, ["record_no"])
    }
)

# Order fields that contain PII or are unused by any analysis. Ingestion never stores them.
PII_OR_UNUSED_FIELDS = (
    "cpf",
    "customer_name",
    "delivery_address_city",
    "delivery_address_country",
    "delivery_address_district",
    "delivery_address_external_id",
    "delivery_address_latitude",
    "delivery_address_longitude",
    "delivery_address_state",
    "delivery_address_zip_code",
    "items",
    "merchant_latitude",
    "merchant_longitude",
    "merchant_timezone",
    "order_scheduled",
    "order_scheduled_date",
    "origin_platform",
)
RETAINED_ORDER_JSON_SCHEMA = drop_fields(ORDER_JSON_SCHEMA, PII_OR_UNUSED_FIELDS)

# Expected unique key of each input.
CONSUMER_KEY = ("customer_id", "active", "created_at")
ASSIGNMENT_KEY = ("customer_id", "is_target")
ORDER_KEY = ("customer_id", "merchant_id", "order_id", "order_created_at")
