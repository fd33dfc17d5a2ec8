"""Read mixed-format file deliveries, rejecting each invalid file in full without affecting others.

Spark's built-in readers cannot do this: they do not read archives, they match CSV columns by
position, and they either fail on a corrupt file or keep its first rows. Instead, files are read as
bytes and unpacked by a small helper, then Spark parses, casts and validates the records.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructField

from orderlift.functions import strict_json
from orderlift.functions.text import (
    split_csv_record,
    parse_csv_header,
    csv_unquoted,
    null_if_token,
)
from orderlift.operators.joins import anti_join
from orderlift.operators.reshape import union_with_label
from orderlift.operators.skew import get_shuffle_partitions
from orderlift.sources import unpack
from orderlift.sources.json_lines import OTHER_FIELDS_COL

cloudpickle.register_pickle_by_value(unpack)

CSV_FORMATS = ("tar.gz", "csv.gz", "csv")
JSON_FORMAT = "json.gz"

_KNOWN_EXTENSIONS = (".gz", ".csv")
_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"


def list_delivery(spark: SparkSession, **dataset_paths: str) -> DataFrame:
    """List ``dataset``, ``file_path``, ``file_size`` and ``modified_at`` without opening files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    columns = ("_metadata.file_path", "length", "modificationTime")
    listings = {
        name: reader.load(path).select(*columns) for name, path in dataset_paths.items()
    }
    listing = union_with_label("dataset", listings).toDF(
        "dataset", "file_path", "file_size", "modified_at"
    )
    return listing.withColumn("file_path", _decode_uri(F.col("file_path")))


def read_delivery(spark: SparkSession, **dataset_paths: str) -> DataFrame:
    """Read every file as consecutive chunks, with ``dataset``, ``file_path`` and ``file_bytes``.

    Hadoop streams each file in one task regardless of size, so no row has to hold an entire file.
    Row order must be preserved until ``unpack_files``. Files of unknown formats are not opened.
    """

    def read_chunks(extension: str) -> DataFrame:
        # Mapping the extension to this codec stops Spark from decompressing or splitting the files.
        options = {
            "io.compression.codecs": _PASSTHROUGH_CODEC,
            # The option name differs between Hadoop builds.
            getattr(spark._jvm, _PASSTHROUGH_CODEC).OPT_EXTENSION: extension,
            "pathGlobFilter": f"*{extension}",
            "recursiveFileLookup": True,
            "lineSep": "\n",
        }
        reader = spark.read.options(**options)
        # Restoring the separator may add a trailing byte; unpacking truncates to the file size.
        file_bytes = F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias(
            "file_bytes"
        )
        columns = ("_metadata.file_path", "_metadata.file_size", file_bytes)
        dataset_dfs = {
            name: reader.text(path).select(*columns)
            for name, path in dataset_paths.items()
        }
        return union_with_label("dataset", dataset_dfs)

    chunks = DataFrame.union(*map(read_chunks, _KNOWN_EXTENSIONS))
    path = F.col("file_path")
    unknown_files = list_delivery(spark, **dataset_paths).drop("modified_at")
    for extension in _KNOWN_EXTENSIONS:
        unknown_files = unknown_files.where(~path.endswith(extension))
    placeholders = unknown_files.withColumn("file_bytes", F.lit(b""))
    return chunks.withColumn("file_path", _decode_uri(path)).unionByName(placeholders)


def file_format(path: Column) -> Column:
    """Return the file format based on the path's extension, or null if it is not recognized."""
    extensions = (*CSV_FORMATS, JSON_FORMAT)
    return F.coalesce(*(F.when(path.endswith(f".{ext}"), ext) for ext in extensions))


def unpack_files(files: DataFrame) -> DataFrame:
    """Unpack files into blocks of unparsed records, plus one trailer row per file.

    Gzip is not splittable, so one task decompresses each file. The blocks are then repartitioned
    so that parsing runs in parallel.
    """
    with_format = files.withColumn("file_format", file_format(F.col("file_path")))
    blocks = with_format.mapInArrow(
        unpack.unpack_batches, from_arrow_schema(unpack.BLOCK_SCHEMA)
    )
    return blocks.repartition(
        get_shuffle_partitions(files), "file_path", "first_row_no"
    )


def parse_records(
    blocks: DataFrame,
    csv_columns: Sequence[str] = (),
    json_fields: Sequence[StructField] = (),
    excluded_fields: Collection[str] | None = None,
) -> DataFrame:
    """Parse blocks into one row per record with its ``row_no``, which is null for trailer rows.

    CSV columns are matched by header name and returned as strings in ``csv_<name>``. JSON fields
    are cast and returned in ``json_<name>``. If ``excluded_fields`` is given, JSON fields that are
    neither declared nor excluded go into the ``other_fields`` map. Otherwise the parser skips all
    undeclared fields.

    A record can only be trusted once ``build_manifest`` has validated its file, so materialize the
    result before using it.
    """
    record = F.col("_record")
    line = F.col("_line")
    field_map = F.col("_named")
    declared_names = [field.name for field in json_fields]
    if excluded_fields is None:
        parsed = strict_json.parse_fields(record, declared_names)
        derived_cols = {}
        extra_cols = []
        raw_values = {name: strict_json.raw(line, name) for name in declared_names}
    else:
        parsed = strict_json.parse_entries(record)
        derived_cols = {"_named": strict_json.entries_to_map(line)}
        extra_cols = [
            strict_json.extract_other_fields(
                field_map, [*declared_names, *excluded_fields]
            ).alias(OTHER_FIELDS_COL)
        ]
        raw_values = {name: field_map[name] for name in declared_names}

    def extract_csv_value(name: str) -> Column:
        index = F.array_position("_names", name).cast("int") - 1
        return null_if_token(csv_unquoted(F.get("_fields", index))).alias(f"csv_{name}")

    def extract_json_value(field: StructField) -> Column:
        return strict_json.cast_json_value(
            raw_values[field.name], field.dataType
        ).alias(f"json_{field.name}")

    # Use a generator expression (explode) so the header is parsed only once per block.
    with_header = blocks.withColumn(
        "_names", F.explode(F.array(parse_csv_header(F.col("header"))))
    )
    records = with_header.select(
        "*", F.posexplode_outer("records").alias("_offset", "_record")
    )
    csv_fields = F.when(F.col("header").isNotNull(), split_csv_record(record))
    is_json_line = (F.col("file_format") == JSON_FORMAT) & F.col("_offset").isNotNull()
    parsed_df = records.withColumns(
        {"_line": F.when(is_json_line, parsed), "_fields": csv_fields}
    )
    return parsed_df.withColumns(derived_cols).select(
        "file_path",
        "dataset",
        "file_format",
        "member_name",
        (F.col("first_row_no") + F.col("_offset")).alias("row_no"),
        "fault",
        (is_json_line & ~strict_json.is_object(line)).alias("is_bad_line"),
        *map(extract_csv_value, csv_columns),
        *map(extract_json_value, json_fields),
        *extra_cols,
    )


def build_manifest(records: DataFrame) -> DataFrame:
    """Return each file's ``status``, with ``n_records`` for files whose status is ``ok``.

    Error statuses in order of precedence: ``unknown_format``, ``corrupt``, ``no_member`` or
    ``many_members`` (an archive needs exactly one data file), ``bad_encoding`` and ``bad_line``.
    """
    status = F.coalesce(
        F.max("fault"), F.when(F.bool_or("is_bad_line"), "bad_line"), F.lit("ok")
    )
    return records.groupBy("file_path", "dataset", "file_format").agg(
        status.alias("status"),
        F.when(status == "ok", F.count("row_no")).alias("n_records"),
    )


def find_rejected_files(records: DataFrame, json_datasets: Sequence[str]) -> DataFrame:
    """Return invalid files, plus valid files in the wrong format for their dataset.

    The latter get the status ``wrong_format``. Datasets in ``json_datasets`` must be JSON Lines,
    and all others must be CSV.
    """
    is_wrong_format = F.col("dataset").isin(*json_datasets) != (
        F.col("file_format") == JSON_FORMAT
    )
    status = F.when(F.col("status") != "ok", F.col("status")).when(
        is_wrong_format, "wrong_format"
    )
    return (
        build_manifest(records)
        .withColumn("status", status)
        .dropna(subset="status")
        .drop("n_records")
    )


def filter_valid_records(records: DataFrame, rejected_files: DataFrame) -> DataFrame:
    """Return the records from files that were not rejected."""
    data_rows = records.where(F.col("row_no").isNotNull()).drop("fault", "is_bad_line")
    return anti_join(data_rows, rejected_files, ["file_path"], spread_by=["row_no"])


def _decode_uri(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
