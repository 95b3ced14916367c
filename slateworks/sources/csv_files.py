"""Readers and writers for event and catalog CSV files: RFC 4180 quoting, a header row, optional gzip."""

import logging
from collections.abc import Collection
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampType

from slateworks.functions.parsing import to_string_schema, parse
from slateworks.functions.time import format_iso_timestamp, utc_date
from slateworks.operators.relational import with_computed_once
from slateworks.schemas import EVENT_LOG_SCHEMA, TIME_ORDER
from slateworks.sources.files import validate_overwrite_target
from slateworks.workspace import materialize

logger = logging.getLogger(__name__)

# The header of an event file.
EVENT_HEADER = (
    "event_id,impression_id,event_type,user_id,item_id,session_id,surface,device,"
    "position,is_new_user,category,price_tier,value,ts,ingested_at"
)
EVENT_FILE_SCHEMA = StructType(
    [EVENT_LOG_SCHEMA[name] for name in EVENT_HEADER.split(",")]
)

# Sorting by these columns restores the original line order.
FILE_ORDER = ["path", "split_start", "line_order"]

# Preserve text verbatim. The unusual null marker ensures that only unquoted empty fields are read as null.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\0"}
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


class CsvLoadResult(NamedTuple):
    """Typed ``records`` from the valid lines, with :data:`FILE_ORDER` columns, plus valid and invalid line counts."""

    records: DataFrame
    valid: int
    invalid: int


def write_lines(lines: DataFrame, path: str, compression: str = "none") -> None:
    """Reconstruct a text file at ``path``, or one per ``file_name`` under it, from ``line_no`` and ``line`` columns.

    Each file is written as a directory of part files whose paths sort in line order, so no task writes a whole file.
    """
    file_cols = ["file_name"] if "file_name" in lines.columns else []
    partition_id = F.format_string("%09d", F.spark_partition_id())
    partitioned_df = lines.repartitionByRange(*file_cols, "line_no").withColumn(
        "piece", partition_id
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        *file_cols, "piece", "line_no"
    ).drop("line_no")
    sorted_df.write.partitionBy(*file_cols, "piece").text(path, compression=compression)


def read_records(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    optional: Collection[str] = (),
) -> CsvLoadResult:
    """Read and validate the CSV files at or under ``paths``. Invalid lines are counted and skipped.

    Each file's first line is always treated as its header. A data line is valid if its field count matches the schema
    and every field not in ``optional`` parses to a non-null value. Lines are parsed individually because Spark's CSV
    reader silently repairs malformed quoting and skips blank lines.
    """
    lines = spark.read.text(paths, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("line_order"),
        F.col("value").alias("line"),
    )
    is_well_formed = F.col("line").rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )
    fields = F.when(
        is_well_formed,
        F.from_csv("line", to_string_schema(schema).simpleString(), _CSV_OPTIONS),
    )
    typed_record = F.struct(
        *[
            parse(F.col("fields")[field.name], field.dataType).alias(field.name)
            for field in schema
        ]
    )
    parsed_df = with_computed_once(
        with_computed_once(lines, "fields", fields), "record", typed_record
    )
    is_valid = reduce(
        and_,
        [
            F.col("record")[name].isNotNull()
            for name in schema.names
            if name not in optional
        ],
    )
    validated_df = materialize(
        parsed_df.select(*FILE_ORDER, "record", is_valid.alias("valid")), "lines"
    )

    logical_file_path = F.regexp_replace("path", r"/piece=\d+/[^/]+$", "")
    header_lines = (
        validated_df.groupBy(logical_file_path)
        .agg(F.min(F.struct(*FILE_ORDER)).alias("first"))
        .select("first.*")
    )
    data_lines = validated_df.join(
        materialize(header_lines, "headers"), FILE_ORDER, "left_anti"
    )
    counts = data_lines.agg(F.count_if("valid"), F.count_if(~F.col("valid"))).first()
    result = CsvLoadResult(
        data_lines.filter("valid").select(*FILE_ORDER, "record.*"), *counts
    )
    level = logging.WARNING if result.invalid else logging.INFO
    logger.log(
        level,
        "read %d valid lines and skipped %d invalid ones",
        result.valid,
        result.invalid,
    )
    return result


def read_event_files(spark: SparkSession, paths: list[str]) -> CsvLoadResult:
    """Read and validate event CSV files with :func:`read_records`."""
    return read_records(spark, paths, EVENT_FILE_SCHEMA, optional=["impression_id"])


def export_events(events: DataFrame, folder: str, compression: str = "gzip") -> None:
    """Overwrite ``folder`` with event CSV files partitioned by UTC date. Timestamps are truncated to milliseconds."""

    def format_field(field: StructField) -> Column:
        is_timestamp = isinstance(field.dataType, TimestampType)
        return (
            format_iso_timestamp(field.name, 3)
            if is_timestamp
            else F.col(field.name).cast("string")
        ).alias(field.name)

    validate_overwrite_target(
        events, folder, r"event_date=[\d-]+/part-[^/]+\.csv[.\w]*"
    )
    partitioned_df = events.repartitionByRange(*TIME_ORDER).withColumn(
        "event_date", utc_date("ts")
    )
    writer = partitioned_df.select(
        *map(format_field, EVENT_FILE_SCHEMA), "event_date"
    ).write.partitionBy("event_date")
    writer = writer.mode("overwrite").options(
        **_CSV_OPTIONS, partitionOverwriteMode="static"
    )
    writer.csv(folder, header=True, compression=compression)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`export_events` as string columns, preceded by the ``event_date`` partition column."""
    schema = to_string_schema(EVENT_FILE_SCHEMA).add("event_date", DateType())
    records = spark.read.options(**_CSV_READ_OPTIONS).csv(
        folder, schema, header=True, multiLine=True, lineSep="\n"
    )
    return records.select("event_date", *EVENT_FILE_SCHEMA.names)
