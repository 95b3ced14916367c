"""Strict parsing of strings into typed values. Malformed input becomes null and never fails a job.

Spark's casts are too lenient for validation: they accept ``yes`` as a boolean and ``2026`` as a timestamp.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_UTC_OFFSET = r"(Z|[+-]\d{2}(:?\d{2})?)"

# The pattern a string must match before it is cast to each type. Timestamps are ISO-8601.
_PATTERNS = {
    ShortType: r"[+-]?\d+",
    DecimalType: r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})?",
    BooleanType: r"true|false",
    TimestampType: r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
    + _UTC_OFFSET
    + "?",
}


def to_string_schema(schema: StructType) -> StructType:
    """Return the schema with every field as a string, for reading raw records before validation."""
    return StructType([StructField(name, StringType()) for name in schema.names])


def parse(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    matches_pattern = text.rlike(rf"\A(?:{_PATTERNS[type(data_type)]})\z")
    normalized = (
        _normalize_iso_timestamp(text) if isinstance(data_type, TimestampType) else text
    )
    return F.when(matches_pattern, normalized.try_cast(data_type))


def _normalize_iso_timestamp(text: Column) -> Column:
    """Fill in omitted seconds and offset. The offset defaults to UTC, where Spark would use the session time zone."""
    has_seconds = F.substring(text, 17, 1) == ":"
    with_seconds = F.when(has_seconds, text).otherwise(
        F.overlay(text, F.lit(":00"), 17, 0)
    )
    return F.concat(
        with_seconds, F.when(text.rlike(_UTC_OFFSET + r"\z"), "").otherwise("Z")
    )
