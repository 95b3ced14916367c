"""Decode, validate and encode the keyed JSON messages of the event topic."""

import logging
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from slateworks.functions.parsing import to_string_schema, parse
from slateworks.functions.time import timestamp_literal, format_iso_timestamp
from slateworks.operators.ordering import with_row_number
from slateworks.operators.relational import first_per_key, with_computed_once
from slateworks.schemas import (
    ARRIVAL_ORDER,
    EVENT_SCHEMA,
    EVENT_KEY,
    MESSAGE_KEY,
    TIME_ORDER,
)
from slateworks.sources.tables import replace_table
from slateworks.workspace import materialize

logger = logging.getLogger(__name__)

TOPIC_PARTITIONS = 3

_REQUIRED_FIELDS = [
    name for name in EVENT_SCHEMA.names if name not in ("value", "impression_id")
]
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload into ``raw`` string fields and a typed ``event``, with a rejection ``reason`` if malformed.

    The reason is the first match among ``not_json_object``, ``missing_field`` and ``bad_value``.
    Supports batch and streaming DataFrames, and parses each payload once.
    """
    # The JSON parser ignores text after the first value. Wrap the payload in an array to make that an error.
    wrapped = F.concat(F.lit("["), "payload", F.lit(",null]"))
    has_braces = F.btrim("payload", F.lit(" \t\r\n")).like("{%}")
    values = F.when(
        has_braces,
        F.from_json(
            wrapped, ArrayType(to_string_schema(EVENT_SCHEMA)), _STRICT_JSON_OPTIONS
        ),
    )
    parsed = with_computed_once(messages, "raw", values)
    parsed = parsed.withColumn("raw", F.when(F.size("raw") == 2, F.get("raw", 0)))

    typed = {
        field.name: parse(F.col("raw")[field.name], field.dataType)
        for field in EVENT_SCHEMA
    }
    value_missing = F.col("raw.value").isNull() & ~F.array_contains(
        F.json_object_keys("payload"), "value"
    )
    typed["value"] = F.when(
        value_missing, F.lit(0).cast(EVENT_SCHEMA["value"].dataType)
    ).otherwise(typed["value"])
    event = F.struct(*[value.alias(name) for name, value in typed.items()])

    reason = (
        F.when(F.col("raw").isNull(), "not_json_object")
        .when(_any_null("raw", _REQUIRED_FIELDS), "missing_field")
        .when(_any_null("event", [*_REQUIRED_FIELDS, "value"]), "bad_value")
    )
    return with_computed_once(parsed, "event", event).withColumn("reason", reason)


def parse_batch(messages: DataFrame) -> DataFrame:
    """Run :func:`parse_messages` and materialize the result for reuse. Only malformed messages keep their payload."""
    invalid_payload = F.when(F.col("reason").isNotNull(), F.col("payload")).alias(
        "payload"
    )
    return materialize(
        parse_messages(messages).select(
            *ARRIVAL_ORDER, "event", "reason", invalid_payload
        ),
        "batch",
    )


def _any_null(struct_col: str, fields: list[str]) -> Column:
    return reduce(or_, [F.col(struct_col)[name].isNull() for name in fields])


def get_valid_messages(parsed: DataFrame) -> DataFrame:
    """Return one typed row per valid message. Redeliveries are deduplicated; events resent as new messages are not."""
    return (
        parsed.filter(F.col("reason").isNull())
        .select(*MESSAGE_KEY, "event.*")
        .distinct()
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return one row per malformed message, with its original payload, rejection reason and arrival time."""
    malformed = parsed.filter(F.col("reason").isNotNull())
    return malformed.select(*MESSAGE_KEY, "payload", "reason", "arrived_at").distinct()


def quarantine(messages: DataFrame, path: str) -> DataFrame:
    """Write a table's malformed messages to ``path`` and return them, logging the accepted and rejected counts."""
    is_invalid = F.col("reason").isNotNull()
    counts = Observation()
    invalid_payload = F.when(is_invalid, F.col("payload")).alias("payload")
    parsed = (
        parse_messages(messages)
        .select(*MESSAGE_KEY, invalid_payload, "reason")
        .distinct()
    )
    observed = parsed.observe(
        counts,
        F.count_if(~is_invalid).alias("accepted"),
        F.count_if(is_invalid).alias("rejected"),
    )
    quarantined = replace_table(observed.filter(is_invalid), path)
    logger.info("%(accepted)d messages accepted, %(rejected)d rejected", counts.get)
    return quarantined


def deduplicate_events(parsed: DataFrame, *extra_cols: Column) -> DataFrame:
    """Deduplicate valid messages by ``(event_id, ts)``, keeping the earliest arrival."""
    valid = parsed.filter(F.col("reason").isNull()).select(*ARRIVAL_ORDER, "event.*")
    return first_per_key(valid, EVENT_KEY, ARRIVAL_ORDER).select(
        *EVENT_SCHEMA.names, *extra_cols
    )


def encode_events(
    events: DataFrame, sent_at: datetime, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Encode events as messages keyed by user. A user's messages share a partition, with offsets in event-time order.

    Offsets are assigned after a range sort and have gaps, so even a skewed user key is written by multiple tasks.
    """
    fields = [
        format_iso_timestamp("ts").alias("ts") if name == "ts" else name
        for name in EVENT_SCHEMA.names
    ]
    return events.orderBy("user_id", *TIME_ORDER).select(
        F.pmod(F.xxhash64("user_id"), F.lit(num_partitions)).alias("partition_id"),
        F.monotonically_increasing_id().alias("msg_offset"),
        F.col("user_id").alias("msg_key"),
        timestamp_literal(sent_at).alias("arrived_at"),
        F.to_json(F.struct(*fields)).alias("payload"),
    )


def with_key_sequence(messages: DataFrame) -> DataFrame:
    """Add ``user_seq``, the 1-based sequence number of each message within its key, in consumption order."""
    return with_row_number(messages, ["msg_key"], MESSAGE_KEY, "user_seq", start=1)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to key/value records for Spark's Kafka sink."""
    return messages.select(
        F.col("msg_key").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
    )
