"""Builders for small test datasets. All IDs and values are synthetic."""

import json
import os
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slateworks.plans.inputs import AS_OF
from slateworks.schemas import EVENT_SCHEMA, EVENT_LOG_SCHEMA
from slateworks.sources.csv_files import EVENT_FILE_SCHEMA
from slateworks.sources.tables import create_small_df


def at(**offset: float) -> datetime:
    """Return a timestamp relative to ``AS_OF``, the queries' reference time."""
    return AS_OF + timedelta(**offset)


def event(
    event_id: str, ts: datetime, event_type: str = "impression", **fields
) -> dict:
    defaults = {
        "user_id": "u",
        "item_id": "i",
        "session_id": "s",
        "surface": "home",
        "device": "web",
        "position": 0,
        "is_new_user": False,
        "category": "drama",
        "price_tier": 1,
        "value": Decimal(0),
        "impression_id": event_id,
        "ingested_at": ts,
    }
    return {
        "event_id": event_id,
        "event_type": event_type,
        "ts": ts,
        **defaults,
        **fields,
    }


def click(event_id: str, ts: datetime, on: str | None, **fields) -> dict:
    return event(event_id, ts, "click", impression_id=on, **fields)


def create_events_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_small_df(spark, rows, EVENT_LOG_SCHEMA)


def payload(row: dict, without: Iterable[str] = (), **changes) -> str:
    """Serialize an event as a JSON message payload."""
    fields = {name: row[name] for name in EVENT_SCHEMA.names} | {
        "ts": row["ts"].isoformat(),
        "value": float(row["value"]),
    }
    return json.dumps(
        {
            name: value
            for name, value in (fields | changes).items()
            if name not in without
        }
    )


def message(offset: int, text: str | None, **fields) -> dict:
    return {
        "partition_id": 0,
        "msg_offset": offset,
        "arrived_at": at(seconds=offset),
        "payload": text,
        **fields,
    }


def csv_line(*fields: object) -> str:
    texts = ["" if field is None else str(field) for field in fields]
    return ",".join(
        '"' + text.replace('"', '""') + '"' if {",", '"'} & set(text) else text
        for text in texts
    )


def event_line(row: dict, **changes) -> str:
    """Serialize an event as a line of a staged CSV file."""
    timestamps = {name: row[name].isoformat() for name in ("ts", "ingested_at")}
    fields = (
        row | timestamps | {"is_new_user": str(row["is_new_user"]).lower()} | changes
    )
    return csv_line(*[fields[name] for name in EVENT_FILE_SCHEMA.names])


def write_table(path: Path, schema: StructType, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_files_in_order(
    directory: Path, schema: StructType, files: Iterable[list[dict]], first_age: int = 0
) -> None:
    """Write Parquet files with increasing modification times so a stream reads them in the given order."""
    for index, rows in enumerate(files, start=first_age):
        write_table(directory / f"{index}.parquet", schema, rows)
        os.utime(directory / f"{index}.parquet", (at(seconds=index).timestamp(),) * 2)


def delete_batch_commit(checkpoint_path: Path, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a query stopping just before the commit."""
    for filename in (str(batch_id), f".{batch_id}.crc"):
        (checkpoint_path / "commits" / filename).unlink()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns into a sorted list: scalars for one column, tuples otherwise."""
    rows = [
        tuple(row.values())
        for row in df.select(*columns or ["*"]).toArrow().to_pylist()
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
