"""Tests for store key lookups, point-in-time reads and checkpoint mismatch detection."""

import os
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from slateworks.jobs.batch_features import BatchFeatureStore
from slateworks.schemas import EVENT_LOG_SCHEMA, MESSAGE_SCHEMA, REQUEST_SCHEMA
from slateworks.sources.buckets import BUCKET_ROWS_CONF_KEY
from slateworks.sources.keyed_table import SNAPSHOT_TIME_COL, KeyedTable
from slateworks.sources.tables import create_small_df, stream_parquet
from slateworks.sources.topics import FileTopic
from slateworks.streaming.arrival import PendingRowBuffer
from slateworks.streaming.histories import FatigueCounts, RecentItems, UserState
from slateworks.streaming.online_store import OnlineStore
from slateworks.streaming.runner import CheckpointMismatchError
from tests.builders import (
    at,
    click,
    create_events_df,
    message,
    payload,
    values,
    write_table,
)


def bytes_to_read(rows) -> int:
    return sum(
        os.path.getsize(urlparse(path).path)
        for path in rows.inputFiles()
        if "/versions-" in path
    )


def test_lookup_scan_size_stays_bounded_with_ten_times_the_users(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BUCKET_ROWS_CONF_KEY, 125)
    requests = [
        {"request_id": i, "user_id": user_id}
        for i, user_id in enumerate(["7", "77", "nobody"])
    ]

    def measure_lookup(num_users):
        store = OnlineStore(session, f"{tmp_path}/{num_users}")
        ids = F.explode(F.sequence(F.lit(1), F.lit(num_users)))
        clicks_df = create_events_df(session, click("c", at(), None)).withColumn(
            "user_id", ids
        )
        store.tables.write_batch(
            clicks_df.withColumn("user_id", F.col("user_id").cast("string")), 0
        )
        record_exprs = (
            "concat('f:b:u:', user_id) AS store_key",
            "map('clicks_1h', '1') AS fields",
            "ts AS expires_at",
        )
        store.batch.publish(clicks_df.selectExpr(*record_exprs))
        result_df = store.look_up(
            create_small_df(session, requests, REQUEST_SCHEMA), at()
        )
        return (
            values(result_df),
            bytes_to_read(result_df),
            bytes_to_read(store.tables.users.read(at())),
        )

    (small_rows, small_bytes, _), (large_rows, large_bytes, full_scan_bytes) = (
        measure_lookup(500),
        measure_lookup(5_000),
    )
    assert small_rows == large_rows
    assert [found for _, _, _, found, *_ in small_rows] == [True] * 10 + [False] * 4
    assert large_bytes < 1.5 * small_bytes
    assert large_bytes < full_scan_bytes / 10


def test_batch_and_stream_writes_coexist_and_expired_keys_are_not_found(
    spark, tmp_path
):
    store = OnlineStore(spark, f"{tmp_path}/store")
    path = f"{tmp_path}/store"
    record = {
        "store_key": "f:b:u:u",
        "fields": {"ctr_1h": "0.5"},
        "expires_at": at(days=3),
    }
    BatchFeatureStore(spark, path).publish(
        create_small_df(spark, [record], store.batch.table.schema)
    )
    click_payload = payload(
        click("c", at(), None, category="last_seen_ts", item_id="12")
    )
    write_table(
        tmp_path / "topic" / "0.parquet", MESSAGE_SCHEMA, [message(0, click_payload)]
    )
    store.start(
        FileTopic(spark, f"{tmp_path}/topic"), f"{tmp_path}/progress"
    ).awaitTermination()

    requests_df = create_small_df(
        spark,
        [{"request_id": 1, "user_id": "u", "k": 0}, {"request_id": 2}],
        REQUEST_SCHEMA,
    )
    assert values(
        store.look_up(requests_df, at(days=3)).drop("request_id", "found")
    ) == [
        ("f:b:u:u", "ctr_1h", None, 0.5, at(days=3)),
        ("f:u:u:cat", "last_seen_ts", None, 1, at(days=30)),
        ("f:u:u:recent", "0", "12", None, at(days=30)),
        ("f:u:u:stats", "clicks", None, 1, at(days=30)),
        (
            "f:u:u:stats",
            "last_seen_ts",
            "2026-03-15T18:00:00.000000+00:00",
            None,
            at(days=30),
        ),
    ]
    expired_df = store.look_up(requests_df, at(days=30, microseconds=1)).drop(
        "store_key"
    )
    assert values(expired_df) == [(1, "", False, None, None, None)] * 4


def test_reads_table_as_of_any_snapshot_time_after_compaction(spark, tmp_path):
    def sum_by_key(rows):
        return rows.groupBy("key").agg(F.sum("amount").alias("amount"))

    table = KeyedTable(
        spark,
        str(tmp_path),
        ["key"],
        "key string, amount long",
        sum_by_key,
        "key",
        merge_every=2,
    )
    for snapshot_times in ([1, 2], [], [4, 3], [4], [2, 5]):
        rows = [
            {"key": "k", "amount": 10**ts, SNAPSHOT_TIME_COL: ts}
            for ts in snapshot_times
        ]
        table.upsert(
            create_small_df(
                spark, rows, f"key string, amount long, {SNAPSHOT_TIME_COL} long"
            )
        )
    totals = [values(table.read(mark=ts), "amount") for ts in (0, 1, 2, 3, 4, None)]
    assert totals == [[], [10], [210], [1_210], [21_210], [121_210]]
    assert len(table.read(mark=4).inputFiles()) == 2


@pytest.mark.parametrize("kind", [RecentItems, FatigueCounts, UserState, OnlineStore])
def test_rejects_mismatched_store_and_checkpoint_after_one_batch(spark, tmp_path, kind):
    def start_stream(store_dir, checkpoint_dir):
        path = f"{tmp_path}/source"
        source = (
            FileTopic(spark, path)
            if kind is OnlineStore
            else stream_parquet(spark, path, EVENT_LOG_SCHEMA)
        )
        return kind(spark, f"{tmp_path}/{store_dir}").start(
            source, f"{tmp_path}/{checkpoint_dir}"
        )

    write_table(
        tmp_path / "source" / "0.parquet",
        MESSAGE_SCHEMA if kind is OnlineStore else EVENT_LOG_SCHEMA,
        [],
    )
    start_stream("store", "progress").awaitTermination()
    for mismatched_dirs in (("store", "new-progress"), ("new-store", "progress")):
        with pytest.raises(CheckpointMismatchError):
            start_stream(*mismatched_dirs)
    start_stream("store", "progress").awaitTermination()


def test_buffer_is_read_only_when_rows_are_due_and_releases_each_row_once(
    spark, tmp_path
):
    buffer = PendingRowBuffer(spark, str(tmp_path), MESSAGE_SCHEMA, F.col("arrived_at"))
    released = []
    file_counts = []
    for batch_id, (offsets, watermark) in enumerate(
        [([1, 50], 2), ([9], 3), ([], 10), ([4], 5), ([], 60), ([], 70)]
    ):
        batch_df = create_small_df(
            spark, [message(offset, "") for offset in offsets], MESSAGE_SCHEMA
        )
        due_df = buffer.release(
            batch_df, batch_id, lambda: int(at(seconds=watermark).timestamp()) * 10**6
        )
        released.append(values(due_df, "msg_offset"))
        file_counts.append(len(due_df.inputFiles()))
    assert released == [[1], [], [9], [4], [50], []]
    assert file_counts == [0, 0, 1, 0, 1, 0]
