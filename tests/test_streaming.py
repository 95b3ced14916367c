"""Tests that streaming results match batch results regardless of batching, late events or replay after a crash."""

from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from slateworks.jobs.recommendations import load_recommender
from slateworks.models.folder import ModelFolder
from slateworks.operators.recommend import ServingState
from slateworks.operators.running_state import lists_as_text
from slateworks.plans.inputs import read_events
from slateworks.schemas import (
    ARRIVAL_ORDER,
    EVENT_LOG_SCHEMA,
    MESSAGE_SCHEMA,
    TABLE_SCHEMAS,
)
from slateworks.sources import files
from slateworks.sources.event_log import EventLog
from slateworks.sources.messages import parse_batch
from slateworks.sources.tables import (
    read_table,
    create_small_df,
    stream_parquet,
    table_path,
)
from slateworks.sources.topics import FileTopic, KafkaTopic
from slateworks.streaming import counters, histories
from slateworks.streaming.arrival import start_in_arrival_order
from slateworks.streaming.ingest import ingest_batch, start_ingest
from slateworks.streaming.labels import ImpressionLabels
from slateworks.streaming.online_store import OnlineStore
from slateworks.streaming.responses import ResponseStore
from slateworks.streaming.runner import RebuildRequiredError
from slateworks.workspace import run_concurrently
from tests.builders import (
    at,
    click,
    event,
    create_events_df,
    delete_batch_commit,
    message,
    payload,
    values,
    write_files_in_order,
    write_table,
)
from tests.comparison import (
    assert_same_rows,
    run_reference_query,
    recorded_frames,
    submit_for_selected_tests,
)

# Maps each reference query name to the source table and class of the job that must match it.
JOBS = {
    "online_feature_store": ("event_messages", OnlineStore),
    "stream_user_expiry": ("event_log", histories.UserState),
    "stream_recommend_requests": ("rec_requests", ResponseStore),
    "stream_impression_labels": ("event_log", ImpressionLabels),
    "stream_fatigue_counts": ("event_log", histories.FatigueCounts),
    "stream_recent_items": ("event_log", histories.RecentItems),
    "stream_trending_items": ("event_log", counters.TrendingItems),
    "stream_user_stats": ("event_log", counters.UserStats),
    "stream_item_stats": ("event_log", counters.ItemStats),
    "stream_item_popularity": ("event_log", counters.ItemPopularity),
    "stream_category_clicks": ("event_log", counters.CategoryClicks),
    "stream_event_rates": ("event_log", counters.EventRates),
    "stream_served_counts": ("serving_log", counters.ServedCounts),
}


def run_batches_with_crash(spark, data_dir, source, work_dir: Path, start_query):
    """Stream a table in three batches, restarting the job for each. Simulate a crash between the second write and its commit."""
    rows = pq.read_table(table_path(data_dir, source)).to_pylist()
    Random(3).shuffle(rows)
    if source == "event_messages":
        rows.sort(key=lambda row: [row[name] for name in ARRIVAL_ORDER])
    for batch_id in range(3):
        batch_rows = rows[batch_id * len(rows) // 3 : (batch_id + 1) * len(rows) // 3]
        write_table(
            work_dir / "source" / f"{batch_id}.parquet",
            TABLE_SCHEMAS[source],
            batch_rows,
        )
        path = f"{work_dir}/source"
        stream = (
            FileTopic(spark, path)
            if source == "event_messages"
            else stream_parquet(spark, path, TABLE_SCHEMAS[source])
        )
        start_query(stream, f"{work_dir}/progress").awaitTermination()
        if batch_id == 1:
            delete_batch_commit(work_dir / "progress", 1)


@pytest.fixture(scope="module")
def after_a_crash(spark, odd_dir, tmp_path_factory, request):
    root = tmp_path_factory.mktemp("streams")

    def run_job(name):
        (source, job_class), job_args = JOBS[name], []
        if job_class is ResponseStore:
            state = ServingState.from_events(read_events(spark, odd_dir), at())
            job_args = [
                lambda requests: load_recommender(
                    state, ModelFolder(spark, odd_dir), "popularity_only"
                )
            ]

        def create_job():
            return job_class(spark, f"{root}/{name}/state", *job_args)

        run_batches_with_crash(
            spark, odd_dir, source, root / name, lambda *args: create_job().start(*args)
        )
        has_ttl = job_class in (
            histories.UserState,
            histories.FatigueCounts,
            OnlineStore,
        )
        result = create_job().read(at()) if has_ttl else create_job().read()
        return (
            lists_as_text(result) if job_class is histories.UserState else result
        ).toArrow()

    yield from submit_for_selected_tests(run_job, request)


def test_ingestion_stores_events_and_quarantines_invalid_messages_exactly_once(
    spark, odd_dir, tmp_path
):
    existing_events = read_events(spark, odd_dir)
    now = at(days=1)
    log = EventLog.working_copy(existing_events)

    def start_query(stream, checkpoint_dir):
        return start_ingest(
            stream, log, f"{tmp_path}/quarantine", checkpoint_dir, clock=lambda: now
        )

    run_batches_with_crash(spark, odd_dir, "event_messages", tmp_path, start_query)
    is_inserted = F.col("ingested_at") == now
    flagged_events = log.read().withColumn("inserted", is_inserted).drop("ingested_at")
    assert_same_rows(
        flagged_events.toArrow(), run_reference_query("ingest_event_stream", odd_dir)
    )
    assert_same_rows(
        log.read().filter(~is_inserted).drop("event_date").toArrow(),
        existing_events.toArrow(),
    )
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine").drop(
        "arrived_at", "arrival_date"
    )
    assert_same_rows(
        quarantined.toArrow(), run_reference_query("quarantine_event_messages", odd_dir)
    )


def test_late_impression_merges_two_fatigue_windows(spark, tmp_path):
    (tmp_path / "source").mkdir()
    job = histories.FatigueCounts(spark, f"{tmp_path}/state")
    stream = stream_parquet(spark, f"{tmp_path}/source", EVENT_LOG_SCHEMA)
    query = job.start(stream, f"{tmp_path}/progress", every=timedelta(milliseconds=200))
    try:
        for hours, expected_count in (([-15, -10, 0], 1), ([-6], 4)):
            write_table(
                tmp_path / "next",
                EVENT_LOG_SCHEMA,
                [event(f"e{hour}", at(hours=hour)) for hour in hours],
            )
            (tmp_path / "next").rename(
                tmp_path / "source" / f"{expected_count}.parquet"
            )
            query.processAllAvailable()
            assert values(job.read(at(hours=6)), "seen") == [expected_count]
    finally:
        query.stop()
    assert job.read(at(hours=6, microseconds=1)).isEmpty()


@pytest.mark.parametrize("batch_size", [1, 2, None])
def test_deduplication_keeps_earliest_arrival_regardless_of_file_order(
    spark, tmp_path, batch_size
):
    def make_message(event_id, partition, arrival_seconds):
        body = payload(event(event_id, at(), item_id=f"{event_id} from {partition}"))
        return message(
            ord(event_id),
            body,
            partition_id=partition,
            arrived_at=at(seconds=arrival_seconds),
        )

    oldest = [make_message("a", 0, 1), make_message("b", 0, 8), make_message("c", 2, 5)]
    middle = [make_message("b", 1, 3), make_message("d", 1, 9)]
    newest = [make_message("a", 3, 4), make_message("c", 1, 5), make_message("d", 3, 6)]
    write_files_in_order(
        tmp_path / "the topic", MESSAGE_SCHEMA, [oldest, middle, [], newest]
    )
    topic = FileTopic(spark, f"{tmp_path}/the topic", batch_size)
    log = EventLog(spark, f"{tmp_path}/log")
    store = OnlineStore(spark, f"{tmp_path}/store")
    for query in start_ingest(
        topic, log, f"{tmp_path}/bad", f"{tmp_path}/p1"
    ), store.start(topic, f"{tmp_path}/p2"):
        query.awaitTermination()

    expected_items = ["a from 0", "b from 1", "c from 1", "d from 3"]
    assert values(log.read(), "item_id") == expected_items
    assert values(store.tables.items.read(), "item_id", "impressions") == [
        (item, 1) for item in expected_items
    ]


def test_replayed_batch_emits_same_messages_despite_new_arrivals(spark, tmp_path):
    emitted_offsets = []
    topic = FileTopic(spark, f"{tmp_path}/topic", batch_size=1)

    def crash_once(batch, batch_id):
        emitted_offsets.append(values(batch, "msg_offset"))
        if len(emitted_offsets) == 2:
            raise InterruptedError

    input_batches = [
        [message(offset, "") for offset in offsets] for offsets in ([1, 9], [3, 7], [5])
    ]
    write_files_in_order(tmp_path / "topic", MESSAGE_SCHEMA, input_batches)
    with pytest.raises(Exception, match="InterruptedError"):
        start_in_arrival_order(
            topic, crash_once, f"{tmp_path}/progress", None
        ).awaitTermination()
    write_files_in_order(
        tmp_path / "topic", MESSAGE_SCHEMA, [[message(2, "")]], first_age=3
    )
    start_in_arrival_order(
        topic, crash_once, f"{tmp_path}/progress", None
    ).awaitTermination()
    assert emitted_offsets == [[1], [3], [3], [], [2, 5, 7, 9]]


def test_full_kafka_batch_waits_for_slowest_partition(spark):
    batch = create_small_df(
        spark,
        [message(offset, "", partition_id=offset % 2) for offset in (1, 2, 4, 9)],
        MESSAGE_SCHEMA,
    )
    watermarks = [
        KafkaTopic(spark, "unused", "events", limit).next_arrival(batch, "")
        for limit in (4, 100)
    ]
    assert watermarks == [at(seconds=4).timestamp() * 1e6, None]


def test_rows_read_per_batch_do_not_grow_with_history(spark, tmp_path, monkeypatch):
    def make_daily_messages(day):
        payloads = [
            payload(event(f"e{i}", at(days=day), user_id=str(i % 5))) for i in range(20)
        ]
        return [
            message(100 * day + i, body, arrived_at=at(days=day))
            for i, body in enumerate([*payloads, "bad"])
        ]

    def write_batch(days, batch_id):
        batch = parse_batch(
            create_small_df(
                spark,
                [row for day in days for row in make_daily_messages(day)],
                MESSAGE_SCHEMA,
            )
        )
        run_concurrently(
            spark,
            lambda: store.write_batch(batch, batch_id),
            lambda: ingest_batch(batch, log, f"{tmp_path}/quarantine", at()),
        )

    def measure_rows_read(day, batch_id):
        with recorded_frames() as frames:
            write_batch([day], batch_id)
        paths = {
            path.removeprefix("file:")
            for df in frames
            for path in df.inputFiles()
            if str(tmp_path) in path
        }
        return sum(pq.read_metadata(path).num_rows for path in paths)

    store = OnlineStore(spark, f"{tmp_path}/store")
    log = EventLog(spark, f"{tmp_path}/log")
    for function_name in ("subfolders", "list_files"):
        monkeypatch.delattr(files, function_name)
    write_batch([0], 0)
    baseline_rows_read = measure_rows_read(0, 1)
    write_batch(range(1, 5), 2)
    write_batch(range(5, 10), 3)
    assert measure_rows_read(9, 4) == baseline_rows_read == 20 + 20 + 1
    assert (
        values(store.tables.items.read(), "impressions")
        == [log.read().count()]
        == [200]
    )


def test_online_store_counts_rejected_batch_when_retried_with_new_id(spark, tmp_path):
    store = OnlineStore(spark, str(tmp_path))
    batch = parse_batch(
        create_small_df(spark, [message(0, payload(event("e", at())))], MESSAGE_SCHEMA)
    )
    store.write_batch(batch.limit(0), 0)
    store.write_batch(batch.limit(0), 1)
    with pytest.raises(ValueError, match="progress folder"):
        store.write_batch(batch, 0)
    store.write_batch(batch, 2)
    assert values(store.tables.items.read(), "impressions") == [1]


def test_stream_requires_rebuild_after_processed_partition_is_backfilled(
    spark, tmp_path
):
    log = EventLog(spark, f"{tmp_path}/log")
    job = counters.ItemPopularity(spark, f"{tmp_path}/state")
    for days in (0, -1):
        log.replace_days(
            create_events_df(spark, click("c", at(days=days), None)),
            [at(days=days).date()],
        )
        job.follow(log, f"{tmp_path}/progress").awaitTermination()
    log.replace_days(create_events_df(spark, click("c", at(), None)), [at().date()])
    with pytest.raises(RebuildRequiredError, match="Rebuild"):
        job.follow(log, f"{tmp_path}/progress")
    rebuilt = counters.ItemPopularity(spark, f"{tmp_path}/rebuilt")
    rebuilt.follow(log, f"{tmp_path}/new-progress").awaitTermination()
    assert values(job.read()) == values(rebuilt.read()) == [("i", 2)]
