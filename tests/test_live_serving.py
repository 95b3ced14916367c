"""Each response uses the messages that arrived by its snapshot time, regardless of batching or restarts."""

from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slateworks.models.folder import ModelFolder
from slateworks.plans.sql import load_query_sql
from slateworks.plans.streams import serve_from_online_store
from slateworks.schemas import MESSAGE_SCHEMA, REQUEST_SCHEMA
from slateworks.sources.tables import stream_parquet, table_path
from slateworks.sources.topics import FileTopic
from slateworks.streaming.live_serving import LiveServing
from tests import odd_tables
from tests.builders import (
    at,
    click,
    message,
    payload,
    values,
    write_files_in_order,
    write_table,
)
from tests.comparison import open_duckdb, submit_for_selected_tests

EDGE_CASE_TABLES = odd_tables.build()
# Requests for the later snapshot come first, so the rest need a snapshot older than the store's current state.
REQUEST_TIMES = [at(microseconds=-1)] * 70 + [at(minutes=-20)] * 50
REQUESTS = [
    row | {"requested_at": time}
    for row, time in zip(EDGE_CASE_TABLES["rec_requests"], REQUEST_TIMES, strict=True)
]
BATCH_SIZES = {"one": 1, "two": 2, "all": None}


def replay_reference_serving(data_dir: str, requests: list[dict]) -> pa.Table:
    """Run the reference serving query per snapshot on the events received by then, shifted so the snapshot is now."""
    interval = timedelta(minutes=5)
    requests_by_snapshot = {}
    responses = []
    for request in requests:
        requests_by_snapshot.setdefault(
            at() + ((request["requested_at"] - at()) // interval + 1) * interval, []
        ).append(request)
    for snapshot_time, snapshot_requests in requests_by_snapshot.items():
        conn = open_duckdb(data_dir)
        topic = conn.read_parquet(table_path(data_dir, "event_messages"))
        topic.filter(f"arrived_at <= '{snapshot_time}'").create_view("event_messages")
        shift_sql = f"SELECT * REPLACE (ts + to_seconds({(at() - snapshot_time).total_seconds()}) AS ts)"
        conn.execute(
            f"DROP VIEW event_log; CREATE TABLE event_log AS {shift_sql} FROM ({load_query_sql('topic_events')})"
        )
        conn.register("asked", pa.Table.from_pylist(snapshot_requests))
        conn.execute(
            "CREATE OR REPLACE VIEW rec_requests AS SELECT * REPLACE (CAST(k AS INT) AS k) FROM asked"
        )
        columns = f"request_id, rank, TIMESTAMPTZ '{snapshot_time}' AS answered_at, * EXCLUDE (request_id, rank)"
        responses.append(
            conn.sql(
                f"SELECT {columns} FROM ({load_query_sql('recommend_for_requests')})"
            ).to_arrow_table()
        )
    return pa.concat_tables(responses)


@pytest.fixture(scope="module")
def served(spark, odd_dir, tmp_path_factory, request):
    """Run serving for each batch size, crashing just after the first responses are logged and then restarting."""
    root = tmp_path_factory.mktemp("live")
    write_files_in_order(
        root / "topic",
        MESSAGE_SCHEMA,
        [EDGE_CASE_TABLES["event_messages"][part::3] for part in range(3)],
    )
    write_files_in_order(
        root / "requests",
        REQUEST_SCHEMA,
        [REQUESTS[:40], REQUESTS[30:70], [], REQUESTS[70:]],
    )

    def run_with_restart(name):
        def run_stream(serving):
            requests_df = stream_parquet(
                spark, f"{root}/requests", REQUEST_SCHEMA, BATCH_SIZES[name]
            )
            topic = FileTopic(spark, f"{root}/topic", BATCH_SIZES[name])
            serving.start(
                topic, requests_df, f"{root}/{name}/progress"
            ).awaitTermination()

        def log_and_crash(calls_df):
            restarted_job.log.append(calls_df.filter(F.col("call_id") % 2 == 0))
            raise InterruptedError

        serving_args = (
            f"{root}/{name}/store",
            ModelFolder(spark, odd_dir),
            f"{root}/{name}/out",
        )
        failing_job = LiveServing(spark, *serving_args)
        restarted_job = LiveServing(spark, *serving_args)
        failing_job.log.append = log_and_crash
        with pytest.raises(Exception, match="InterruptedError"):
            run_stream(failing_job)
        run_stream(restarted_job)
        return restarted_job

    yield from submit_for_selected_tests(run_with_restart, request)


@pytest.fixture(scope="module")
def expected(odd_dir):
    return replay_reference_serving(odd_dir, REQUESTS)


def test_request_is_buffered_until_snapshot_time_passes_and_response_is_final(
    spark, tmp_path
):
    serving = LiveServing(spark, f"{tmp_path}/store", None, f"{tmp_path}/out")
    checkpoint_dir = f"{tmp_path}/progress"
    requests = [
        {"request_id": i, "user_id": "u", "requested_at": at(seconds=i - 1)}
        for i in (0, 1)
    ]
    write_table(tmp_path / "requests" / "0.parquet", REQUEST_SCHEMA, requests)

    def process_batch(batch_id, arrivals):
        clicks = {
            payload(click(item, at(days=1), None, item_id=item)): time
            for item, time in arrivals.items()
        }
        messages = [
            message(10 * batch_id + i, text, arrived_at=clicks[text])
            for i, text in enumerate(clicks)
        ]
        write_table(
            tmp_path / "topic" / f"{batch_id}.parquet", MESSAGE_SCHEMA, messages
        )
        inputs = FileTopic(spark, f"{tmp_path}/topic"), stream_parquet(
            spark, f"{tmp_path}/requests", REQUEST_SCHEMA
        )
        serving.start(*inputs, checkpoint_dir).awaitTermination()
        return values(serving.answers(), "request_id", "item_id")

    assert process_batch(0, {"a": at()}) == []
    assert process_batch(1, {"b": at(), "c": at(microseconds=1)}) == [
        (0, "a"),
        (0, "b"),
    ]
    serving.flush(
        FileTopic(spark, f"{tmp_path}/topic"), checkpoint_dir, until=at(minutes=5)
    )
    assert values(serving.answers(), "request_id", "item_id") == [
        (0, "a"),
        (0, "b"),
        (1, "a"),
        (1, "b"),
        (1, "c"),
    ]
