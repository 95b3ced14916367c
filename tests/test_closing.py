"""Minute counts and expiry notices are emitted once, when the watermark passes them, and their state is evicted."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from slateworks.functions.events import FUNNEL
from slateworks.schemas import EVENT_LOG_SCHEMA
from slateworks.sources.arriving_files import EventLogSource
from slateworks.streaming.closing import FinalizedMinuteCounts, ExpiryNotices
from slateworks.streaming.runner import await_all
from tests import odd_tables
from tests.builders import (
    at,
    click,
    event,
    delete_batch_commit,
    values,
    write_files_in_order,
    write_table,
)
from tests.comparison import (
    assert_same_rows,
    run_reference_query,
    submit_for_selected_tests,
)

JOBS = {
    "stream_closed_minutes": FinalizedMinuteCounts,
    "stream_expiry_notices": ExpiryNotices,
}


def read_state_keys(spark, checkpoint_dir, *columns):
    """Return the state store keys, excluding the latest clock tick, which has no key."""
    return values(
        spark.read.load(f"{checkpoint_dir}/closing", "statestore")
        .select("key.*")
        .dropna(),
        *columns,
    )


@pytest.fixture(scope="module")
def out_of_order(spark, tmp_path_factory, request):
    """Run each job twice on files that overlap in time, one per batch, deleting the first run's last commit."""
    root = tmp_path_factory.mktemp("closing")
    rows = sorted(odd_tables.build()["event_log"], key=lambda row: row["ingested_at"])
    early = rows[: len(rows) // 2]
    late = rows[len(rows) // 2 :]

    def run_job(name):
        job = JOBS[name](spark, f"{root}/{name}/out")
        source = EventLogSource(spark, f"{root}/{name}/log", batch_size=1)
        write_files_in_order(
            root / name / "log",
            EVENT_LOG_SCHEMA,
            [early[100::2], early[:100] + early[101::2]],
        )
        await_all(*job.start(source, f"{root}/{name}/progress"))
        first_run_files = set(job.closed().inputFiles())
        delete_batch_commit(root / name / "progress", 1)
        write_files_in_order(
            root / name / "log", EVENT_LOG_SCHEMA, [late[50:], late[:50]], first_age=2
        )
        await_all(*job.start(source, f"{root}/{name}/progress"))
        return job, first_run_files

    yield from submit_for_selected_tests(run_job, request)


@pytest.mark.parametrize("name", JOBS)
def test_output_is_unaffected_by_file_order_restarts_and_replay(
    name, out_of_order, odd_dir
):
    job, first_run_files = out_of_order[name].result()
    result_df = job.read() if isinstance(job, FinalizedMinuteCounts) else job.closed()
    assert_same_rows(result_df.toArrow(), run_reference_query(name, odd_dir))
    assert set() < first_run_files < set(job.closed().inputFiles())


@pytest.mark.parametrize("name", ["stream_closed_minutes"])
def test_minute_counts_and_corrections_sum_to_total_counts(name, out_of_order, odd_dir):
    counts_df = out_of_order[name].result()[0].read()
    assert {"closed", "correction"} <= set(values(counts_df, "kind"))
    totals_df = counts_df.groupBy("minute_start").agg(
        *[F.sum(column).alias(column) for column in FUNNEL]
    )
    assert_same_rows(
        totals_df.toArrow(),
        run_reference_query("stream_event_rates", odd_dir).drop_columns("ctr"),
    )


def test_running_job_finalizes_minute_at_cutoff_and_never_reopens_it(spark, tmp_path):
    def process_events(*rows):
        write_table(tmp_path / "next", EVENT_LOG_SCHEMA, rows)
        (tmp_path / "next").rename(tmp_path / "log" / f"{rows[0]['event_id']}.parquet")
        for query in queries:
            query.processAllAvailable()
        return values(job.read(), "minute_start", "kind", "events")

    (tmp_path / "log").mkdir()
    job = FinalizedMinuteCounts(spark, f"{tmp_path}/out")
    future_row = (at(hours=1), "open", 1)
    queries = job.start(
        EventLogSource(spark, f"{tmp_path}/log"),
        f"{tmp_path}/progress",
        timedelta(milliseconds=200),
    )
    try:
        on_time = event(
            "a", at(seconds=59), ingested_at=at(minutes=16, microseconds=-1)
        )
        assert process_events(
            on_time, event("early", at(hours=1), ingested_at=at())
        ) == [(at(), "open", 1), future_row]
        late = event("b", at(), ingested_at=at(minutes=16))
        assert process_events(late) == [
            (at(), "closed", 1),
            (at(), "correction", 1),
            future_row,
        ]
        assert process_events(event("mislaid", at())) == [
            (at(), "closed", 1),
            (at(), "correction", 2),
            future_row,
        ]
    finally:
        for query in queries:
            query.stop()
    assert read_state_keys(spark, tmp_path / "progress", "minute_start") == [
        at(hours=1)
    ]


def test_idle_key_emits_expiry_notice_just_after_ttl_and_is_evicted(spark, tmp_path):
    def process_events(*rows):
        write_table(
            tmp_path / "log" / f"{rows[0]['event_id']}.parquet", EVENT_LOG_SCHEMA, rows
        )
        await_all(
            *job.start(EventLogSource(spark, f"{tmp_path}/log"), f"{tmp_path}/progress")
        )
        return values(job.closed())

    job = ExpiryNotices(spark, f"{tmp_path}/out")
    impressions = [event(f"e{hour}", at(hours=hour)) for hour in (0, 6, 12)]
    assert process_events(*impressions[:2], click("c", at(hours=12), None)) == []
    fatigue_notice = ("fatigue", "u", "i", at(), at(hours=18), 3, 0)
    assert process_events(
        impressions[2], click("other", at(hours=18, microseconds=1), None, user_id="v")
    ) == [fatigue_notice]
    user_notice = ("user", "u", "", at(), at(days=30, hours=12), 3, 1)
    assert process_events(click("last", at(days=30, hours=13), None, user_id="v")) == [
        fatigue_notice,
        user_notice,
    ]
    assert read_state_keys(spark, tmp_path / "progress", "kind", "user_id") == [
        ("user", "v")
    ]
