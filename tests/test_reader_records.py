"""Tests for the lag and timing metrics recorded by stream readers. The malformed payloads are synthetic."""

import pytest

from slateworks.jobs.replay_drill import ReplayDrill
from slateworks.plans.monitoring import consumer_lag_history
from slateworks.schemas import MESSAGE_SCHEMA
from slateworks.sources.event_log import EventLog
from slateworks.sources.tables import create_small_df
from slateworks.streaming.readers import FEATURE_READER, READERS
from tests.builders import at, event, message, payload, values


def make_message(partition, offset, day, raw_payload=None):
    valid_payload = payload(event(f"e{partition}-{offset}", at(days=day)))
    return message(
        offset,
        raw_payload or valid_payload,
        partition_id=partition,
        arrived_at=at(days=day),
    )


def test_replay_resumed_after_crash_counts_messages_and_batches_exactly_once(
    spark, tmp_path
):
    first_day = [
        make_message(0, 5, 0),
        make_message(0, 5, 0),
        make_message(0, 8, 0, "{"),
    ]
    second_day = [
        make_message(0, 9, 1),
        make_message(1, 100, 1, "[]"),
        make_message(1, 101, 1),
        make_message(1, 100, 1, "[]"),
    ]
    messages = create_small_df(spark, first_day + second_day, MESSAGE_SCHEMA)
    log = EventLog(spark, f"{tmp_path}/log")
    failing_replay, replay = (ReplayDrill(spark, f"{tmp_path}/drill") for _ in range(2))

    def record_and_crash(reader, *batch_args):
        replay.records.add_batch(reader, *batch_args)
        if reader == FEATURE_READER:
            raise InterruptedError

    failing_replay.records.add_batch = record_and_crash
    with pytest.raises(Exception, match="InterruptedError"):
        failing_replay.run(messages, log)
    replay.run(messages, log)

    report = values(replay.report())
    expected_stats = [
        (at().date(), 1, 4, 0, 2, 1, 1),
        (at(days=1).date(), 2, 3, 0, 3, 1, 1),
    ]
    assert [row[:8] for row in report] == [
        (reader, *stats) for reader in READERS for stats in expected_stats
    ]
    assert all(0 < median == tail for *_, median, _, tail in report)
    assert values(consumer_lag_history(spark, replay.folder), "total_lag") == [
        0,
        0,
        0,
        0,
        3,
        3,
        4,
        4,
    ]
    assert (
        values(replay.store.tables.items.read(), "impressions")
        == [log.read().count()]
        == [3]
    )
