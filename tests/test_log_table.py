"""Catalog-based retention hides expired date partitions from readers without modifying any files."""

from datetime import date

import pytest

from slateworks.sources.event_log import EventLog
from slateworks.sources.log_table import LogTable
from tests.builders import at, event, create_events_df, values


def test_expired_partitions_stay_hidden_and_files_are_preserved(spark, tmp_path):
    log = EventLog(spark, f"{tmp_path}/the user's log")
    log.append(
        create_events_df(
            spark, *[event(f"e{days}", at(days=-days)) for days in (31, 30, -1)]
        )
    )
    initial_paths = set(tmp_path.rglob("*"))
    table = LogTable(log, "kept_events")
    assert len(table.sync()) == spark.table("kept_events").count() == 3
    assert table.expire(at().date()) == [date(2026, 2, 12)]
    assert table.expire(at().date(), keep_days=90) == []

    log.append(
        create_events_df(
            spark, *[event(f"late{days}", at(days=-days)) for days in (40, 31, 30, 0)]
        )
    )
    assert LogTable(log, "kept_events").sync() == [at().date()]
    assert values(spark.sql("SELECT * FROM kept_events"), "event_id") == [
        "e-1",
        "e30",
        "late0",
        "late30",
    ]
    table.unregister()
    assert initial_paths < set(tmp_path.rglob("*"))
    assert log.read().count() == 7


def test_rejects_table_name_registered_at_different_location(spark, tmp_path):
    table = LogTable(EventLog(spark, f"{tmp_path}/one"), "taken_name")
    with pytest.raises(ValueError, match="leaves its files alone"):
        LogTable(EventLog(spark, f"{tmp_path}/other"), "taken_name")
    table.unregister()
