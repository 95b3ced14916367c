"""Tests for messages, CSV files, the event log, keyed tables and databases. Malformed inputs are synthetic."""

import gzip
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slateworks.functions.time import HOUR
from slateworks.jobs.catalog import reload_catalog
from slateworks.operators.quality import attribution_coverage
from slateworks.operators.time_filters import recent_events, trailing_window
from slateworks.schemas import EVENT_LOG_SCHEMA, MESSAGE_SCHEMA
from slateworks.sources import csv_files, files, messages
from slateworks.sources.event_log import EventLog
from slateworks.sources.keyed_table import KeyedTable
from slateworks.sources.tables import replace_table, create_small_df
from slateworks.workspace import (
    materialize,
    scratch_space,
    get_shared_dir,
    run_concurrently,
)
from tests.builders import (
    at,
    csv_line,
    event,
    event_line,
    create_events_df,
    message,
    payload,
    values,
    write_table,
)

VALID_EVENT = event("e", at())


def parse_payloads(spark, *payloads):
    return messages.parse_messages(
        create_small_df(
            spark, [message(*pair) for pair in enumerate(payloads)], MESSAGE_SCHEMA
        )
    )


def test_parse_messages_reports_first_matching_rejection_reason(spark):
    expected_reasons = {
        f" \n{payload(VALID_EVENT)}\n": None,
        payload(VALID_EVENT, user_id="", position="-3", is_new_user="true"): None,
        payload(VALID_EVENT)[:-1]: "not_json_object",
        payload(VALID_EVENT) + "}": "not_json_object",
        f"{payload(VALID_EVENT)},{payload(VALID_EVENT)}": "not_json_object",
        f"[{payload(VALID_EVENT)}]": "not_json_object",
        "{}": "missing_field",
        payload(VALID_EVENT, ts=None, value="free"): "missing_field",
        payload(VALID_EVENT, value=None): "bad_value",
        payload(VALID_EVENT, value=99_999_999.995): "bad_value",
        payload(VALID_EVENT, position=" 3"): "bad_value",
        payload(VALID_EVENT, ts="2026-03-15T25:00:00Z"): "bad_value",
    }
    assert values(
        parse_payloads(spark, *expected_reasons), "msg_offset", "reason"
    ) == list(enumerate(expected_reasons.values()))


def test_equivalent_timestamp_formats_parse_to_same_instant(spark):
    timestamps = [
        "2026-03-15T18:00",
        "2026-03-15T18:00:00.000Z",
        "2026-03-15T23:30:00+05:30",
        "2026-03-15T10:00-0800",
    ]
    assert (
        values(
            parse_payloads(spark, *[payload(VALID_EVENT, ts=ts) for ts in timestamps]),
            "event.ts",
        )
        == [at()] * 4
    )


def test_value_is_rounded_half_up_and_defaults_to_zero(spark):
    parsed = parse_payloads(
        spark, payload(VALID_EVENT, value=1.005), payload(VALID_EVENT, ["value"])
    )
    assert values(parsed, "event.value") == [Decimal("0.00"), Decimal("1.01")]


def test_from_kafka_converts_records_to_messages(spark):
    record = {
        "partition": 2,
        "offset": 7,
        "key": "ü".encode(),
        "value": payload(VALID_EVENT).encode(),
        "timestamp": at(),
    }
    records = create_small_df(
        spark,
        [record],
        "partition int, offset long, key binary, value binary, timestamp timestamp",
    )
    assert values(messages.from_kafka(records), *MESSAGE_SCHEMA.names) == [
        (2, 7, "ü", at(), payload(VALID_EVENT))
    ]


def test_to_kafka_keys_replayed_events_by_user(spark):
    encoded = messages.encode_events(
        create_events_df(spark, event("e", at(), user_id="ü")), at()
    )
    assert values(messages.to_kafka(encoded), "key", "value") == [
        ("ü".encode(), encoded.first().payload.encode())
    ]


def test_plain_and_gzip_files_give_the_same_records_and_counts(spark, tmp_path):
    lines = [
        event_line(VALID_EVENT),
        "",
        event_line(VALID_EVENT, user_id=""),
        event_line(VALID_EVENT).replace("home", '"home'),
    ]
    content = "\r\n".join([csv_files.EVENT_HEADER, *lines]).encode()
    (tmp_path / "a.csv").write_bytes(content)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(content))
    loaded = csv_files.read_event_files(spark, [str(tmp_path)])
    assert (loaded.valid, loaded.invalid) == (2, 6)
    assert loaded.records.select(*VALID_EVENT).toArrow().to_pylist() == [
        VALID_EVENT,
        VALID_EVENT,
    ]


def test_multipart_csv_treats_only_first_line_as_header(spark, tmp_path):
    raw_lines = [
        event_line(VALID_EVENT, event_id=f"line{line_no}") for line_no in range(1, 8)
    ]
    raw_lines[3] = csv_files.EVENT_HEADER
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    lines = session.createDataFrame(
        list(enumerate(raw_lines, start=1)), "line_no long, line string"
    )
    csv_files.write_lines(lines, f"{tmp_path}/a.csv")
    loaded = csv_files.read_event_files(spark, [f"{tmp_path}/a.csv"])
    assert len(files.list_files(spark, f"{tmp_path}/a.csv")) > 1
    assert (loaded.valid, loaded.invalid) == (5, 1)
    assert values(loaded.records, "event_id") == [
        "line2",
        "line3",
        "line5",
        "line6",
        "line7",
    ]


def test_csv_export_round_trips_and_overwrites_on_rerun(spark, tmp_path):
    edge_case = event(
        "e",
        at(microseconds=1_999),
        surface=' "a", b\\ ',
        item_id="映画",
        impression_id=None,
    )
    csv_files.export_events(
        create_events_df(spark, event("stale", at(days=-9))), f"{tmp_path}/export"
    )
    csv_files.export_events(create_events_df(spark, edge_case), f"{tmp_path}/export")
    records = csv_files.read_event_files(spark, [f"{tmp_path}/export"]).records
    truncated_timestamps = dict.fromkeys(["ts", "ingested_at"], at(milliseconds=1))
    assert records.select(*edge_case).toArrow().to_pylist() == [
        edge_case | truncated_timestamps
    ]


def test_reload_catalog_overwrites_entire_table(spark, tmp_path):
    for items in (["gone", "kept"], ["kept", "new", "kept"]):
        lines = [
            csv_line(item, "news", "brand", tier, at().isoformat())
            for tier, item in enumerate(items)
        ]
        (tmp_path / "items.csv").write_text(
            "\n".join(["item_id,category,brand,price_tier,created_at", *lines])
        )
        catalog = reload_catalog(spark, f"{tmp_path}/items.csv", f"{tmp_path}/catalog")
    assert values(catalog, "item_id", "price_tier") == [("kept", 0), ("new", 1)]


def test_writers_refuse_to_overwrite_inputs_or_unrelated_files(spark, tmp_path):
    events = create_events_df(spark, VALID_EVENT)
    log = EventLog.working_copy(events)
    (tmp_path / "notes.txt").write_text("keep")
    for output_dir in (log.path, str(tmp_path)):
        for write in (replace_table, csv_files.export_events):
            with pytest.raises(FileExistsError):
                write(events, output_dir)
    stored = replace_table(events, f"{tmp_path}/table")
    with pytest.raises(FileExistsError):
        replace_table(stored, f"{tmp_path}/table")
    assert log.read().count() == stored.count() == 1


def test_event_log_inserts_only_new_keys(spark, tmp_path):
    log = EventLog(spark, f"{tmp_path}/log")
    assert log.insert_absent(create_events_df(spark, VALID_EVENT)).count() == 1
    second_batch = create_events_df(
        spark, VALID_EVENT | {"item_id": "changed"}, event("e", at(days=-40))
    )
    assert values(log.insert_absent(second_batch), "ts") == [at(days=-40)]
    assert values(log.read(), "event_date", "item_id") == [
        (date(2026, 2, 3), "i"),
        (date(2026, 3, 15), "i"),
    ]


def test_uncommitted_files_from_failed_write_are_not_published(spark, tmp_path):
    write_table(
        tmp_path / "_temporary/0/task_0_m_0/event_date=2026-03-15/part-0.parquet",
        EVENT_LOG_SCHEMA,
        [VALID_EVENT],
    )
    log = EventLog(spark, str(tmp_path))
    log.insert_absent(create_events_df(spark, VALID_EVENT))
    assert log.read().count() == 1


def test_time_filters_include_opposite_bounds_and_prune_partitions(spark, capsys):
    log = EventLog.working_copy(
        create_events_df(spark, event("start", at(hours=-1)), event("end", at()))
    ).read()
    for filtered, expected_id in (
        (trailing_window(log, at(), HOUR), "start"),
        (recent_events(log, at(), HOUR), "end"),
    ):
        assert values(filtered, "event_id") == [expected_id]
        filtered.explain("formatted")
        plan = capsys.readouterr().out
        assert "PartitionFilters: [isnotnull(event_date" in plan
        assert "PushedFilters: [IsNotNull(ts), GreaterThan" in plan


def test_retention_deletes_only_expired_partitions_of_working_copy(spark):
    log = EventLog.working_copy(
        create_events_df(
            spark, *[event(f"e{days}", at(days=-days)) for days in (31, 30, -1)]
        )
    )
    unrelated_dir = Path(log.path.removeprefix("file:")) / "_notes"
    unrelated_dir.mkdir()
    assert log.expire(at().date()) == [date(2026, 2, 12)]
    assert log.expire(at().date()) == []
    assert values(log.read(), "event_id") == ["e-1", "e30"]
    assert unrelated_dir.exists()


def test_retention_is_report_only_for_log_at_explicit_path(spark, tmp_path):
    log = EventLog(spark, f"{tmp_path}/log")
    log.append(create_events_df(spark, event("old", at(days=-31))))
    assert log.expire(at().date()) == []
    assert log.expired_days(at().date()) == [date(2026, 2, 12)]


def test_add_column_does_not_rewrite_existing_files(spark):
    old_schema = StructType(
        [field for field in EVENT_LOG_SCHEMA if field.name != "impression_id"]
    )
    log = EventLog.working_copy(create_events_df(spark, event("old", at())), old_schema)
    old_files = set(log.read().inputFiles())
    log.add_column(EVENT_LOG_SCHEMA["impression_id"])
    log.append(create_events_df(spark, event("new", at())))
    assert old_files < set(log.read().inputFiles())
    assert values(attribution_coverage(log.read())) == [
        (at().date(), "impression", 2, 1, 1)
    ]


def test_keyed_table_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], "key string, version int", merge_every=2
    )
    expected = {}
    for version, keys in enumerate([["a", None], ["b"], ["a"], [], [None, "c"]]):
        table.upsert(
            create_small_df(
                spark, [{"key": key, "version": version} for key in keys], table.schema
            )
        )
        expected |= dict.fromkeys(keys, version)
        assert dict(values(table.read())) == expected
    assert values(table.read(before=2)) == [(None, 0), ("a", 0), ("b", 1)]


def test_keyed_table_discovers_thousands_of_versions_with_few_lookups(
    spark, tmp_path, monkeypatch
):
    for span in (1, 16, 256, 4096):
        for start in range(0, 5_000 - span + 1, span):
            (
                version_dir := tmp_path
                / f"versions-{start:012d}-{start + span - 1:012d}"
            ).mkdir()
            (version_dir / "_SUCCESS").touch()
    lookups, original_exists = [], files.exists
    monkeypatch.setattr(
        files, "exists", lambda *args: lookups.append(args) or original_exists(*args)
    )
    monkeypatch.delattr(files, "subfolders")
    assert KeyedTable(spark, str(tmp_path), ["id"], "id long").versions() == 5_000
    assert len(lookups) < 40


def test_keyed_table_ignores_retries_and_uncommitted_writes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id long")
    table.upsert(spark.range(1), version=0)
    table.upsert(spark.range(5), version=0)
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            spark.range(3).filter(F.assert_true(F.col("id") < 2, "lost").isNull()),
            version=1,
        )
    assert values(table.read(), "id") == [0]
    table.upsert(spark.range(2), version=1)
    assert values(table.read(), "id") == [0, 1]
    with pytest.raises(ValueError, match="progress folder"):
        table.upsert(spark.range(1), version=0)


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    outer_table = materialize(spark.range(1))
    with scratch_space(spark):
        scratch_files = run_concurrently(spark, lambda: materialize(spark.range(1)))[
            0
        ].inputFiles()
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path for path in scratch_files
    )
    assert not any(files.exists(spark, path) for path in scratch_files)
    assert outer_table.count() == 1
