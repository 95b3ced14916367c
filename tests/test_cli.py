"""End-to-end CLI tests, from an empty directory to served recommendations."""

import pytest

from slateworks import cli
from slateworks.plans.inputs import read_calls
from slateworks.plans.monitoring import consumer_lag_history
from slateworks.schemas import MESSAGE_SCHEMA, REQUEST_SCHEMA
from slateworks.streaming.closing import FinalizedMinuteCounts
from slateworks.streaming.counters import UserStats
from slateworks.streaming.responses import ResponseStore
from tests.builders import (
    at,
    click,
    event,
    create_events_df,
    message,
    payload,
    values,
    write_table,
)
from tests.comparison import assert_same_rows, run_reference_query


@pytest.fixture
def run(spark, monkeypatch):
    def run_command(command, **options):
        return cli.main(
            [
                command,
                *[
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ],
            ]
        )

    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return run_command


def test_stream_processes_incremental_database_imports(run, spark, tmp_path):
    url = f"jdbc:derby:memory:{tmp_path.name}"
    log = tmp_path / "log"
    store = tmp_path / "store"
    create_events_df(
        spark, *[event(f"e{days}", at(days=-days)) for days in (1, 2, 3)]
    ).write.jdbc(f"{url};create=true", "e")
    for days in (2, 3):
        assert (
            run(
                "import-database",
                url=url,
                table="e",
                log=log,
                since=at(days=-days).isoformat(),
            )
            == 0
        )
        assert (
            run(
                "stream",
                keep="user-stats",
                source=log,
                store=store,
                progress=tmp_path / "progress",
            )
            == 0
        )
        assert values(UserStats(spark, str(store)).read(), "impressions") == [days]


def test_responses_reflect_clicks_arriving_between_batches(run, spark, tmp_path):
    topic, requests, online, store = (
        tmp_path / name for name in ("topic", "requests", "online", "store")
    )
    for batch, items in enumerate(["a", "bb"]):
        clicks = [
            payload(click(f"{item}{i}", at(), None, item_id=item))
            for i, item in enumerate(items)
        ]
        write_table(
            topic / f"{batch}.parquet",
            MESSAGE_SCHEMA,
            [message(*record) for record in enumerate(clicks, 10 * batch)],
        )
        request = {"request_id": batch, "user_id": "u", "requested_at": at()}
        write_table(requests / f"{batch}.parquet", REQUEST_SCHEMA, [request])
        assert (
            run(
                "online-store",
                topic=topic,
                store=online,
                progress=tmp_path / "feature-progress",
            )
            == 0
        )
        paths = {
            "requests": requests,
            "online_store": online,
            "store": store,
            "progress": tmp_path / "progress",
        }
        assert (
            run("respond", **paths, models=tmp_path / "none", now=at().isoformat()) == 0
        )
    assert values(
        ResponseStore(spark, str(store), None).read(), "request_id", "item_ids"
    ) == [(0, "a"), (1, "b,a")]
    assert values(read_calls(spark, str(store)), "served.item_id") == [
        ["a"],
        ["b", "a"],
    ]


def test_serve_report_and_lookup_end_to_end(run, spark, tmp_path):
    paths = {
        name: tmp_path / name
        for name in ("topic", "requests", "store", "models", "out", "progress")
    }
    write_table(
        paths["topic"] / "0.parquet",
        MESSAGE_SCHEMA,
        [message(0, payload(click("c", at(), None)))],
    )
    write_table(
        paths["requests"] / "0.parquet",
        REQUEST_SCHEMA,
        [{"request_id": 1, "user_id": "u", "requested_at": at()}],
    )
    assert run("serve", **paths, flush_until=at(minutes=5).isoformat()) == 0
    assert run("serve", **paths | {"progress": tmp_path / "foreign"}) == 1
    assert run("serving-report", data=paths["out"], out=tmp_path / "reports") == 0
    assert values(
        spark.read.parquet(f"{tmp_path}/reports/served_totals"),
        "item_id",
        "times_served",
    ) == [("i", 1)]
    lookup_options = {
        "store": paths["store"],
        "requests": paths["requests"],
        "now": at().isoformat(),
    }
    assert run("lookup", **lookup_options, out=tmp_path / "features") == 0
    assert (
        values(spark.read.parquet(f"{tmp_path}/features"), "found")
        == [False] + [True] * 4
    )


def test_ingests_log_with_offset_tracking_finalizes_minutes_and_registers_table(
    run, spark, odd_dir, tmp_path
):
    topic, log, records = (tmp_path / name for name in ("topic", "log", "records"))
    messages = [
        message(days, payload(event(f"e{days}", at(days=-days)))) for days in (0, 40)
    ]
    write_table(topic / "0.parquet", MESSAGE_SCHEMA, messages)
    assert run("sample-offsets", topic=topic, recorded=records) == 0
    ingest_options = {
        "quarantine": tmp_path / "bad",
        "progress": tmp_path / "progress",
        "records": records,
    }
    assert run("ingest", topic=topic, log=log, **ingest_options) == 0
    assert run("sample-offsets", topic=topic, recorded=records) == 0
    assert values(consumer_lag_history(spark, str(records)), "total_lag") == [
        0,
        41,
        41,
        41,
    ]

    assert (
        run(
            "close-minutes",
            log=log,
            out=tmp_path / "minutes",
            progress=tmp_path / "closing",
        )
        == 0
    )
    assert values(
        FinalizedMinuteCounts(spark, f"{tmp_path}/minutes").read(), "events"
    ) == [1, 1]
    assert run("log-table", log=log, sql_name="ingested", now=at().isoformat()) == 0
    assert values(spark.table("ingested"), "event_id") == ["e0"]
    assert run("export-pipelines", models=odd_dir, out=tmp_path / "exported") == 0


@pytest.mark.parametrize("command", [name for name, *_ in cli._commands])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    assert f"usage: slateworks {command}" in capsys.readouterr().out


def test_runs_query_by_name(run, spark, odd_dir, tmp_path):
    assert (
        run("query", name="head_concentration", data=odd_dir, save=tmp_path / "result")
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result").toArrow(),
        run_reference_query("head_concentration", odd_dir),
    )


def test_missing_log_path_raises_instead_of_returning_empty_result(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("ranking-set", log=tmp_path / "missing", out=tmp_path / "set")
