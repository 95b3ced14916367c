"""Batch jobs are safe to interrupt and rerun, and they report failures."""

import logging
import re
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from slateworks.jobs.backfill import backfill, open_ledger
from slateworks.jobs.batch_features import (
    USER_FEATURE_SET,
    BatchFeatureStore,
    run_hourly_features,
    write_snapshot,
)
from slateworks.jobs.recommendations import serve_requests, load_recommender
from slateworks.jobs.training_sets import build_ranking_set
from slateworks.jobs.validation import InvalidLogError, validate_log
from slateworks.models.folder import ModelFolder
from slateworks.operators.recommend import ServingState
from slateworks.operators.traffic import freshness
from slateworks.plans.features import publish_batch_features
from slateworks.plans.inputs import read_events
from slateworks.plans.sql import load_query_sql
from slateworks.schemas import CATALOG_SCHEMA, REQUEST_SCHEMA
from slateworks.sources.csv_files import EVENT_FILE_SCHEMA
from slateworks.sources.event_log import EventLog
from slateworks.sources.keyed_table import KeyedTable
from slateworks.sources.tables import read_table, create_small_df
from tests.builders import (
    at,
    click,
    csv_line,
    event,
    event_line,
    create_events_df,
    values,
)
from tests.comparison import open_duckdb, plan_of, recorded_frames


def test_interrupted_backfill_resumes_and_produces_same_log(
    spark, tmp_path, monkeypatch
):
    staging_dir = tmp_path / "staged files"
    staging_dir.mkdir()
    staged_files = {
        "events_20260313_000.csv": [
            event("a", at(days=-2)),
            event("misfiled", at(days=-1)),
        ],
        "spill_20260313_000.csv": [
            event("spilled", at(days=-1)),
            event("b", at(days=-1), item_id="loses"),
        ],
        "events_20260314_000.csv": [event("b", at(days=-1))],
    }
    for name, rows in staged_files.items():
        (staging_dir / name).write_text(
            "\n".join([csv_line(*EVENT_FILE_SCHEMA.names), *map(event_line, rows)])
        )
    (staging_dir / "items.csv").write_text(
        f"{csv_line(*CATALOG_SCHEMA.names)}\ni,drama,brand,1,{at().isoformat()}"
    )
    log = EventLog.working_copy(
        create_events_df(
            spark, event("replaced", at(days=-1)), event("other day", at())
        )
    )

    def run_backfill():
        return backfill(
            str(staging_dir),
            log,
            f"{tmp_path}/ledger",
            f"{tmp_path}/catalog",
            days_per_step=1,
        )

    def upsert_first_day_then_fail(ledger, df):
        if ledger.read().count():
            raise InterruptedError
        return original_upsert(ledger, df)

    original_upsert = KeyedTable.upsert
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", upsert_first_day_then_fail)
        run_backfill()

    resumed = values(run_backfill(), "status", "stored_rows", "spill_rows")
    assert resumed == [("loaded", 2, 1), ("other", 1, 0), ("skipped", 1, 0)]
    assert values(run_backfill(), "status", "spill_rows") == [
        ("other", 0),
        ("skipped", 0),
        ("skipped", 0),
    ]
    assert values(log.read(), "event_id", "item_id") == [
        ("a", "i"),
        ("b", "i"),
        ("other day", "i"),
        ("spilled", "i"),
    ]
    ledger_df = open_ledger(spark, f"{tmp_path}/ledger").read()
    assert values(ledger_df, "load_day", "row_count") == [
        (date(2026, 3, 13), 1),
        (date(2026, 3, 14), 1),
    ]


def test_validation_accepts_valid_log_and_reports_failed_checks(spark):
    catalog_df = create_small_df(spark, [{"item_id": "i"}], CATALOG_SCHEMA)
    valid_events = [
        event("night", at(hours=-15)),
        *[event(f"day{position}", at(), position=position) for position in range(3)],
        click("c", at(), on="night"),
    ]
    assert set(
        values(
            validate_log(create_events_df(spark, *valid_events), catalog_df), "passed"
        )
    ) == {True}
    with pytest.raises(InvalidLogError, match=r": missing_items, orphan_clicks\.$"):
        validate_log(
            create_events_df(
                spark, *valid_events, click("d", at(), on="lost", item_id="unknown")
            ),
            catalog_df,
        )


def test_rerun_overwrites_only_its_own_snapshot(spark, tmp_path):
    for user_id, window_end in (
        ("earlier", at(hours=-1)),
        ("first try", at()),
        ("second try", at()),
    ):
        write_snapshot(
            USER_FEATURE_SET,
            create_events_df(spark, event("e", at(days=-2), user_id=user_id)),
            window_end,
            str(tmp_path),
        )
    snapshots_df = spark.read.parquet(f"{tmp_path}/user_features")
    assert values(snapshots_df, "time", "user_id") == [
        (170000, "earlier"),
        (180000, "second try"),
    ]
    assert values(snapshots_df, "ctr_1h", "ctr_7d", "cvr_7d")[0] == (0, 1 / 21, 0.05)


def test_publishing_merges_fields_refreshes_ttl_and_is_idempotent(spark, tmp_path):
    store = BatchFeatureStore(spark, f"{tmp_path}/store")
    fields = {"clicks_7d": "9", "kept": "x"}
    existing_records = [
        {"store_key": key, "fields": fields, "expires_at": at()}
        for key in ("f:b:u:u", "idle")
    ]
    store.publish(create_small_df(spark, existing_records, store.table.schema))
    events_df = create_events_df(spark, event("e", at(days=-1)))
    for _ in range(2):
        assert run_hourly_features(events_df, at(), f"{tmp_path}/snapshots", store) == {
            "f:b:u:": 1,
            "f:b:i:": 1,
        }
        assert values(
            store.read(at()).filter(F.col("field").isin("clicks_7d", "kept"))
        ) == [
            ("f:b:i:i", "clicks_7d", "0", at(hours=72)),
            ("f:b:u:u", "clicks_7d", "0", at(hours=72)),
            ("f:b:u:u", "kept", "x", at(hours=72)),
            ("idle", "clicks_7d", "9", at()),
            ("idle", "kept", "x", at()),
        ]
    assert "idle" not in values(store.read(at(seconds=1)), "store_key")


def test_store_holds_latest_snapshot_per_entity(spark, sample_dir):
    expected = {}
    for window_end, entity in product([at(days=-1), at()], ["user", "item"]):
        sql = load_query_sql(f"hourly_{entity}_features").replace(
            f"{at():%F}", f"{window_end:%F}"
        )
        for row in open_duckdb(sample_dir).sql(sql).to_arrow_table().to_pylist():
            key, expiry = (
                f"f:b:{entity[0]}:{row.pop(f'{entity}_id')}",
                window_end + timedelta(hours=72),
            )
            for field, value in row.items():
                content = (
                    (value, None)
                    if field == "category"
                    else (None, pytest.approx(float(value)))
                )
                expected[key, field] = (*content, expiry)
    assert len({expiry for *_, expiry in expected.values()}) == 2
    assert {
        row[:2]: row[2:] for row in values(publish_batch_features(spark, sample_dir))
    } == expected


def test_serves_requests_without_models_and_records_counts_rejections_and_warnings(
    spark, tmp_path, caplog
):
    events_df = create_events_df(
        spark,
        *[event(f"old{i}", at(days=-1)) for i in range(78)],
        *[event(f"lately{hours_ago}", at(hours=-hours_ago)) for hours_ago in (1, 7)],
        *[click(f"own{i}", at(), on=None) for i in range(3)],
        *[click(f"other{i}", at(), on=None, user_id="v") for i in range(6)],
        click("elsewhere", at(), on=None, item_id="unshown", category="news"),
    )
    request_rows = [(1, "u", None), (2, "stranger", 1), (3, "u", 51), (4, None, 5)]
    requests_df = create_small_df(
        spark,
        [dict(zip(REQUEST_SCHEMA.names, row)) for row in request_rows],
        REQUEST_SCHEMA,
    )
    state = ServingState.from_events(events_df, at())
    models = ModelFolder(spark, f"{tmp_path}/none")
    with caplog.at_level(logging.WARNING):
        recommendations_df = serve_requests(requests_df, state, models, str(tmp_path))

    assert values(recommendations_df, "request_id", "rank", "item_id", "score") == [
        (1, 1, "unshown", round(2 / 21, 6)),
        (1, 2, "i", round(10 / 100 * (1 + 3 / 4) * 0.6**2, 6)),
        (2, 1, "i", round(10 / 100 + 9 * 0.0002, 6)),
    ]
    counts_df = spark.read.parquet(f"{tmp_path}/served_counts")
    assert values(counts_df, "item_id", "times_served") == [("i", 2), ("unshown", 1)]
    assert values(
        spark.read.parquet(f"{tmp_path}/rejected_requests"), "request_id"
    ) == [3, 4]
    assert "no ranker" in caplog.text and "no retriever" in caplog.text


def test_candidates_are_never_shuffled_by_item(spark_as_if_large, odd_dir):
    state = ServingState.from_events(read_events(spark_as_if_large, odd_dir), at())
    recommender = load_recommender(state, ModelFolder(spark_as_if_large, odd_dir))
    plan = plan_of(
        recommender.recommend(read_table(spark_as_if_large, odd_dir, "rec_requests"))
    )
    assert "hashpartitioning(user_id" in plan
    assert not re.search(r"hashpartitioning\([^)]*item_id", plan)


def test_validation_scans_log_three_times(spark, odd_dir):
    events_df = read_events(spark, odd_dir)
    with recorded_frames() as recorded_dfs:
        validate_log(
            events_df, read_table(spark, odd_dir, "item_catalog"), strict=False
        )
    assert (
        sum(
            len(re.findall(r"FileScan parquet \[[^]]*event_type", plan_of(df)))
            for df in recorded_dfs
        )
        == 3
    )


def test_training_set_sort_does_not_recompute_counters(spark, odd_dir, tmp_path):
    with recorded_frames() as recorded_dfs:
        build_ranking_set(read_events(spark, odd_dir), f"{tmp_path}/set")
    (sort_plan,) = [
        plan for plan in map(plan_of, recorded_dfs) if "rangepartitioning(ts" in plan
    ]
    assert not re.search("Window|Join", sort_plan)


@pytest.mark.parametrize("days", [0, 2, 90])
def test_freshness_scans_older_partitions_only_when_needed(spark, days):
    log = EventLog.working_copy(
        create_events_df(
            spark, event("new", at(days=-days)), event("old", at(days=-200))
        )
    )
    freshness_df = freshness(log.read(), at())
    assert values(freshness_df, "freshness_s") == [days * 86_400]
    assert ("PartitionFilters: [isnotnull(event_date" in plan_of(freshness_df)) == (
        days < 30
    )
