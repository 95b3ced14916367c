"""Pre-training data quality checks for the event log: orphan events, stale new-user flags and implausible behaviour."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateworks.functions.events import (
    MIN_WARM_IMPRESSIONS,
    funnel_counts,
    is_cold_start,
    is_event_type,
    sum_or_zero,
)
from slateworks.functions.scores import rate_or_zero
from slateworks.functions.time import utc_date, utc_hour
from slateworks.operators.ordering import RunningTotal, totals_before
from slateworks.operators.relational import (
    ROWS_PER_SALT,
    join_broadcast_or_salted,
    top_per_group,
    union_all,
)
from slateworks.operators.training_sets import (
    HISTORY_ORDER,
    with_history_order,
    with_label,
)
from slateworks.schemas import EVENT_KEY, TIME_ORDER
from slateworks.workspace import materialize

EXPECTED_NEW_USER_SHARE = 0.05
MAX_EXPOSURE = 4


@dataclass(frozen=True)
class Thresholds:
    """Pass/fail thresholds for the position bias, fatigue decay and daily seasonality checks."""

    min_position_ratio: float = 1.8
    fatigue_decay: float = 0.55
    fatigue_tolerance: float = 0.12
    fatigue_min_impressions: int = 5_000
    min_peak_to_trough: float = 2.0


def orphan_outcomes(events: DataFrame) -> DataFrame:
    """Return clicks with no impression and purchases with no click, matched on ``impression_id``."""
    has_impression_id = F.col("impression_id").isNotNull()
    has_impression, has_click, has_purchase = (
        F.bool_or(is_event_type(step)) for step in ("impression", "click", "purchase")
    )
    orphan_keys = (
        events.filter(
            has_impression_id & is_event_type("impression", "click", "purchase")
        )
        .groupBy("impression_id")
        .agg(
            F.when(has_click & ~has_impression, "click")
            .when(has_purchase & ~has_click, "purchase")
            .alias("event_type")
        )
        .dropna()
    )
    outcomes = events.filter(is_event_type("click", "purchase"))
    orphan_keys = materialize(orphan_keys, "broken-links")
    unmatched = join_broadcast_or_salted(
        outcomes.filter(has_impression_id),
        orphan_keys,
        orphan_keys.columns,
        "left_semi",
        row_id=EVENT_KEY,
    )
    orphans = outcomes.filter(~has_impression_id).unionByName(unmatched)
    return orphans.select(
        "event_id", "ts", "event_type", "user_id", "item_id", "impression_id"
    )


def items_missing_from_catalog(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return items that have events but no catalog row, with their event count and first and last timestamps."""
    items = events.groupBy("item_id").agg(
        F.count("*").alias("event_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return items.join(catalog.select("item_id"), "item_id", "left_anti")


def attribution_coverage(events: DataFrame) -> DataFrame:
    """Count events, events attributed to an impression, and distinct impressions per day and event type."""
    return events.groupBy(utc_date("ts").alias("event_date"), "event_type").agg(
        F.count("*").alias("event_count"),
        F.count("impression_id").alias("linked_events"),
        F.count_distinct("impression_id").alias("linked_impressions"),
    )


def ctr_by_position(events: DataFrame) -> DataFrame:
    """Compute CTR per position to measure position bias."""
    return _ctr_by(events.filter(is_event_type("impression")), events, "position")


def ctr_by_exposure(events: DataFrame, max_exposure: int = MAX_EXPOSURE) -> DataFrame:
    """Measure fatigue as CTR by an item's exposure number within a session, both absolute and relative to the first."""
    return _ctr_by_exposure(
        events.filter(is_event_type("impression")), events, max_exposure
    )


def _ctr_by_exposure(
    impressions: DataFrame,
    clicks: DataFrame,
    max_exposure: int,
    impression_id_counts: DataFrame | None = None,
) -> DataFrame:
    first_exposures = top_per_group(
        impressions, ["session_id", "item_id"], TIME_ORDER, max_exposure, "exposure"
    )
    exposure_ctr = _ctr_by(
        first_exposures, clicks, "exposure", impression_id_counts
    ).agg(
        F.collect_list(F.struct("*")).alias("levels"),
        F.min_by("ctr", "exposure").alias("first_ctr"),
    )
    with_first_ctr = exposure_ctr.select(F.inline("levels"), "first_ctr")
    return with_first_ctr.withColumn(
        "relative_ctr", rate_or_zero("ctr", "first_ctr")
    ).drop("first_ctr")


def _ctr_by(
    impressions: DataFrame,
    clicks: DataFrame,
    group_key: str,
    impression_id_counts: DataFrame | None = None,
) -> DataFrame:
    """Compute CTR per ``group_key``. Impressions with a null ``impression_id`` count as not clicked."""
    labelled = with_label(impressions, clicks, "impression_id", impression_id_counts)
    click_count = F.count_if(F.col("label") == 1)
    counts = labelled.groupBy(group_key).agg(
        F.count("*").alias("impressions"), click_count.alias("clicked")
    )
    return counts.withColumn("ctr", F.col("clicked") / F.col("impressions"))


def point_in_time_cold_flag(events: DataFrame) -> DataFrame:
    """Recompute each event's new-user flag from the user's prior impressions and compare it with the producer's."""
    running_totals = {"impressions_before": RunningTotal(is_event_type("impression"))}
    with_totals = totals_before(
        with_history_order(events), ["user_id"], HISTORY_ORDER, running_totals
    )
    cold_start = is_cold_start("impressions_before")
    return with_totals.select(
        *["event_id", "ts", "user_id", "impressions_before"],
        cold_start.alias("is_cold"),
        (cold_start != F.col("is_new_user")).alias("flag_differs"),
    )


def cold_flag_audit(
    events: DataFrame, expected_share: float = EXPECTED_NEW_USER_SHARE
) -> DataFrame:
    """Compare the daily share of impressions flagged ``is_new_user`` with the actual and expected cold-start shares."""
    impressions = events.filter(is_event_type("impression")).withColumn(
        "event_date", utc_date("ts")
    )
    daily_counts = impressions.groupBy("event_date").agg(
        F.count("*").alias("impressions"), F.count_if("is_new_user").alias("flagged")
    )
    daily_cold_start_counts = (
        top_per_group(impressions, ["user_id"], TIME_ORDER, MIN_WARM_IMPRESSIONS)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("cold"),
            F.count_if("is_new_user").alias("rightly_flagged"),
        )
    )
    flagged_share = F.col("flagged") / F.col("impressions")
    return (
        daily_counts.join(daily_cold_start_counts, "event_date", "left")
        .fillna(0)
        .select(
            "event_date",
            "impressions",
            flagged_share.alias("flagged_share"),
            (F.col("cold") / F.col("impressions")).alias("cold_share"),
            (F.col("flagged") - F.col("rightly_flagged")).alias("stuck_flags"),
            (F.col("cold") - F.col("rightly_flagged")).alias("missed_flags"),
            (flagged_share / expected_share).alias("ratio_to_expected"),
        )
    )


def log_checks(
    events: DataFrame, catalog: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one row per check with its ``measure`` and ``passed`` flag, plus an ``overall`` row counting failures.

    A single scan aggregates the log by impression ID, item and hour. Only the two CTR checks rescan the impressions.
    """
    impression_funnel, item_funnel, hourly_funnel = _aggregate_funnel_counts(events)
    impressions = events.filter(is_event_type("impression"))
    clicks = impression_funnel.filter(F.col("clicks") > 0).select(
        "impression_id", F.lit("click").alias("event_type")
    )
    impression_id_counts = impression_funnel.select(
        "impression_id", F.col("impressions").alias("count")
    )
    reports = union_all(
        [
            _integrity_checks(impression_funnel),
            _catalog_check(item_funnel, catalog),
            _position_check(
                _ctr_by(impressions, clicks, "position", impression_id_counts),
                thresholds,
            ),
            _fatigue_check(
                _ctr_by_exposure(
                    impressions, clicks, MAX_EXPOSURE, impression_id_counts
                ),
                thresholds,
            ),
            _daily_cycle_check(hourly_funnel, thresholds),
        ]
    )
    failure_count = F.count_if(~F.col("passed"))
    checks = F.collect_list(F.struct("check_name", "measure", "passed"))
    overall = _check_result("overall", failure_count, failure_count == 0)
    return reports.agg(
        F.array_append(F.sort_array(checks), overall).alias("checks")
    ).select(F.inline("checks"))


def _check_result(name: str, measure: Column, passed: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        measure.cast("double").alias("measure"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def _build_report(rows: DataFrame, *checks: Column) -> DataFrame:
    return rows.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))


def _aggregate_funnel_counts(events: DataFrame) -> list[DataFrame]:
    """Return funnel counts by ``impression_id`` (only hot keys or IDs with outcomes), ``item_id`` and ``hour_of_day``."""
    keys = ["impression_id", "item_id", "hour_of_day"]
    grouping_key = F.coalesce(
        *[F.when(F.grouping(key) == 0, key) for key in keys]
    ).alias("tallied_by")
    grouped = events.withColumn("hour_of_day", utc_hour("ts")).groupingSets(
        [[key] for key in keys], *keys
    )
    counts = grouped.agg(
        grouping_key, *funnel_counts("impressions", "clicks", "purchases")
    )
    keep_condition = (F.col("tallied_by") != "impression_id") | (
        F.col("clicks") + F.col("purchases") > 0
    )
    filtered_counts = materialize(
        counts.filter(keep_condition | (F.col("impressions") > ROWS_PER_SALT)),
        "tallies",
    )
    return [filtered_counts.filter(F.col("tallied_by") == key) for key in keys]


def _integrity_checks(impression_funnel: DataFrame) -> DataFrame:
    def check_orphans(outcome_col: str, parent_col: str) -> Column:
        count = sum_or_zero(
            F.when(
                F.col("impression_id").isNull() | (F.col(parent_col) == 0),
                F.col(outcome_col),
            )
        )
        return _check_result(f"orphan_{outcome_col}", count, count == 0)

    return _build_report(
        impression_funnel,
        check_orphans("clicks", "impressions"),
        check_orphans("purchases", "clicks"),
    )


def _catalog_check(items: DataFrame, catalog: DataFrame) -> DataFrame:
    missing_count = F.count("*")
    return _build_report(
        items.join(catalog, "item_id", "left_anti"),
        _check_result("missing_items", missing_count, missing_count == 0),
    )


def _position_check(position_ctr: DataFrame, thresholds: Thresholds) -> DataFrame:
    first_ctr = F.min_by("ctr", "position")
    last_ctr = F.max_by("ctr", "position")
    ratio = F.try_divide(first_ctr, last_ctr)
    passed = (last_ctr == 0) | (ratio > thresholds.min_position_ratio)
    return _build_report(position_ctr, _check_result("position_bias", ratio, passed))


def _fatigue_check(exposure_ctr: DataFrame, thresholds: Thresholds) -> DataFrame:
    abs_error = F.abs(
        F.col("relative_ctr")
        - F.pow(F.lit(thresholds.fatigue_decay), F.col("exposure") - 1)
    )
    max_error = F.max(
        F.when(
            F.col("impressions") >= thresholds.fatigue_min_impressions, abs_error
        ).otherwise(0.0)
    )
    passed = (max_error < thresholds.fatigue_tolerance) & (F.count("*") >= 2)
    return _build_report(exposure_ctr, _check_result("fatigue", max_error, passed))


def _daily_cycle_check(hourly_funnel: DataFrame, thresholds: Thresholds) -> DataFrame:
    ratio = F.max("impressions") / F.min("impressions")
    active_hours = hourly_funnel.filter(F.col("impressions") > 0)
    return _build_report(
        active_hours,
        _check_result("diurnal", ratio, ratio > thresholds.min_peak_to_trough),
    )
