"""Serving health metrics, computed from the call log and the polled offsets of the topic's consumers.

Both logs have at-least-once delivery, so every metric deduplicates its input first.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateworks.functions.events import sum_or_zero
from slateworks.functions.scores import rate_or_zero
from slateworks.functions.time import (
    HOUR,
    MINUTE,
    floor_time,
    duration_micros,
    utc_date,
)
from slateworks.operators.distributions import (
    exact_quantiles,
    gini,
    value_rank_counts,
    sum_of_largest,
)
from slateworks.operators.relational import join_aggregate, with_scalar_aggregates

STAGES = ("retrieval", "ranking", "rerank")
LATENCY_QUANTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
RATE_WINDOW = 5 * MINUTE
DIVERSITY_DEPTHS = (10, 30)


def _deduplicate_calls(calls: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per call. Duplicates are exact copies, so only the columns a metric needs are shuffled."""
    return calls.select("call_id", *columns).distinct()


def served_counts(calls: DataFrame) -> DataFrame:
    """Return how often each item was served and when it was last served. Accepts batch or streaming input."""
    slates = calls.select("call_id", "ts", F.col("served.item_id").alias("item_ids"))
    deduplicated = (
        slates.dropDuplicates(["call_id"]) if calls.isStreaming else slates.distinct()
    )
    entries = deduplicated.select("ts", F.explode("item_ids").alias("item_id")).filter(
        F.col("item_id").isNotNull()
    )
    return entries.groupBy("item_id").agg(
        F.count("*").alias("times_served"), F.max("ts").alias("last_served_ts")
    )


def catalog_concentration(
    counts: DataFrame, catalog: DataFrame, top_n: int = 10
) -> DataFrame:
    """Summarize ``times_served`` in one row: catalog coverage, Gini over served items, and the top items' share."""
    served_stats = value_rank_counts(counts, [], "times_served").agg(
        sum_or_zero("tied").alias("served_items"),
        gini("times_served").alias("catalog_gini"),
        sum_of_largest("times_served", F.lit(top_n)).alias("top_slots"),
        sum_or_zero(F.col("times_served") * F.col("tied")).alias("slots"),
    )
    return with_scalar_aggregates(
        served_stats, catalog.agg(F.count("*").alias("catalog_items"))
    ).select(
        rate_or_zero("served_items", F.greatest("catalog_items", "served_items")).alias(
            "catalog_coverage"
        ),
        "catalog_gini",
        rate_or_zero("top_slots", "slots").alias(f"top{top_n}_share"),
    )


def consumer_lag(samples: DataFrame) -> DataFrame:
    """Compute each consumer group's message lag per poll. Partitions with no commit use the earliest offset."""
    offset = F.when(
        F.col("committed_offset") >= 0, F.col("committed_offset")
    ).otherwise(F.col("low_offset"))
    lag = F.greatest(F.col("high_offset") - offset, F.lit(0))
    return (
        samples.select("sampled_at", "consumer_group", "partition_id", lag.alias("lag"))
        .distinct()
        .groupBy("sampled_at", "consumer_group")
        .agg(F.count("*").alias("partition_count"), F.sum("lag").alias("total_lag"))
    )


def latest_consumer_lag(samples: DataFrame, consumer_group: str) -> DataFrame:
    """Return one row with the group's lag at its latest poll; null if it was never polled."""
    history = consumer_lag(samples.filter(F.col("consumer_group") == consumer_group))
    return history.agg(F.max_by("total_lag", "sampled_at").alias("consumer_lag"))


def _stage_seconds(calls: DataFrame) -> DataFrame:
    timings = _deduplicate_calls(
        calls, "ts", *[F.col(f"{stage}_s").alias(stage) for stage in STAGES]
    )
    return timings.unpivot("ts", list(STAGES), "stage", "seconds").filter(
        F.col("seconds").isNotNull()
    )


def stage_latency_quantiles(
    calls: DataFrame, window: timedelta = RATE_WINDOW
) -> DataFrame:
    """Compute the exact median and tail latency of each serving stage per window."""
    latencies = _stage_seconds(calls).withColumn(
        "window_start", floor_time("ts", window)
    )
    quantiles = exact_quantiles(
        latencies, ["window_start", "stage"], "seconds", LATENCY_QUANTILES
    )
    return quantiles.withColumnRenamed("group_size", "calls")


def approx_daily_latency_quantiles(
    calls: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate daily median and tail latency per stage with a mergeable sketch, to within ``rank_error`` in rank."""
    estimates = F.percentile_approx(
        "seconds", list(LATENCY_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        _stage_seconds(calls)
        .groupBy(utc_date("ts").alias("call_date"), "stage")
        .agg(
            F.count("*").alias("calls"),
            *[estimates[i].alias(name) for i, name in enumerate(LATENCY_QUANTILES)],
        )
    )


def request_rate(calls: DataFrame, window: timedelta = RATE_WINDOW) -> DataFrame:
    """Compute calls per second in each window, separately for cold-start and warm users."""
    return (
        _deduplicate_calls(
            calls, floor_time("ts", window).alias("window_start"), "cold_start"
        )
        .groupBy("window_start", "cold_start")
        .agg(
            F.count("*").alias("calls"),
            (F.count("*") / window.total_seconds()).alias("calls_per_second"),
        )
    )


def hourly_serving_health(calls: DataFrame) -> DataFrame:
    """Compute hourly cold-start share and two-tower hit rate. Hours with no calls are included to expose outages."""
    is_hit = F.col("tower_eligible") & F.array_contains(
        "served.retrieved_via", "two_tower"
    )
    hour = floor_time("ts", HOUR)
    hourly_stats = (
        _deduplicate_calls(
            calls,
            hour.alias("hour_start"),
            "cold_start",
            "tower_eligible",
            is_hit.alias("hit"),
        )
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("calls"),
            (F.count_if("cold_start") / F.count("*")).alias("cold_share"),
            F.count_if("tower_eligible").alias("eligible_calls"),
            F.count_if("hit").alias("tower_hits"),
        )
    )
    bounds = calls.agg(
        F.unix_micros(F.min(hour)).alias("first"),
        F.unix_micros(F.max(hour)).alias("last"),
    )
    weeks = bounds.select(
        F.explode(
            F.sequence("first", "last", F.lit(duration_micros(168 * HOUR)))
        ).alias("week"),
        "last",
    )
    week_end = F.least("last", F.col("week") + duration_micros(167 * HOUR))
    hour_spine = weeks.select(
        F.explode(F.sequence("week", week_end, F.lit(duration_micros(HOUR)))).alias(
            "start"
        )
    )
    return (
        hour_spine.select(F.timestamp_micros("start").alias("hour_start"))
        .join(hourly_stats, "hour_start", "left")
        .fillna(0, ["calls", "eligible_calls", "tower_hits"])
        .withColumn("tower_hit_rate", F.try_divide("tower_hits", "eligible_calls"))
    )


def retrieval_source_mix(calls: DataFrame) -> DataFrame:
    """Compute the daily count and share of served items by retrieval source. A null source defaults to popularity."""
    slates = _deduplicate_calls(
        calls,
        utc_date("ts").alias("call_date"),
        F.col("served.retrieved_via").alias("sources"),
    )
    entries = slates.select(
        "call_date", F.explode("sources").alias("retrieved_via")
    ).fillna("popularity")
    counts = entries.groupBy("call_date", "retrieved_via").agg(
        F.count("*").alias("served_items")
    )
    daily_totals = counts.groupBy("call_date").agg(
        F.sum("served_items").alias("all_items")
    )
    share = F.col("served_items") / F.col("all_items")
    return (
        join_aggregate(counts, daily_totals, "call_date", "inner")
        .withColumn("share", share)
        .drop("all_items")
    )


def _distinct_scores(depths: tuple[int, ...]) -> list[Column]:
    top_k = {k: F.slice("served.model_score", 1, k) for k in depths}
    return [
        F.size(F.array_distinct(F.array_compact(scores))).alias(f"distinct_top{k}")
        for k, scores in top_k.items()
    ]


def score_diversity(
    calls: DataFrame, depths: tuple[int, ...] = DIVERSITY_DEPTHS
) -> DataFrame:
    """Count distinct model scores in the top k of each slate. Only one or two indicates a collapsed ranker."""
    size = F.size("served.model_score")
    return _deduplicate_calls(
        calls.filter(size > 0), "ts", size.alias("list_size"), *_distinct_scores(depths)
    )


def call_summaries(calls: DataFrame) -> DataFrame:
    """Summarize each call log row: served items, two-tower item count, top entry and distinct score counts."""
    top_entry = F.get("served", 0)
    return calls.select(
        *("call_id", "user_id", "ts", "cold_start", "tower_eligible"),
        F.size("served").alias("list_size"),
        F.size(
            F.filter("served.retrieved_via", lambda source: source == "two_tower")
        ).alias("tower_items"),
        F.array_join("served.item_id", ",").alias("item_ids"),
        top_entry["reason"].alias("reason"),
        top_entry["score"].alias("top_score"),
        top_entry["model_score"].alias("top_model_score"),
        *_distinct_scores(DIVERSITY_DEPTHS),
    )


def scores_long(calls: DataFrame) -> DataFrame:
    """Unpivot each served item's heuristic and model scores to long format, for model-scored calls only."""
    scored_calls = calls.filter(
        F.exists("served.model_score", lambda score: score.isNotNull())
    )
    slates = _deduplicate_calls(
        scored_calls, "served.item_id", "served.score", "served.model_score"
    )
    entries = slates.select(
        "call_id", F.posexplode(F.arrays_zip("item_id", "score", "model_score"))
    )
    ranked = entries.select("call_id", (F.col("pos") + 1).alias("rank"), "col.*")
    unpivoted = ranked.unpivot(
        ["call_id", "rank", "item_id"], ["score", "model_score"], "ranker", "value"
    )
    return unpivoted.select("call_id", "rank", "ranker", "item_id", "value")
