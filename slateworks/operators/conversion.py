"""Impression-level attribution with an unbounded attribution window, and the resulting conversion funnel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateworks.functions.events import FUNNEL, is_event_type, sum_money, revenue
from slateworks.functions.time import utc_date
from slateworks.schemas import TIME_ORDER


def attributed_outcomes(events: DataFrame) -> DataFrame:
    """Return the impression time, ``category``, earliest time of each outcome, and revenue per ``impression_id``.

    Impressions are deduplicated by ID, keeping the earliest. Outcomes without an impression are dropped, and funnel
    stages may be skipped. A single aggregation replaces a join, so skewed IDs are pre-aggregated before the shuffle.
    """

    def min_for_event(event_type: str, value: Column) -> Column:
        return F.min(F.when(is_event_type(event_type), value))

    ts_cols = {
        "clicked_at": "click",
        "carted_at": "add_to_cart",
        "purchased_at": "purchase",
    }
    funnel_events = events.filter(
        is_event_type(*FUNNEL.values()) & F.col("impression_id").isNotNull()
    )
    outcomes = funnel_events.groupBy("impression_id").agg(
        min_for_event("impression", F.struct(*TIME_ORDER, "category")).alias("shown"),
        *[
            min_for_event(event_type, F.col("ts")).alias(name)
            for name, event_type in ts_cols.items()
        ],
        revenue(),
    )
    matched = outcomes.filter(F.col("shown").isNotNull())
    return matched.select(
        "impression_id",
        F.col("shown.ts").alias("shown_at"),
        "shown.category",
        *ts_cols,
        "revenue",
    )


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Compute conversion, revenue and mean first-click-to-first-purchase delay by impression date and category."""
    carted = F.col("carted_at").isNotNull()
    purchased = F.col("purchased_at").isNotNull()
    return (
        attributed_outcomes(events)
        .groupBy(utc_date("shown_at").alias("impression_date"), "category")
        .agg(
            F.count("*").alias("impressions"),
            *[
                F.count(f"{stage}_at").alias(stage)
                for stage in ("clicked", "carted", "purchased")
            ],
            (F.count("clicked_at") / F.count("*")).alias("ctr"),
            F.try_divide(F.count_if(carted & purchased), F.count_if(carted)).alias(
                "cart_conversion"
            ),
            sum_money("revenue").alias("revenue"),
            (
                F.avg(F.unix_micros("purchased_at") - F.unix_micros("clicked_at")) / 1e6
            ).alias("mean_purchase_delay_s"),
        )
    )
