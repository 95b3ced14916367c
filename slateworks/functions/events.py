"""Predicates and aggregates for funnel events: impression, click, add-to-cart, purchase. Types are matched exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each funnel counter to the event type it counts.
FUNNEL = {
    "impressions": "impression",
    "clicks": "click",
    "add_to_carts": "add_to_cart",
    "purchases": "purchase",
}

# Users with fewer impressions than this are cold-start users.
MIN_WARM_IMPRESSIONS = 5


def is_event_type(*event_types: str) -> Column:
    """Return whether an event has one of the given types."""
    return F.col("event_type").isin(*event_types)


def is_trainable() -> Column:
    """Return whether an event is an impression with an id for outcome attribution. Legacy clients omit the id."""
    return is_event_type("impression") & F.col("impression_id").isNotNull()


def is_cold_start(impressions: Column | str) -> Column:
    """Return whether a user's impression count is below the cold-start threshold. True for unknown users."""
    return F.coalesce(impressions, F.lit(0)) < MIN_WARM_IMPRESSIONS


def funnel_counts(*counters: str) -> list[Column]:
    """Return count aggregates for the named funnel counters, defaulting to all four."""
    return [
        F.count_if(is_event_type(FUNNEL[name])).alias(name)
        for name in counters or FUNNEL
    ]


def sum_or_zero(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(amount), F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts as an exact decimal, returning 0 for empty input."""
    return sum_or_zero(amount).cast("decimal(20,2)")


def revenue() -> Column:
    """Sum the value of purchases. Other events may have a value, but it does not count as revenue."""
    return sum_money(F.when(is_event_type("purchase"), F.col("value"))).alias("revenue")
