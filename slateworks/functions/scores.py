"""Rate and heuristic score definitions shared by training and serving."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prior for all smoothed rates: one success in twenty trials.
PRIOR_SUCCESSES = 1.0
PRIOR_TRIALS = 20.0

# Heuristic parameters: the score multiplier per previous impression, and the cold-start bonus per item click.
FATIGUE_DECAY = 0.6
COLD_POPULARITY_BONUS = 0.0002

SERVED_DECIMALS = 6


def smoothed_rate(successes: Column, trials: Column) -> Column:
    """Return a rate smoothed towards the prior, so that one click in two impressions is not estimated as 50%."""
    return (successes + PRIOR_SUCCESSES) / (trials + PRIOR_TRIALS)


def rate_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unsmoothed ratio, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _personalized_score(item_ctr: Column) -> Column:
    category_affinity = rate_or_zero(
        "user_category_clicks_before", "user_clicks_before"
    )
    return (
        item_ctr
        * (1.0 + category_affinity)
        * F.pow(F.lit(FATIGUE_DECAY), "user_item_impressions_before")
    )


def offline_heuristic() -> Column:
    """Compute the baseline score from the ranker's features: CTR * (1 + category affinity) * fatigue decay."""
    return _personalized_score(F.col("item_ctr_before"))


def serving_heuristic() -> Column:
    """Compute the serving heuristic, with item impressions floored at 1 and a popularity bonus for cold-start users."""
    clicks = F.col("item_clicks_before")
    item_ctr = smoothed_rate(clicks, F.greatest("item_impressions_before", F.lit(1)))
    return _personalized_score(item_ctr) + F.when(
        F.col("cold_start"), clicks * COLD_POPULARITY_BONUS
    ).otherwise(0.0)


def round_served_score(score: Column | str) -> Column:
    """Round a score half up to the precision returned to clients. Recommendations are ordered by this value."""
    return F.round(score, SERVED_DECIMALS)


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two embeddings in double precision."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
