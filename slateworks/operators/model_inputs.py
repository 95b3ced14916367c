"""Feature engineering on counters: derived features, category encoding, sample weights and standardization."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateworks.functions.scores import smoothed_rate
from slateworks.operators.ordering import (
    GLOBAL_GROUP_KEY,
    as_global_group,
    with_row_number,
)
from slateworks.operators.relational import with_scalar_aggregates
from slateworks.operators.training_sets import (
    genre_clicks_column,
    in_training,
    is_positive,
)
from slateworks.schemas import GENRES
from slateworks.workspace import materialize, run_concurrently

# Model features, in the order stored models expect. Position is excluded because it is an output of ranking.
RANKER_FEATURES = [
    "is_new_user",
    "price_tier",
    "category",
    "item_impressions_before",
    "item_clicks_before",
    "item_ctr_before",
    "user_clicks_before",
    "user_category_clicks_before",
    "user_category_share_before",
    "user_item_impressions_before",
]
USER_FEATURES = [
    "user_clicks_before",
    "is_new_user",
    *[f"user_share_{genre}" for genre in GENRES],
]
ITEM_FEATURES = [
    "price_tier",
    "item_impressions_before",
    "item_clicks_before",
    "item_ctr_before",
]
TOWER_FEATURES = {"user": USER_FEATURES, "item": ITEM_FEATURES}

# Propensities are clipped to this minimum to cap the weight of clicks at rarely examined positions.
MIN_PROPENSITY = 0.05


class FeatureScale(NamedTuple):
    """Mean and standard deviation used to standardize a feature."""

    mean: float
    deviation: float


def with_item_ctr(counters: DataFrame) -> DataFrame:
    """Add the item's smoothed click-through rate (CTR)."""
    item_ctr = smoothed_rate(
        F.col("item_clicks_before"), F.col("item_impressions_before")
    )
    return counters.withColumn("item_ctr_before", item_ctr)


def with_ranker_features(counters: DataFrame) -> DataFrame:
    """Add the derived :data:`RANKER_FEATURES`, from either point-in-time counters or running state."""
    share = smoothed_rate(
        F.col("user_category_clicks_before"), F.col("user_clicks_before")
    )
    derived = {
        "is_new_user": F.col("is_new_user").cast("int"),
        "user_category_share_before": share,
    }
    return with_item_ctr(counters).withColumns(derived)


def with_user_features(counters: DataFrame) -> DataFrame:
    """Add the derived :data:`USER_FEATURES`. Genre shares are smoothed, so they do not sum to 1."""
    shares = {
        f"user_share_{genre}": smoothed_rate(
            F.col(genre_clicks_column(genre)), F.col("user_clicks_before")
        )
        for genre in GENRES
    }
    return counters.withColumns(
        {"is_new_user": F.col("is_new_user").cast("int"), **shares}
    )


def with_tower_features(counters: DataFrame) -> DataFrame:
    """Add the derived numeric features for both towers."""
    return with_item_ctr(with_user_features(counters))


def category_code(vocabulary: Sequence[str] = GENRES) -> Column:
    """Encode ``category`` as its zero-based index in ``vocabulary``, or null if out of vocabulary."""
    position = F.array_position(
        F.lit(list(vocabulary)).cast("array<string>"), F.col("category")
    )
    return (F.nullif(position, F.lit(0)) - 1).cast("int")


def alphabetical_category_codes(examples: DataFrame) -> DataFrame:
    """Return the distinct categories with a zero-based ``category_code`` assigned in byte order."""
    categories = as_global_group(examples.select("category").distinct(), "categories")
    numbered = with_row_number(
        categories, [GLOBAL_GROUP_KEY], ["category"], "category_code"
    )
    return numbered.select("category", F.col("category_code").cast("int"))


def position_propensity(training: DataFrame) -> DataFrame:
    """Estimate each position's examination propensity ``theta`` as its CTR relative to position 0."""
    counts = training.groupBy("position").agg(
        F.count("*").alias("impressions"), F.sum("label").alias("clicked")
    )
    position_stats = materialize(
        counts.withColumn("ctr", F.col("clicked") / F.col("impressions")), "slots"
    )
    baseline = position_stats.filter(F.col("position") == 0).first()
    if baseline is None or baseline.clicked == 0:
        raise ValueError(
            "Position propensity is relative to position 0, which has no click in the training rows."
        )
    return position_stats.withColumn(
        "theta", F.greatest(F.col("ctr") / baseline.ctr, F.lit(MIN_PROPENSITY))
    )


def with_propensity_weight(examples: DataFrame, propensity: DataFrame) -> DataFrame:
    """Add ``weight`` to correct position bias: inverse propensity for clicks, otherwise 1 (Joachims et al., 2017)."""
    # Position is a smallint, so the broadcast has at most 65,536 rows.
    joined = examples.join(
        F.broadcast(propensity.select("position", "theta")), "position", "left"
    )
    weight = F.when(
        is_positive(), 1.0 / F.coalesce("theta", F.lit(MIN_PROPENSITY))
    ).otherwise(1.0)
    return joined.select(*examples.columns, weight.alias("weight"))


def ranker_feature_matrix(examples: DataFrame) -> DataFrame:
    """Build the ranker's features, category codes and weights from ranking examples with a ``split`` column."""
    propensity, codes = run_concurrently(
        examples.sparkSession,
        lambda: position_propensity(examples.filter(in_training())),
        lambda: materialize(alphabetical_category_codes(examples), "category-codes"),
    )
    encoded = with_ranker_features(with_propensity_weight(examples, propensity)).join(
        codes, "category", "left"
    )
    insert_idx = RANKER_FEATURES.index("category") + 1
    features = [
        *RANKER_FEATURES[:insert_idx],
        "category_code",
        *RANKER_FEATURES[insert_idx:],
    ]
    return encoded.select("event_id", "ts", "split", *features, "label", "weight")


def feature_statistics(training: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of each tower feature.

    Constant features get a standard deviation of 1. Empty input returns no rows.
    """

    def summarize(tower: str, feature: str) -> Column:
        value = F.col(feature).cast("double")
        has_variance = F.min(value) < F.max(value)
        return F.struct(
            F.lit(tower).alias("tower"),
            F.lit(feature).alias("feature"),
            F.when(has_variance, F.avg(value)).otherwise(F.min(value)).alias("mean"),
            F.when(has_variance, F.stddev_samp(value))
            .otherwise(1.0)
            .alias("deviation"),
        )

    summaries = [
        summarize(tower, feature)
        for tower, features in TOWER_FEATURES.items()
        for feature in features
    ]
    return (
        training.agg(F.array(*summaries).alias("all"))
        .select(F.inline("all"))
        .filter(F.col("mean").isNotNull())
    )


def read_scales(statistics: DataFrame) -> dict[str, FeatureScale]:
    """Collect the output of :func:`feature_statistics` into a dict keyed by feature name."""
    return {
        row.feature: FeatureScale(row.mean, row.deviation)
        for row in statistics.collect()
    }


def z_score(feature: str, scales: Mapping[str, FeatureScale]) -> Column:
    """Return the standardized feature, or null if ``scales`` has no statistics for it."""
    if feature not in scales:
        return F.lit(None).cast("double")
    return (F.col(feature).cast("double") - scales[feature].mean) / scales[
        feature
    ].deviation


def standardized_tower_features(examples: DataFrame) -> DataFrame:
    """Build the retriever's features from retrieval examples, standardized using only the training split."""
    features = with_tower_features(examples)
    scales = read_scales(feature_statistics(features.filter(in_training())))
    return features.select(
        *[
            "event_id",
            "ts",
            "item_id",
            "split",
            "label",
            category_code().alias("category_code"),
        ],
        *[
            z_score(feature, scales).alias(f"z_{feature}")
            for feature in (*USER_FEATURES, *ITEM_FEATURES)
        ],
    )


def item_log_q(positives: DataFrame) -> DataFrame:
    """Compute each item's log click share, its log sampling probability as an in-batch negative (Yi et al., 2019)."""
    counts = positives.groupBy("item_id").agg(F.count("*").alias("positives"))
    with_total = with_scalar_aggregates(
        counts, counts.agg(F.sum("positives").alias("all_positives"))
    )
    return with_total.select(
        "item_id",
        "positives",
        F.log(F.col("positives") / F.col("all_positives")).alias("log_q"),
    )
