"""Train, save and evaluate the click ranker using the ranking training set."""

import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.functions.time import timestamp_literal
from slateworks.models.boosting import BoostingSettings, FittedRanker, fit_ranker
from slateworks.models.folder import ModelFolder, category_table
from slateworks.operators.model_inputs import (
    RANKER_FEATURES,
    position_propensity,
    with_propensity_weight,
    with_ranker_features,
)
from slateworks.operators.ranking_metrics import score_examples, scorer_report
from slateworks.operators.training_sets import in_training, with_split
from slateworks.sources.tables import create_small_df
from slateworks.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)


def fit_debiased_ranker(
    examples: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> tuple[FittedRanker, DataFrame]:
    """Fit a ranker on pre-split examples, weighting clicks to correct for position bias.

    Returns the fitted ranker and the propensity of each position.
    """
    propensity = position_propensity(examples.filter(in_training()))
    weighted_examples = with_ranker_features(
        with_propensity_weight(examples, propensity)
    )
    return fit_ranker(weighted_examples, RANKER_FEATURES, settings), propensity


def train_ranker(
    training_set: DataFrame,
    models: ModelFolder,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train on a time-based split, save the ranker and its metrics, and return the scored held-out rows.

    Scoring uses the ranker reloaded from storage, so the metrics describe the model that will be served.
    """
    spark = training_set.sparkSession
    examples = with_split(training_set)
    fitted, propensity = fit_debiased_ranker(examples, settings)
    feature_rows = [
        {"place": index, "feature": name, "gain": gain}
        for index, (name, gain) in enumerate(fitted.gains.items())
    ]
    loss_rows = [
        {"trees": n_trees, "loss": loss}
        for n_trees, loss in enumerate(fitted.losses, start=1)
    ]
    models.save(
        ranker_trees=fitted.ranker.as_table(spark),
        ranker_features=create_small_df(
            spark, feature_rows, "place int, feature string, gain double"
        ),
        ranker_categories=category_table(spark, fitted.categories),
        ranker_losses=create_small_df(spark, loss_rows, "trees int, loss double"),
        position_propensity=propensity,
    )

    scored = materialize(
        score_examples(examples.filter(~in_training()), models.ranker()), "held-out"
    )
    report = scorer_report(scored, {"model": "model_score"}).drop("scorer")
    models.save(
        ranker_metrics=report.withColumn(
            "trained_at", timestamp_literal(datetime.now(UTC))
        )
    )
    logger.info(
        "ranker of %d trees: %s",
        len(fitted.ranker.trees),
        models.table("ranker_metrics").first().asDict(),
    )
    return scored


def feature_importance(spark: SparkSession, fitted: FittedRanker) -> DataFrame:
    """Return each feature's share of the total split gain and its ``rank`` by gain."""
    total_gain = sum(fitted.gains.values()) or 1.0
    ranked_features = sorted(
        fitted.gains, key=lambda feature: (-fitted.gains[feature], feature)
    )
    rows = [
        {
            "feature": feature,
            "gain_share": fitted.gains[feature] / total_gain,
            "rank": rank,
        }
        for rank, feature in enumerate(ranked_features, start=1)
    ]
    return create_small_df(spark, rows, "feature string, gain_share double, rank int")


def compare_position_handling(
    training_set: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Compare held-out metrics for the ``propensity_weighted`` and ``position_feature`` ranker variants.

    The latter performs well offline but cannot be served, because an item's position is unknown until after ranking.
    """
    examples = with_ranker_features(with_split(training_set))
    (weighted_fit, _), position_fit = run_concurrently(
        training_set.sparkSession,
        partial(fit_debiased_ranker, examples, settings),
        partial(
            fit_ranker,
            examples.withColumn("weight", F.lit(1.0)),
            [*RANKER_FEATURES, "position"],
            settings,
        ),
    )
    variants = {
        "propensity_weighted": weighted_fit.ranker,
        "position_feature": position_fit.ranker,
    }
    score_cols = [ranker.probability().alias(name) for name, ranker in variants.items()]
    held_out = examples.filter(~in_training()).select(
        "event_id", "ts", "session_id", "position", "label", *score_cols
    )
    report = scorer_report(
        materialize(held_out, "held-out"), {name: name for name in variants}
    )
    return report.withColumnRenamed("scorer", "variant")
