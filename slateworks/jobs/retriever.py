"""Train, save and evaluate the two-tower retriever, and update it between full training runs."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slateworks.models.folder import ModelFolder, category_table
from slateworks.models.tower_training import Objective, TowerSettings, fit_towers
from slateworks.models.tower_tuning import TUNING_STEPS, fixed_batches, tune_user_tower
from slateworks.models.towers import embed_items, tower_table
from slateworks.operators.model_inputs import with_item_ctr
from slateworks.operators.relational import union_all, with_scalar_aggregates
from slateworks.operators.retrieval_metrics import clicked_item_ranks, recall_at_k
from slateworks.operators.training_sets import (
    in_training,
    last_example_per_item,
    latest_item_features,
    with_split,
)
from slateworks.schemas import GENRES
from slateworks.sources.tables import replace_table, create_small_df
from slateworks.workspace import materialize, new_scratch_path, run_concurrently

logger = logging.getLogger(__name__)


def train_retriever(
    training_set: DataFrame,
    models: ModelFolder,
    settings: TowerSettings = TowerSettings(),
) -> DataFrame:
    """Train on a time-based split and save the towers, item embeddings, losses and held-out recall.

    Returns the item rank for each held-out click, using the model reloaded from storage. Items are embedded from
    their last training example to avoid leaking held-out data into the ranks.
    """
    spark = training_set.sparkSession
    examples = with_split(training_set)
    train_examples = examples.filter(in_training())
    fitted = fit_towers(train_examples, settings)
    items = last_example_per_item(
        train_examples,
        ["category", "price_tier", "item_impressions_before", "item_clicks_before"],
    )
    loss_rows = [
        {"epoch": epoch, "loss": loss}
        for epoch, loss in enumerate(fitted.losses, start=1)
    ]
    models.save(
        tower_model=tower_table(spark, [fitted.user, fitted.item]),
        item_vectors=embed_items(with_item_ctr(items), fitted.item),
        retriever_categories=category_table(spark, GENRES),
        retriever_losses=create_small_df(spark, loss_rows, "epoch int, loss double"),
    )

    retriever = models.retriever()
    ranks = materialize(clicked_item_ranks(examples, retriever), "item-ranks")
    models.save(retriever_recall=recall_at_k(ranks, items, retriever.index.item_count))
    for recall_row in models.table("retriever_recall").collect():
        logger.info("%s: %s", settings.objective, recall_row.asDict())
    return ranks


def compare_objectives(
    training_set: DataFrame, settings: TowerSettings = TowerSettings()
) -> DataFrame:
    """Compare held-out recall for each training objective against the popularity and random baselines.

    A pointwise loss can converge without learning to rank items against each other, which only the baselines reveal.
    """
    spark = training_set.sparkSession

    def evaluate_objective(objective: Objective) -> DataFrame:
        models = ModelFolder(spark, new_scratch_path(spark, objective))
        ranks = train_retriever(
            training_set, models, replace(settings, objective=objective)
        )
        recall = models.table("retriever_recall").select(
            F.lit(objective.value).alias("objective"), "*"
        )
        mean_percentile = F.avg(F.try_divide("item_rank", "n_items")).alias(
            "mean_percentile"
        )
        return with_scalar_aggregates(recall, ranks.agg(mean_percentile))

    metrics = union_all(
        run_concurrently(
            spark, *[partial(evaluate_objective, objective) for objective in Objective]
        )
    )
    return metrics.withColumn(
        "beats_popularity", F.col("model_recall") > F.col("popularity_recall")
    )


def refresh_item_embeddings(
    events: DataFrame, models: ModelFolder, path: str
) -> DataFrame:
    """Embed every shown item from its latest features with the saved item tower, and return the written table."""
    return replace_table(
        embed_items(latest_item_features(events), models.tower("item")), path
    )


def fine_tune(
    clicks: DataFrame,
    deployed_models: ModelFolder,
    tuned_models: ModelFolder,
    steps: int = TUNING_STEPS,
) -> DataFrame:
    """Fine-tune the deployed user tower on clicked examples and save the updated retriever.

    The item tower and its embeddings stay frozen. Returns the loss and weight shift after each step.
    """
    spark = clicks.sparkSession
    base_tower = deployed_models.tower("user")
    tuned_tower, history = tune_user_tower(
        fixed_batches(clicks, base_tower, deployed_models.table("item_vectors")),
        base_tower,
        steps,
    )
    frozen_towers = deployed_models.table("tower_model").filter(
        F.col("tower") != tuned_tower.name
    )
    tuned_models.save(
        tower_model=tower_table(spark, [tuned_tower]).unionByName(frozen_towers),
        item_vectors=deployed_models.table("item_vectors"),
        tuning_steps=create_small_df(
            spark, history, "step int, mean_loss double, weight_shift double"
        ),
    )
    return tuned_models.table("tuning_steps")
