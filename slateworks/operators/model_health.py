"""Health checks on actual model inputs and outputs, covering problems that offline metrics miss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateworks.functions.scores import dot_product
from slateworks.operators.relational import with_scalar_aggregates
from slateworks.operators.serving_metrics import catalog_concentration


def feature_skew(
    training: DataFrame, serving: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Measure training-serving skew by comparing each numeric feature's mean and standard deviation.

    ``shift`` is the difference in means, in training standard deviations. Unlike offline metrics, this detects
    features that are held constant or aggregated over a different window at serving time.
    """

    def summarize(feature: str) -> Column:
        value = F.col(feature).cast("double")
        training_value = F.when(~F.col("served"), value)
        serving_value = F.when(F.col("served"), value)
        return F.struct(
            F.lit(feature).alias("feature"),
            F.avg(training_value).alias("training_mean"),
            F.stddev_pop(training_value).alias("training_deviation"),
            F.avg(serving_value).alias("serving_mean"),
            F.stddev_pop(serving_value).alias("serving_deviation"),
            F.count_if(F.col("served") & value.isNull()).alias("serving_nulls"),
        )

    combined = training.select(*features, F.lit(False).alias("served")).union(
        serving.select(*features, F.lit(True))
    )
    summaries = combined.agg(F.array(*map(summarize, features)).alias("all")).select(
        F.inline("all")
    )
    mean_diff = F.col("serving_mean") - F.col("training_mean")
    valid_summaries = summaries.dropna("all", subset=["training_mean", "serving_mean"])
    return valid_summaries.withColumn(
        "shift", F.try_divide(mean_diff, "training_deviation")
    )


def embedding_staleness(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """Return each item's publication ``status`` and the ``cosine`` similarity of its published and fresh embeddings.

    A ``missing`` item cannot be retrieved, and an ``unshown`` item has no features to recompute its embedding from.
    """
    old, new = (
        df.select("item_id", F.col("embedding").alias(name))
        for name, df in (("old", published), ("new", fresh))
    )
    status = (
        F.when(F.col("old").isNull(), "missing")
        .when(F.col("new").isNull(), "unshown")
        .otherwise("published")
    )
    cosine = F.try_divide(
        dot_product("old", "new"),
        F.sqrt(dot_product("old", "old") * dot_product("new", "new")),
    )
    return old.join(new, "item_id", "full").select(
        "item_id", status.alias("status"), cosine.alias("cosine")
    )


def list_health(recommendations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute a single row of serving metrics for stored recommendations before they are served."""
    per_user = recommendations.groupBy("user_id", "cold_start").agg(
        F.bool_or(F.col("retrieved_via") == "two_tower").alias("tower_hit"),
        F.count_distinct("model_score").alias("distinct_scores"),
    )
    overall = per_user.agg(
        F.count("*").alias("users"),
        F.avg(F.when(~F.col("cold_start"), F.col("tower_hit").cast("int"))).alias(
            "tower_hit_rate"
        ),
        F.avg("distinct_scores").alias("mean_distinct_scores"),
    )
    counts = recommendations.groupBy("item_id").agg(F.count("*").alias("times_served"))
    return with_scalar_aggregates(overall, catalog_concentration(counts, catalog))
