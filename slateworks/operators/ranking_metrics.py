"""Exact ranking metrics over labelled impressions, for both model and heuristic scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slateworks.functions.events import sum_or_zero
from slateworks.functions.scores import offline_heuristic
from slateworks.models.trees import TreeRanker
from slateworks.operators.model_inputs import with_ranker_features
from slateworks.operators.ordering import RunningTotal, totals_before
from slateworks.operators.relational import top_per_group, with_scalar_aggregates
from slateworks.sources.tables import create_small_df
from slateworks.workspace import materialize

# Maps each scorer name to its score column.
MODEL_AND_HEURISTIC = {"model": "model_score", "heuristic": "heuristic_score"}

NDCG_DEPTH = 10
RICH_HISTORY_CLICKS = 20

# Scores that differ only by floating-point error count as tied.
_TIE_DECIMALS = 12
_MIN_PROBABILITY = 1e-15


def score_examples(examples: DataFrame, ranker: TreeRanker) -> DataFrame:
    """Add the ranker's ``model_score`` and the ``heuristic_score`` to rows of the ranking training set."""
    scores = {
        "model_score": ranker.probability(),
        "heuristic_score": offline_heuristic(),
    }
    return with_ranker_features(examples).withColumns(scores)


def _unpivot_scores(
    scored: DataFrame, scorers: Mapping[str, str], *id_cols: str
) -> DataFrame:
    """Unpivot to one row per input row and ``scorer``, so all scorers can be evaluated in one pass."""
    scores = [
        F.round(F.col(column).cast("double"), _TIE_DECIMALS).alias(name)
        for name, column in scorers.items()
    ]
    return scored.select(*id_cols, *scores).unpivot(
        list(id_cols), list(scorers), "scorer", "score"
    )


def _fill_missing_scorers(metrics: DataFrame, scorers: Mapping[str, str]) -> DataFrame:
    """Ensure every scorer has a row, with null metrics if there was no data to evaluate."""
    scorer_names = create_small_df(
        metrics.sparkSession, [{"scorer": name} for name in scorers], "scorer string"
    )
    return scorer_names.join(metrics, "scorer", "left")


def label_counts() -> list[Column]:
    """Return aggregate expressions that count validation rows and their clicks."""
    return [
        F.count("*").alias("valid_rows"),
        sum_or_zero("label").alias("valid_clicks"),
    ]


def log_loss(probability_col: str) -> Column:
    """Return an aggregate expression for the mean binary cross-entropy."""
    clipped = F.least(
        F.greatest(probability_col, F.lit(_MIN_PROBABILITY)),
        F.lit(1 - _MIN_PROBABILITY),
    )
    return F.avg(-F.log(F.when(F.col("label") == 1, clipped).otherwise(1 - clipped)))


def correlation(left: str, right: str) -> Column:
    """Return a Pearson correlation aggregate. It is null if either column is constant, where Spark's built-in raises."""
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    return F.when(
        both_vary,
        F.try_divide(
            F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
        ),
    )


def roc_auc(
    scored: DataFrame, scorers: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute a ``<scorer>_auc`` column per scorer, optionally grouped by ``by``; null unless both labels occur.

    The AUC is the fraction of concordant (click, non-click) pairs, with ties counting as half. Pairs are counted
    from a running total over the distinct scores and are never materialized.
    """
    keys = ["scorer", *by]
    grouped = _unpivot_scores(scored, scorers, "label", *by).groupBy(*keys, "score")
    score_counts = materialize(
        grouped.agg(
            F.sum("label").alias("hits"), F.sum(1 - F.col("label")).alias("misses")
        ),
        "scores",
    )
    ranked = totals_before(
        score_counts, keys, ["score"], {"misses_below": RunningTotal(F.col("misses"))}
    )

    def compute_auc(scorer: str) -> Column:
        def sum_for_scorer(value: Column) -> Column:
            return F.sum(F.when(F.col("scorer") == scorer, value.cast("double")))

        concordant_pairs = sum_for_scorer(
            F.col("hits") * (F.col("misses_below") + F.col("misses") / 2)
        )
        return F.try_divide(
            concordant_pairs,
            sum_for_scorer(F.col("hits")) * sum_for_scorer(F.col("misses")),
        ).alias(f"{scorer}_auc")

    return ranked.groupBy(*by).agg(*map(compute_auc, scorers))


def session_ndcg(
    scored: DataFrame, scorers: Mapping[str, str], depth: int = NDCG_DEPTH
) -> DataFrame:
    """Compute each scorer's mean NDCG over sessions with at least two rows and one click."""
    ideal_dcg = F.aggregate(
        F.sequence(F.lit(1), F.least(F.sum("label"), F.lit(depth))),
        F.lit(0.0),
        lambda acc, rank: acc + 1 / F.log2(rank + 1),
    )
    eligible_sessions = (
        scored.groupBy("session_id")
        .agg(
            F.when((F.count("*") >= 2) & (F.sum("label") > 0), ideal_dcg).alias(
                "ideal_gain"
            )
        )
        .dropna()
    )
    unpivoted = _unpivot_scores(
        scored, scorers, "session_id", "event_id", "ts", "label"
    )
    session_dcg = (
        top_per_group(
            unpivoted,
            ["session_id", "scorer"],
            [F.desc("score"), "event_id", "ts"],
            depth,
        )
        .groupBy("session_id", "scorer")
        .agg(F.sum(F.col("label") / F.log2(F.col("rank") + 1)).alias("gain"))
    )
    mean_ndcg = (
        session_dcg.join(eligible_sessions, "session_id")
        .groupBy("scorer")
        .agg(
            F.count("*").alias("sessions"),
            F.avg(F.col("gain") / F.col("ideal_gain")).alias(f"ndcg{depth}"),
        )
    )
    return _fill_missing_scorers(mean_ndcg, scorers).fillna(0)


def position_spearman(scored: DataFrame, scorers: Mapping[str, str]) -> DataFrame:
    """Compute each scorer's Spearman correlation with position. Near 0 means it has not just learned position bias."""
    grouped = _unpivot_scores(scored, scorers, "position").groupBy(
        "scorer", "score", "position"
    )
    score_position_counts = materialize(
        grouped.agg(F.count("*").alias("size")), "score-cells"
    )

    # Twice the difference between a tie group's mean rank and the overall mean rank; the factor of 2 cancels out.
    centred_rank = (2 * F.col("below") + F.col("size") - F.col("valid_rows")).cast(
        "double"
    )

    # Position is a smallint, so this window and the broadcast have at most 65,536 rows per scorer.
    position_window = Window.partitionBy("scorer").orderBy("position")
    position_ranks = (
        score_position_counts.groupBy("scorer", "position")
        .agg(F.sum("size").alias("size"))
        .withColumn("below", F.sum("size").over(position_window) - F.col("size"))
        .withColumn("valid_rows", F.sum("size").over(Window.partitionBy("scorer")))
        .select("scorer", "position", "valid_rows", centred_rank.alias("slot_rank"))
    )
    score_stats = (
        score_position_counts.join(F.broadcast(position_ranks), ["scorer", "position"])
        .groupBy("scorer", "score", "valid_rows")
        .agg(
            F.sum("size").alias("size"),
            F.sum(F.col("size") * F.col("slot_rank")).alias("slot_sum"),
            F.sum(F.col("size") * F.col("slot_rank") ** 2).alias("slot_squares"),
        )
    )
    ranked = totals_before(
        materialize(score_stats, "scores"),
        ["scorer"],
        ["score"],
        {"below": RunningTotal(F.col("size"))},
    )
    denominator = F.sqrt(F.sum(F.col("size") * centred_rank**2) * F.sum("slot_squares"))
    metrics = ranked.groupBy("scorer").agg(
        F.sum("size").alias("valid_rows"),
        F.try_divide(F.sum(centred_rank * F.col("slot_sum")), denominator).alias(
            "spearman"
        ),
    )
    return _fill_missing_scorers(metrics, scorers).fillna(0, ["valid_rows"])


def scorer_report(scored: DataFrame, scorers: Mapping[str, str]) -> DataFrame:
    """Return one row per scorer with AUC, log loss, NDCG@10 and position correlation. Scores must be probabilities."""
    losses = [
        log_loss(column).alias(f"{name}_log_loss") for name, column in scorers.items()
    ]
    overall = with_scalar_aggregates(
        scored.agg(*label_counts(), *losses), roc_auc(scored, scorers)
    )
    scorer_structs = [
        F.struct(
            F.lit(name).alias("scorer"),
            *[
                F.col(f"{name}_{metric}").alias(metric)
                for metric in ("auc", "log_loss")
            ],
        )
        for name in scorers
    ]
    return (
        overall.select("valid_rows", "valid_clicks", F.inline(F.array(*scorer_structs)))
        .join(session_ndcg(scored, scorers).drop("sessions"), "scorer")
        .join(position_spearman(scored, scorers).drop("valid_rows"), "scorer")
    )


def compare_rankers(scored: DataFrame) -> DataFrame:
    """Return one row comparing the model with the heuristic. ``model_wins`` requires a strictly higher AUC."""
    overall = scored.agg(
        *label_counts(),
        log_loss("model_score").alias("model_log_loss"),
        correlation("model_score", "heuristic_score").alias("score_correlation"),
    )
    model_wins = F.coalesce(F.col("model_auc") > F.col("heuristic_auc"), F.lit(False))
    return with_scalar_aggregates(overall, roc_auc(scored, MODEL_AND_HEURISTIC)).select(
        *[
            "valid_rows",
            "valid_clicks",
            "model_auc",
            "heuristic_auc",
            "model_log_loss",
            "score_correlation",
        ],
        model_wins.alias("model_wins"),
    )


def auc_by_click_history(scored: DataFrame) -> DataFrame:
    """Compute model and popularity baseline AUC per user click history segment: ``none``, ``some`` or ``rich``."""
    prior_clicks = F.col("user_clicks_before")
    segment = (
        F.when(prior_clicks == 0, "none")
        .when(prior_clicks < RICH_HISTORY_CLICKS, "some")
        .otherwise("rich")
    )
    segmented = scored.withColumn("history", segment)
    aucs = roc_auc(
        segmented,
        {"model": "model_score", "popularity": "item_impressions_before"},
        by=["history"],
    )
    return segmented.groupBy("history").agg(*label_counts()).join(aucs, "history")
