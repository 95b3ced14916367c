"""Point-in-time training sets: each impression with its click label and the features known just before it."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, time, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateworks.functions.events import is_trainable, is_event_type
from slateworks.functions.scores import smoothed_rate
from slateworks.functions.time import DAY, timestamp_literal, utc_date
from slateworks.operators.ordering import (
    RowSample,
    RunningTotal,
    sorts_before,
    totals_before,
    sort_key_at_offset,
)
from slateworks.operators.relational import estimated_counts, join_salted
from slateworks.operators.time_filters import trailing_window
from slateworks.schemas import EVENT_KEY, GENRES, TIME_ORDER
from slateworks.workspace import materialize

VALID_FRACTION = 0.2

# Impressions sort first on timestamp ties, so an impression's own click cannot leak into its features.
HISTORY_ORDER = ["ts", "is_outcome", "event_id"]

_IMPRESSION_COLUMNS = [
    *EVENT_KEY,
    "user_id",
    "item_id",
    "session_id",
    "category",
    "position",
    "is_new_user",
    "price_tier",
]


def genre_clicks_column(genre: str) -> str:
    """Return the name of the column that counts a user's prior clicks in ``genre``."""
    return f"user_clicks_{genre}_before"


def with_history_order(events: DataFrame) -> DataFrame:
    """Add the ``is_outcome`` column required by :data:`HISTORY_ORDER`."""
    return events.withColumn("is_outcome", ~is_event_type("impression"))


def with_label(
    impressions: DataFrame,
    events: DataFrame,
    join_key: str = "event_id",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``label``: 1 if any click, at any time, references the impression's ``join_key``, otherwise 0.

    A faulty client may reuse one ID for all its impressions, so skewed keys are salted. They are detected from the
    per-key ``count`` in ``counts``, or else from a sample of ``events``, so ``impressions`` is computed only once.
    """
    if counts is None:
        counts = estimated_counts(
            events.filter(is_event_type("impression")), join_key, EVENT_KEY
        )
    clicked_ids = (
        events.filter(is_event_type("click"))
        .select(F.col("impression_id").alias("_link"))
        .dropna()
        .distinct()
    )
    keyed = impressions.withColumn("_link", F.col(join_key))
    labels = clicked_ids.withColumn("_clicked", F.lit(1))
    joined = join_salted(
        keyed,
        labels,
        "_link",
        EVENT_KEY,
        "left",
        counts=counts.withColumnRenamed(join_key, "_link"),
    )
    return joined.withColumn("label", F.zeroifnull("_clicked")).drop(
        "_link", "_clicked"
    )


def labelled_impressions(events: DataFrame) -> DataFrame:
    """Label the trainable impressions without the cost of computing their counters."""
    return with_label(events.filter(is_trainable()), events)


def examples_with_counters(
    events: DataFrame, genres: Sequence[str] = GENRES
) -> DataFrame:
    """Materialize all examples with the counters for both training sets, so the log is sorted and labelled once."""
    return materialize(
        _with_counters(
            events, _ranking_totals() | _genre_affinity_totals(genres), None
        ),
        "examples",
    )


def ranking_training_set(
    events: DataFrame, since: datetime | None = None, counted: DataFrame | None = None
) -> DataFrame:
    """Build the ranking examples, with item, user, user-category and user-item counters.

    If ``since`` is given, only later examples are built, but their counters still cover the whole log.
    To build both training sets, pass the same :func:`examples_with_counters` of ``events`` to each as ``counted``.
    """
    return _build_examples(events, _ranking_totals(), since, counted)


def retrieval_training_set(
    events: DataFrame,
    since: datetime | None = None,
    genres: Sequence[str] = GENRES,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Build the retrieval examples. There is no user-item counter, as each tower takes only user or item features."""
    return _build_examples(events, _genre_affinity_totals(genres), since, counted).drop(
        "session_id", "position"
    )


def held_out_examples(events: DataFrame) -> DataFrame:
    """Return the rows of :func:`ranking_training_set` after its :func:`training_period`."""
    boundary = _find_split_boundary(events.filter(is_trainable()), VALID_FRACTION)
    if boundary is None:
        return ranking_training_set(events)
    return ranking_training_set(
        events, since=boundary[0] - timedelta.resolution
    ).filter(~sorts_before(TIME_ORDER, boundary))


def clicked_examples(events: DataFrame, genres: Sequence[str] = GENRES) -> DataFrame:
    """Return the positive examples of :func:`retrieval_training_set`, with user counters only.

    These counters depend only on clicks, which avoids sorting the many unclicked impressions.
    """
    positives = labelled_impressions(events).filter(is_positive())
    history = with_history_order(
        positives.unionByName(
            events.filter(is_event_type("click")), allowMissingColumns=True
        )
    )
    history_cols = [
        *HISTORY_ORDER,
        "user_id",
        "item_id",
        "category",
        "is_new_user",
        "label",
    ]
    history = materialize(history.select(*history_cols), "clicks")
    features = totals_before(
        history, ["user_id"], HISTORY_ORDER, _genre_affinity_totals(genres)
    )
    return features.filter(is_positive()).drop("is_outcome")


def _is_click() -> Column:
    """Identify clicks among impressions and clicks. ``is_outcome`` keeps rows narrower than ``event_type`` would."""
    return F.col("is_outcome")


def _item_totals() -> dict[str, RunningTotal]:
    return {
        "item_clicks_before": RunningTotal(_is_click()),
        "item_impressions_before": RunningTotal(F.col("showings")),
    }


def _ranking_totals() -> dict[str, RunningTotal]:
    return {
        "user_category_clicks_before": RunningTotal(_is_click(), within=("category",)),
        "user_clicks_before": RunningTotal(_is_click()),
        "user_item_impressions_before": RunningTotal(
            F.col("showings"), within=("item_id",)
        ),
    }


def _genre_affinity_totals(genres: Sequence[str]) -> dict[str, RunningTotal]:
    per_genre = {
        genre_clicks_column(genre): RunningTotal(
            _is_click() & (F.col("category") == genre)
        )
        for genre in genres
    }
    return {"user_clicks_before": RunningTotal(_is_click()), **per_genre}


def _build_examples(
    events: DataFrame,
    user_totals: Mapping[str, RunningTotal],
    since: datetime | None,
    counted: DataFrame | None,
) -> DataFrame:
    if counted is None:
        counted = _with_counters(events, user_totals, since)
    elif since is not None:
        counted = counted.filter(F.col("ts") > timestamp_literal(since))
    return counted.select(*_IMPRESSION_COLUMNS, *_item_totals(), *user_totals, "label")


def _with_counters(
    events: DataFrame, user_totals: Mapping[str, RunningTotal], since: datetime | None
) -> DataFrame:
    """Add counters and labels. Impressions that cannot be labelled still count as history, so are dropped last."""
    history = with_history_order(
        events.filter(is_event_type("impression", "click"))
    ).withColumn("trainable", is_trainable())
    history = history.withColumn("showings", (~_is_click()).cast("long"))
    if since is not None:
        history = _compact_history(history, since)
    sample = RowSample.of(history, ["item_id", "user_id", *HISTORY_ORDER])
    item_totals = _item_totals()
    features = totals_before(history, ["item_id"], HISTORY_ORDER, item_totals, sample)
    features = totals_before(
        features.dropna(subset="user_id"),
        ["user_id"],
        HISTORY_ORDER,
        user_totals,
        sample,
    )
    return with_label(features.filter("trainable"), events).select(
        *_IMPRESSION_COLUMNS, *item_totals, *user_totals, "label"
    )


def _compact_history(history: DataFrame, since: datetime) -> DataFrame:
    """Pre-aggregate the impressions up to ``since`` into ``showings`` counts to avoid sorting them.

    Per-user counts are kept only for user-item pairs with a later impression. The rest are rolled up per item.
    """
    is_past = ~_is_click() & (F.col("ts") <= timestamp_literal(since))
    pair_keys = ["user_id", "item_id"]
    impression_total = F.sum("showings").alias("showings")
    impressions = history.filter(~_is_click())
    pair_counts = impressions.groupBy(*pair_keys).agg(
        F.count_if(is_past).alias("showings"), F.max("ts").alias("last")
    )
    returning_user = F.when(
        F.col("last") > timestamp_literal(since), F.col("user_id")
    ).alias("user_id")
    compacted = (
        pair_counts.filter(F.col("showings") > 0)
        .groupBy(returning_user, "item_id")
        .agg(impression_total)
    )
    detail_rows = history.filter(~is_past).select(
        *_IMPRESSION_COLUMNS, "is_outcome", "trainable", "showings"
    )
    return materialize(
        detail_rows.unionByName(compacted, allowMissingColumns=True), "history"
    )


def training_period(
    examples: DataFrame, valid_fraction: float = VALID_FRACTION
) -> Column:
    """Return a predicate on ``(ts, event_id)`` matching exactly the earliest ``1 - valid_fraction`` of the examples.

    A temporal split prevents future data from leaking into training. The boundary is a literal, so applying it
    needs no shuffle, and it can be computed on the raw impressions and reused on anything derived from them.
    """
    boundary = _find_split_boundary(examples, valid_fraction)
    return F.lit(False) if boundary is None else sorts_before(TIME_ORDER, boundary)


def _find_split_boundary(
    examples: DataFrame, valid_fraction: float
) -> tuple[datetime, str] | None:
    """Find the first validation row's sort key. One scan locates its date, then only that day is searched."""
    if not 0 < valid_fraction <= 1:
        raise ValueError("valid_fraction must be above 0 and at most 1.")
    daily_counts = sorted(examples.groupBy(utc_date("ts")).count().collect())
    offset = int(
        sum(row_count for _, row_count in daily_counts)
        * (1 - Fraction(str(valid_fraction)))
    )
    for day, row_count in daily_counts:
        if offset < row_count:
            day_examples = trailing_window(
                examples, datetime.combine(day + DAY, time(), UTC), DAY
            )
            return sort_key_at_offset(day_examples, TIME_ORDER, offset, row_count)
        offset -= row_count
    return None


def first_held_out_time(events: DataFrame) -> datetime | None:
    """Return the timestamp of the first held-out example, or None if ``events`` yields no examples."""
    boundary = _find_split_boundary(events.filter(is_trainable()), VALID_FRACTION)
    return boundary[0] if boundary else None


def log_training_period(events: DataFrame) -> Column:
    """Return the :func:`training_period` predicate for the trainable impressions in ``events``."""
    return training_period(events.filter(is_trainable()))


def with_split(examples: DataFrame, is_training: Column | None = None) -> DataFrame:
    """Add ``split`` (``train`` or ``valid``) from ``is_training``, by default the examples' :func:`training_period`."""
    is_training = training_period(examples) if is_training is None else is_training
    return examples.withColumn("split", F.when(is_training, "train").otherwise("valid"))


def in_training() -> Column:
    """Return whether a :func:`with_split` row is in the training split."""
    return F.col("split") == "train"


def is_positive() -> Column:
    """Return whether a labelled impression was clicked."""
    return F.col("label") == 1


def split_summary(examples: DataFrame) -> DataFrame:
    """Return the row count, positive rate and time bounds of each split and of ``all`` examples."""
    summary = examples.rollup("split").agg(
        F.count("*").alias("row_count"),
        F.sum("label").alias("positives"),
        F.avg("label").alias("positive_share"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return summary.filter(F.col("row_count") > 0).fillna({"split": "all"})


def last_example_per_item(examples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``ts``, ``event_id`` and ``columns`` from each item's latest row."""
    latest = examples.groupBy("item_id").agg(
        F.max(F.struct(*TIME_ORDER, *columns)).alias("latest")
    )
    return latest.select("item_id", "latest.*")


def latest_item_features(events: DataFrame) -> DataFrame:
    """Compute each item's features as of its latest trainable impression.

    Only one point in time is needed per item, so this counts prior events instead of running a window over the log.
    """
    impression_cols = ["event_id", "ts", "category", "price_tier"]
    latest = materialize(
        last_example_per_item(events.filter(is_trainable()), impression_cols[2:]),
        "latest-impressions",
    )
    history = events.filter(is_event_type("impression", "click")).select(
        "item_id", "event_type", F.struct(*TIME_ORDER).alias("earlier")
    )
    is_prior_impression = is_event_type("impression") & (
        F.col("earlier") < F.struct(*TIME_ORDER)
    )
    is_prior_click = is_event_type("click") & (F.col("earlier.ts") < F.col("ts"))
    counters = (
        join_salted(
            history,
            latest.select("item_id", *EVENT_KEY),
            "item_id",
            ["earlier"],
            "inner",
        )
        .groupBy(*EVENT_KEY)
        .agg(
            F.count_if(is_prior_impression).alias("item_impressions_before"),
            F.count_if(is_prior_click).alias("item_clicks_before"),
        )
    )
    item_ctr = smoothed_rate(
        F.col("item_clicks_before"), F.col("item_impressions_before")
    )
    features = latest.join(counters, EVENT_KEY).withColumn("item_ctr_before", item_ctr)
    return features.select(
        "item_id",
        *impression_cols,
        "item_impressions_before",
        "item_clicks_before",
        "item_ctr_before",
    )
