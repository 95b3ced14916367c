"""Build and write the ranking and retrieval training sets."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from slateworks.functions.time import DAY, as_utc
from slateworks.operators.training_sets import (
    ranking_training_set,
    retrieval_training_set,
)
from slateworks.schemas import TIME_ORDER
from slateworks.sources.tables import replace_table
from slateworks.workspace import materialize

logger = logging.getLogger(__name__)


def build_ranking_set(
    events: DataFrame,
    path: str,
    days_back: int | None = None,
    now: datetime | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Write and return the ranking training table, optionally limited to the ``days_back`` days before ``now``."""
    examples = ranking_training_set(
        events, _get_lookback_start(days_back, now), counted=counted
    )
    return _write(examples, path, is_stored=counted is not None)


def build_retrieval_set(
    events: DataFrame,
    path: str,
    days_back: int | None = None,
    now: datetime | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Write and return the retrieval training table, optionally limited to the ``days_back`` days before ``now``."""
    examples = retrieval_training_set(
        events, _get_lookback_start(days_back, now), counted=counted
    )
    return _write(examples, path, is_stored=counted is not None)


def _get_lookback_start(days_back: int | None, now: datetime | None) -> datetime | None:
    return (
        None
        if days_back is None
        else as_utc(now or datetime.now(UTC)) - days_back * DAY
    )


def _write(examples: DataFrame, path: str, is_stored: bool) -> DataFrame:
    """Write the examples sorted by time, both across file names and within each file.

    A global sort scans its input an extra time to choose range partition boundaries, so the examples are materialized
    first to avoid expensive recomputation.
    """
    examples = examples if is_stored else materialize(examples, "examples")
    observation = Observation()
    metrics = F.count("*").alias("rows"), F.zeroifnull(F.avg("label")).alias(
        "positive_share"
    )
    training_set = replace_table(
        examples.orderBy(*TIME_ORDER).observe(observation, *metrics), path
    )
    logger.info(
        "%s: %d rows, %.2f%% positive",
        path,
        observation.get["rows"],
        100 * observation.get["positive_share"],
    )
    return training_set
