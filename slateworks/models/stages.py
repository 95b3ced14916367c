"""Spark ML pipelines that turn raw counters into a score or an embedding, each saved as a single artifact.

Each stage stores its model in a Param, so ``PipelineModel.load`` needs only the path and this package.
"""

import json

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row

from slateworks.models.towers import Tower
from slateworks.models.trees import TreeRanker
from slateworks.operators.model_inputs import (
    with_item_ctr,
    with_ranker_features,
    with_user_features,
)

_FEATURES = {
    "ranker": with_ranker_features,
    "user": with_user_features,
    "item": with_item_ctr,
}


class _Stage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, **parameters: str):
        super().__init__()
        self._set(**parameters)


class DerivedFeatures(_Stage):
    """Adds a model's smoothed rate features, using the same code as training and serving."""

    reader = Param(
        Params._dummy(),
        "reader",
        "whose features: ranker, user or item",
        TypeConverters.toString,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return _FEATURES[self.getOrDefault(self.reader)](dataset)


class TreeScorer(_Stage, HasOutputCol):
    """Adds the predicted click probability."""

    trees = Param(
        Params._dummy(),
        "trees",
        "the nodes of each tree, as JSON",
        TypeConverters.toString,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ranker = TreeRanker(json.loads(self.getOrDefault(self.trees)))
        return dataset.withColumn(self.getOutputCol(), ranker.probability())


class TowerEmbedder(_Stage, HasOutputCol):
    """Standardizes a tower's inputs and adds its embedding."""

    tower = Param(
        Params._dummy(),
        "tower",
        "the tower's scales and weights, as JSON",
        TypeConverters.toString,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tower = Tower.from_row(Row(**json.loads(self.getOrDefault(self.tower))))
        return dataset.withColumn(self.getOutputCol(), tower.embedding())


def ranker_pipeline(ranker: TreeRanker) -> PipelineModel:
    """Build a pipeline that computes ``model_score`` from the ranking training set columns."""
    scorer = TreeScorer(trees=json.dumps(ranker.trees), outputCol="model_score")
    return PipelineModel([DerivedFeatures(reader="ranker"), scorer])


def tower_pipeline(tower: Tower) -> PipelineModel:
    """Build a pipeline mapping a tower's retrieval training set columns to ``user_embedding`` or ``item_embedding``."""
    embedder = TowerEmbedder(
        tower=json.dumps(tower.as_row()), outputCol=f"{tower.name}_embedding"
    )
    return PipelineModel([DerivedFeatures(reader=tower.name), embedder])
