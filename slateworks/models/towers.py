"""Serialization and inference for the two-tower retriever's user and item towers."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from slateworks.models.tower_math import Layers, as_lists, as_matrix
from slateworks.operators.model_inputs import FeatureScale, category_code, z_score
from slateworks.schemas import TOWER_MODEL_SCHEMA
from slateworks.sources.tables import create_small_df


def category_input() -> Column:
    """Return the item tower's category code, or -1 if the category is not a known genre."""
    return F.coalesce(category_code(), F.lit(-1))


@dataclass(frozen=True)
class Tower:
    """A tower's weights and its feature scales in input order, stored together to prevent training-serving skew."""

    name: str
    scales: Mapping[str, FeatureScale]
    layers: Layers

    @classmethod
    def from_row(cls, row: Row) -> "Tower":
        """Deserialize a tower from a model table row."""
        scales = {
            name: FeatureScale(*scale)
            for name, *scale in zip(
                row.features, row.means, row.deviations, strict=True
            )
        }
        category_vectors = (
            np.array(row.category_vectors) if row.category_vectors else np.zeros((0, 0))
        )
        return cls(
            row.tower,
            scales,
            Layers(category_vectors, *map(np.array, (row.w1, row.b1, row.w2, row.b2))),
        )

    def as_row(self) -> dict:
        """Serialize the tower to a model table row; the inverse of :meth:`from_row`."""
        return {
            "tower": self.name,
            "features": list(self.scales),
            "means": [scale.mean for scale in self.scales.values()],
            "deviations": [scale.deviation for scale in self.scales.values()],
            **{
                name: weights.tolist()
                for name, weights in self.layers._asdict().items()
            },
        }

    def inputs(self) -> Column:
        """Return the standardized numeric features as an array column."""
        return F.array(*[z_score(feature, self.scales) for feature in self.scales])

    def embedding(self) -> Column:
        """Return a column of unnormalized, double-precision embeddings computed from the tower's feature columns."""
        layers = self.layers

        @F.arrow_udf("array<double>")
        def tower_embedding(inputs: pa.Array, codes: pa.Array) -> pa.Array:
            return as_lists(layers.embed(as_matrix(inputs), codes.to_numpy()))

        return tower_embedding(
            self.inputs(),
            category_input() if layers.category_vectors.size else F.lit(-1),
        )


def read_tower(model_df: DataFrame, name: str) -> Tower:
    """Load the ``user`` or ``item`` tower from a model table."""
    row = model_df.filter(F.col("tower") == name).first()
    if row is None:
        raise ValueError(f"The model table has no {name} tower.")
    return Tower.from_row(row)


def tower_table(spark: SparkSession, towers: Iterable[Tower]) -> DataFrame:
    """Build a model table with one row per tower."""
    return create_small_df(
        spark, [tower.as_row() for tower in towers], TOWER_MODEL_SCHEMA
    )


def embed_items(item_features: DataFrame, tower: Tower) -> DataFrame:
    """Compute item embeddings from a table with one feature row per item."""
    return item_features.select("item_id", tower.embedding().alias("embedding"))


def explode_embeddings(embeddings: DataFrame, key_col: str) -> DataFrame:
    """Explode an embedding table to long format, with one row per ``key_col`` and ``dim``."""
    return embeddings.select(
        key_col, F.posexplode_outer("embedding").alias("dim", "component")
    )
