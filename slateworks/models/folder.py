"""Versioned storage for trained models and their metadata as Parquet tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from slateworks.models.stages import ranker_pipeline, tower_pipeline
from slateworks.models.towers import Tower, read_tower
from slateworks.models.trees import TreeRanker
from slateworks.operators.candidates import Retriever
from slateworks.operators.vector_search import ItemIndex
from slateworks.schemas import TABLE_SCHEMAS
from slateworks.sources import files
from slateworks.sources.tables import (
    read_table,
    replace_table,
    create_small_df,
    table_path,
)
from slateworks.workspace import run_concurrently

# The tables that must be versioned together for each model. Serving needs only those with a declared schema.
_MODEL_TABLES = {
    "ranker": (
        "ranker_trees",
        "ranker_features",
        "ranker_categories",
        "ranker_losses",
        "position_propensity",
    ),
    "retriever": ("tower_model", "item_vectors"),
}
_MODEL_BY_TABLE = {
    name: model for model, names in _MODEL_TABLES.items() for name in names
}


class ModelFolder:
    """Reads and writes models under ``path``. Serving needs ``ranker_trees``, ``tower_model`` and ``item_vectors``.

    Each save creates a numbered version folder under ``ranker`` or ``retriever``, which is ignored until it has a
    ``_COMPLETE`` marker. Serving therefore never reads a partial model, and a failed write leaves the previous version
    active. If no complete version exists, a model's tables are read directly from ``path`` like any other table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def has(self, *names: str) -> bool:
        """Return whether all the named tables exist."""
        return all(
            files.exists(self.spark, table_path(self._folder_of(name), name))
            for name in names
        )

    def save(self, **tables: DataFrame) -> None:
        """Write tables by name, superseding earlier ones. If only one retriever table is given, copy the other over."""
        versions = {
            model: self._next_version(model)
            for model in set(map(_MODEL_BY_TABLE.get, tables))
            if model
        }
        if "retriever" in versions:
            tables |= {
                name: self.table(name)
                for name in _MODEL_TABLES["retriever"]
                if name not in tables
            }
        paths = {
            name: table_path(versions.get(_MODEL_BY_TABLE.get(name), self.path), name)
            for name in tables
        }
        conformed = {
            name: df.to(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else df
            for name, df in tables.items()
        }
        run_concurrently(
            self.spark,
            *[
                partial(replace_table, df, paths[name])
                for name, df in conformed.items()
            ],
        )
        for version_path in versions.values():
            files.write_text_atomic(self.spark, f"{version_path}/_COMPLETE", "")

    def table(self, name: str) -> DataFrame:
        """Read a saved table."""
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self._folder_of(name), name)
        return self.spark.read.parquet(table_path(self._folder_of(name), name))

    def ranker(self) -> TreeRanker:
        """Load the click ranker."""
        return TreeRanker.read(self.table("ranker_trees"))

    def tower(self, name: str) -> Tower:
        """Load the ``user`` or ``item`` tower."""
        return read_tower(self.table("tower_model"), name)

    def retriever(self) -> Retriever:
        """Load the user tower and item embeddings from the same version, even if a newer one is saved concurrently."""
        snapshot = ModelFolder(self.spark, self._folder_of("tower_model"))
        return Retriever(
            snapshot.tower("user"), ItemIndex(snapshot.table("item_vectors"))
        )

    def export_pipelines(self, target: "ModelFolder") -> list[str]:
        """Export the available models as a new version of ``target``'s Spark ML pipelines and return their names."""
        pipelines = (
            {"ranker": ranker_pipeline(self.ranker())}
            if self.has("ranker_trees")
            else {}
        )
        if self.has("tower_model"):
            towers_df = self.table("tower_model")
            pipelines |= {
                f"{name}_tower": tower_pipeline(read_tower(towers_df, name))
                for name in ("user", "item")
            }
        if not pipelines:
            raise FileNotFoundError(f"{self.path} holds no model.")
        version_path = target._next_version("pipelines")
        for name, pipeline in pipelines.items():
            pipeline.write().session(self.spark).save(f"{version_path}/{name}")
        files.write_text_atomic(self.spark, f"{version_path}/_COMPLETE", "")
        return list(pipelines)

    def pipeline(self, name: str) -> PipelineModel:
        """Load the exported ``ranker``, ``user_tower`` or ``item_tower`` pipeline."""
        return (
            PipelineModel.read()
            .session(self.spark)
            .load(f"{self._current_version('pipelines')}/{name}")
        )

    def _folder_of(self, name: str) -> str:
        return (
            self._current_version(_MODEL_BY_TABLE[name])
            if name in _MODEL_BY_TABLE
            else self.path
        )

    def _current_version(self, model: str) -> str:
        folders = (
            f"{self.path}/{model}/{version}"
            for version in sorted(self._versions(model), reverse=True)
        )
        return next(
            (
                folder
                for folder in folders
                if files.exists(self.spark, f"{folder}/_COMPLETE")
            ),
            self.path,
        )

    def _next_version(self, model: str) -> str:
        return f"{self.path}/{model}/{max(self._versions(model), default=0) + 1}"

    def _versions(self, model: str) -> list[int]:
        return [
            int(name)
            for name in files.subfolders(self.spark, f"{self.path}/{model}")
            if name.isdecimal()
        ]


def category_table(spark: SparkSession, categories: Sequence[str]) -> DataFrame:
    """Build a lookup table of a model's categories and their codes."""
    rows = [
        {"category": category, "category_code": code}
        for code, category in enumerate(categories)
    ]
    return create_small_df(spark, rows, "category string, category_code int")
