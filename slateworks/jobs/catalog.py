"""Reload the item dimension table."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from slateworks.operators.relational import first_per_key
from slateworks.schemas import CATALOG_SCHEMA
from slateworks.sources.csv_files import FILE_ORDER, read_records
from slateworks.sources.tables import replace_table

logger = logging.getLogger(__name__)


def reload_catalog(spark: SparkSession, csv_path: str, catalog_path: str) -> DataFrame:
    """Overwrite the catalog with the valid rows of a CSV file, keeping the first row per item, and return it.

    The file is fully read and validated before the existing catalog is modified.
    """
    load_result = read_records(spark, [csv_path], CATALOG_SCHEMA)
    observation = Observation()
    items = first_per_key(load_result.records, ["item_id"], FILE_ORDER).select(
        *CATALOG_SCHEMA.names
    )
    catalog = replace_table(
        items.observe(observation, F.count("*").alias("items")), catalog_path
    )
    logger.info(
        "catalog: %d items, %d lines repeat an item",
        observation.get["items"],
        load_result.valid - observation.get["items"],
    )
    return catalog
