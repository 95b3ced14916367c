"""Batch and streaming I/O for Parquet tables with explicit schemas."""

import re
import secrets
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slateworks.schemas import TABLE_SCHEMAS
from slateworks.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``. It may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in :data:`slateworks.schemas.TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or a directory of incoming files, oldest files first."""
    # By default, Spark skips files that are more than a week older than the newest one.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a single-file path, but accepts a glob matching only that file or directory.
    return reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", path))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table declared in :data:`slateworks.schemas.TABLE_SCHEMAS`."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a job's previous output with ``rows`` and read the result back."""
    files.validate_overwrite_target(rows, path, r"part-[^/]+\.parquet")
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as metrics or model weights."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
    return df.coalesce(1) if rows else df.limit(0)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str, **options: object
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if ``path`` does not exist."""
    if not files.exists(spark, path):
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path, **options)


def publish_if_absent(rows: DataFrame, parent_dir: str, name: str) -> None:
    """Write ``rows`` to subdirectory ``name`` unless it exists. A stream on ``parent_dir`` sees all rows or none.

    Rows are staged in a hidden directory that is then renamed. Like streaming checkpoints, this needs atomic renames.
    """
    spark = rows.sparkSession
    staging_path = f"{parent_dir}/_{name}-{secrets.token_hex(16)}"
    fs, target_path = files.get_fs_and_path(spark, f"{parent_dir}/{name}")
    if not fs.exists(target_path):
        rows.write.parquet(staging_path)
        if not fs.rename(files.get_fs_and_path(spark, staging_path)[1], target_path):
            raise OSError(f"{staging_path} could not be published.")


def append_files(writer: DataFrameWriter, path: str) -> None:
    """Append Parquet files to a table.

    By default all writes share a staging directory, so a write would also commit files left behind by a killed
    job. A unique attempt ID isolates each write.
    """
    attempt_id = str(secrets.randbelow(2**31))
    writer.option("mapreduce.job.application.attempt.id", attempt_id).mode(
        "append"
    ).parquet(path)
