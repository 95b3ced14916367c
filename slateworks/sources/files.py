"""Directory listing and metadata file helpers for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the immediate subdirectories of ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI for ``path``, so that equivalent paths compare equal."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the paths of all non-hidden files under ``folder``."""
    return sorted(
        map(unquote, spark.read.text(folder, recursiveFileLookup=True).inputFiles())
    )


def validate_overwrite_target(rows: DataFrame, folder: str, file_pattern: str) -> None:
    """Raise if ``folder`` overlaps an input of ``rows`` or contains a file that does not match ``file_pattern``.

    Prevents data loss from a mistyped path. Spark scans for unexpected files, and inputs are compared by root path.
    """
    spark = rows.sparkSession
    if not exists(spark, folder):
        return
    target = qualify_path(spark, folder) + "/"
    if any(
        target.startswith(root) or root.startswith(target)
        for root in _get_input_roots(rows)
    ):
        raise FileExistsError(f"{folder} is not replaced, as this job reads from it.")
    output_pattern = re.escape(f"/{target.split('/')[-2]}/") + file_pattern + "$"
    existing_files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True
    ).select("path")
    if unexpected := existing_files.filter(
        ~existing_files["path"].rlike(output_pattern)
    ).first():
        raise FileExistsError(
            f"{folder} is not replaced, as it holds more than this job's output: {unexpected.path}"
        )


def _get_input_roots(rows: DataFrame) -> Iterator[str]:
    """Yield the root paths of the file scans in the query plan of ``rows``, each with a trailing slash."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            roots = leaf.relation().location().rootPaths()
            yield from (roots.apply(i).toString() + "/" for i in range(roots.size()))


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    if not exists(spark, path):
        return None
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing to a temporary path and renaming it."""
    fs, temp_path = get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if exists(spark, path) or not fs.rename(temp_path, get_fs_and_path(spark, path)[1]):
        raise FileExistsError(f"{path} could not be created.")
