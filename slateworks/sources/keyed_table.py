"""Merge-on-read upserts on plain Parquet: each write adds a segment of changed rows, and reads merge them by key.

Streams and jobs store their state only through this class, so it can be replaced by a table format with ``MERGE``.
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slateworks.operators.relational import first_per_key
from slateworks.sources import files
from slateworks.sources.buckets import create_bucket_writer, get_bucket_paths
from slateworks.sources.tables import create_small_df
from slateworks.workspace import materialize, scratch_space

COMPACTION_INTERVAL = 16
VERSION_COL = "_version"
SNAPSHOT_TIME_COL = "_mark"

_MAX_VERSIONS = 10**12


class _Segment(NamedTuple):
    """A committed segment directory: its version range, bucket count, and min and max snapshot times, if any."""

    versions: range
    buckets: int = 1
    marks: Sequence[int] = ()


class KeyedTable:
    """A versioned table with one row per key. Concurrent writes are not supported.

    Reads return the latest row per key, unless ``combine`` supplies a custom merge. That function receives rows from
    multiple versions, with their :data:`VERSION_COL`, and must be associative. Writes therefore need not read existing
    rows, and their cost depends only on the changes. If ``lookup_key`` is set, segments are hash-bucketed by it.

    Every ``merge_every`` segments are compacted into one, recursively, which limits both read and write
    amplification. Superseded segments are used only for time travel and are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        lookup_key: str | None = None,
        merge_every: int = COMPACTION_INTERVAL,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.combine = combine or (
            lambda rows: first_per_key(rows, keys, [F.desc(VERSION_COL)])
        )
        self.lookup_key = lookup_key
        self.merge_every = merge_every

    def read(
        self,
        matching: DataFrame | None = None,
        before: int | None = None,
        mark: int | None = None,
    ) -> DataFrame:
        """Read the current rows, or time travel to just before version ``before`` or to snapshot time ``mark``.

        ``matching`` holds a subset of the key columns and filters the rows to those values before they are merged.
        If it includes ``lookup_key``, the scan is pruned to the matching buckets.
        """
        segments = self._current_folders(before, mark)
        selected = [
            segment
            for segment in segments
            if mark is None or min(segment.marks, default=mark) <= mark
        ]
        return self._combined(selected, matching, mark)

    def versions(self) -> int:
        """Return the number of committed versions."""
        return max(
            (segment.versions.stop for segment in self._current_folders()), default=0
        )

    def upsert(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Commit ``rows`` as the next version and return the stored rows.

        Rows must be unique by key, or by key and snapshot time if they have a numeric :data:`SNAPSHOT_TIME_COL`.
        Streams pass their batch ID as ``version``. Retrying the last committed version is a no-op.
        """
        next_version = self.versions()
        version = next_version if version is None else version
        version_range = range(version, version + 1)
        if version == next_version:
            self._write(rows, version_range)
            self._merge_folders(version_range.stop)
        elif version == next_version - 1:
            # Force evaluation: a stateful stream only commits its state if the batch is computed.
            rows.write.save(format="noop", mode="overwrite")
        else:
            raise ValueError(
                f"{self.path} expects version {next_version}, not {version}: is this its own progress folder?"
            )
        return self._combined([self._finished(version_range)])

    def _combined(
        self,
        segments: list[_Segment],
        keys: DataFrame | None = None,
        mark: int | None = None,
    ) -> DataFrame:
        paths = {
            self._path_of(segment.versions): segment.buckets for segment in segments
        }
        if keys is not None and self.lookup_key in keys.columns:
            paths = get_bucket_paths(paths, keys, self.lookup_key)
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        stored_schema = StructType(
            [
                *self.schema,
                *StructType.fromDDL(f"{VERSION_COL} long, {SNAPSHOT_TIME_COL} long"),
            ]
        )
        rows = self.spark.read.schema(stored_schema).parquet(
            *paths, recursiveFileLookup=True
        )
        if mark is not None:
            rows = rows.filter(
                F.col(SNAPSHOT_TIME_COL).isNull() | (F.col(SNAPSHOT_TIME_COL) <= mark)
            )
        if keys is not None:
            rows = rows.join(keys, keys.columns, "left_semi")
        return (
            self.combine(rows) if len(segments) > 1 or segments[0].marks else rows
        ).select(*self.schema.names)

    def _merge_folders(self, num_versions: int) -> None:
        if (span := self._widths(num_versions)[0]) > 1:
            version_range = range(num_versions - span, num_versions)
            segments = [
                segment
                for segment in self._current_folders()
                if segment.versions.start in version_range
            ]
            self._write(
                self._combined(segments),
                version_range,
                [ts for segment in segments for ts in segment.marks],
            )

    def _write(
        self, rows: DataFrame, versions: range, snapshot_times: Sequence[int] = ()
    ) -> None:
        """Write a segment, overwriting any uncommitted attempt. Creating its ``_SUCCESS`` metadata file commits it."""
        time_cols = [SNAPSHOT_TIME_COL] * (SNAPSHOT_TIME_COL in rows.columns)
        rows = rows.select(
            *self.schema.names,
            F.lit(versions[-1]).cast("long").alias(VERSION_COL),
            *time_cols,
        )
        with scratch_space(self.spark):
            if self.lookup_key or time_cols:
                rows = materialize(rows, "changes")
                row_count, *bounds = rows.agg(
                    F.count("*"), *map(F.min, time_cols), *map(F.max, time_cols)
                ).first()
                snapshot_times = bounds if time_cols and row_count else snapshot_times
            writer, buckets = (
                create_bucket_writer(rows, self.lookup_key, row_count)
                if self.lookup_key
                else (rows.write, 1)
            )
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
            writer.mode("overwrite").parquet(self._path_of(versions))
        metadata = {
            "buckets": buckets,
            "marks": (
                [min(snapshot_times), max(snapshot_times)] if snapshot_times else []
            ),
        }
        files.write_text_atomic(
            self.spark, f"{self._path_of(versions)}/_SUCCESS", json.dumps(metadata)
        )

    def _current_folders(
        self, before: int | None = None, mark: int | None = None
    ) -> list[_Segment]:
        """Return the smallest set of committed segments that covers every version, oldest first.

        Segments are named by version range, so the few candidate paths are probed without a directory listing.
        Compaction drops row-level snapshot times, so a compacted segment spanning ``mark`` is replaced by its inputs.
        """

        def is_usable(segment: _Segment) -> bool:
            spans_snapshot = (
                mark is not None
                and segment.marks
                and segment.marks[0] <= mark < segment.marks[1]
            )
            return len(segment.versions) == 1 or not spans_snapshot

        segments, start = [], 0
        while True:
            candidates = (range(start, start + span) for span in self._widths(start))
            eligible = (
                versions
                for versions in candidates
                if before is None or versions.stop <= before
            )
            if not (
                segment := next(
                    filter(is_usable, filter(None, map(self._finished, eligible))), None
                )
            ):
                return segments
            segments.append(segment)
            start = segment.versions.stop

    def _finished(self, versions: range) -> _Segment | None:
        metadata = files.read_text_file(
            self.spark, f"{self._path_of(versions)}/_SUCCESS"
        )
        return (
            None
            if metadata is None
            else _Segment(versions, **json.loads(metadata or "{}"))
        )

    def _widths(self, boundary: int) -> list[int]:
        """Return the possible version counts of a segment that starts or ends at ``boundary``, largest first."""
        spans = [1]
        while (
            next_span := spans[0] * self.merge_every
        ) < _MAX_VERSIONS and boundary % next_span == 0:
            spans.insert(0, next_span)
        return spans

    def _path_of(self, versions: range) -> str:
        return f"{self.path}/versions-{versions[0]:012d}-{versions[-1]:012d}"
