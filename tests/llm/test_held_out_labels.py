"""Tests that held-out labels do not leak into model training."""

import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slateworks.llm.queries import language_id, toxicity_scores
from slateworks.sources.tables import table_path
from slateworks.workspace import run_concurrently
from tests.comparison import assert_same_rows
from tests.llm.corpus import stored_rows


@pytest.mark.parametrize(
    ("query", "name", "column", "falsify"),
    [
        (language_id, "documents", "lang", str.upper),
        (toxicity_scores, "labels", "toxic", lambda toxic: 1 - toxic),
    ],
)
def test_corrupting_held_out_labels_does_not_change_results(
    spark, sample_dir, tmp_path, query, name, column, falsify
):
    rows = stored_rows(sample_dir, name)
    for row in rows:
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0:
            row[column] = falsify(row[column])
    shutil.copyfile(
        table_path(sample_dir, "documents"), table_path(tmp_path, "documents")
    )
    pq.write_table(pa.Table.from_pylist(rows), table_path(tmp_path, name))
    results = run_concurrently(
        spark, lambda: query(spark, sample_dir), lambda: query(spark, str(tmp_path))
    )
    assert_same_rows(*(result.toArrow() for result in results))
