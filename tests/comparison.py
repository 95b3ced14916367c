"""Helpers to run reference SQL in DuckDB, compare results ignoring row order, and inspect query plans."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from slateworks.plans.sql import load_query_sql
from slateworks.schemas import TABLE_SCHEMAS
from slateworks.sources.tables import table_path


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        conn.read_parquet(table_path(data_dir, name)).create_view(name)
    return conn


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named query's reference SQL against the tables in ``data_dir``."""
    return open_duckdb(data_dir).sql(load_query_sql(name)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, within floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name].cast(
            field.type
        )
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls of {field.name} differ"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            assert (
                actual.slice(index, 1).to_pylist()
                == expected.slice(index, 1).to_pylist()
            ), f"{field.name} differs"


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: (
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
        )
        for field in table.schema
    }


def submit_for_selected_tests(
    func: Callable[[str], object], request: pytest.FixtureRequest
) -> Iterator[dict[str, Future]]:
    """Submit ``func`` for the ``name`` parameter of each selected test that uses the calling fixture.

    On small tables Spark mostly plans and waits, so running a few queries concurrently saves minutes.
    """
    dependent_tests = [
        test
        for test in request.session.items
        if request.fixturename in getattr(test, "fixturenames", ())
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in dependent_tests)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(func, name) for name in names}
    pool.shutdown(cancel_futures=True)


@contextmanager
def recorded_frames() -> Iterator[list[DataFrame]]:
    """Record every DataFrame that any thread writes, checkpoints or collects within the block.

    A job's result is often just a scan of materialized output, so its plan does not show the upstream work.
    """
    frames = []

    def spy_on(action: Callable) -> Callable:
        def wrapper(frame: DataFrame, *args, **kwargs) -> object:
            frames.append(frame)
            return action(frame, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(spy_on(DataFrame.write.fget)))
        for name in ("checkpoint", "collect", "count", "isEmpty", "toArrow"):
            patch.setattr(DataFrame, name, spy_on(getattr(DataFrame, name)))
        yield frames


def plan_of(frame: DataFrame) -> str:
    """Return the physical plan that ``explain`` would print."""
    return frame._jdf.queryExecution().simpleString()
