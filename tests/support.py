"""Helpers for building input tables and comparing results."""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.cross_checks import load_statements, with_input_ctes
from tillbook.sources.schema import TABLES
from tillbook.sources.store import Store

STATEMENTS = load_statements()

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write each input table as a single Parquet file. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        _write(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def append_to_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Append one Parquet part file to the directory of each given table."""
    for name, data in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        _write(
            table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet", name, data
        )
    return str(folder)


def _write(path: Path, name: str, data: Sequence[tuple]) -> None:
    table = TABLES[name]
    records = [dict(zip(table.columns, row, strict=True)) for row in data]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples in row order, optionally selecting only ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def query_duckdb(folder: str, query: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. The query may use the cross-check input CTEs."""
    return connect_duckdb(folder).sql(with_input_ctes(query)).fetchall()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two multisets of rows are equal, allowing for floating-point rounding error."""

    def sort_key(row: tuple) -> list:
        return [(value is not None, value) for value in row]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert all(map(values_match, row, expected_row)) and len(row) == len(
            expected_row
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, plan_name: str, folder: str) -> None:
    """Assert that the schema and rows of ``result`` match the reference SQL for ``plan_name``."""
    connection = connect_duckdb(folder)
    expected = connection.sql(STATEMENTS[plan_name])
    spark_types = (
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    )
    expected_dtypes = list(zip(expected.columns, spark_types))
    assert result.dtypes == expected_dtypes, f"{result.dtypes} is not {expected_dtypes}"
    assert_same_rows(rows(result), expected.fetchall())


def run_concurrently(
    request: pytest.FixtureRequest, func: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``func`` with the ``name`` of each selected test that uses the calling fixture.

    A small query leaves most cores idle, so this is several times faster than running serially.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(func, name) for name in names}
    pool.shutdown(cancel_futures=True)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffles_of(column: str) -> Iterator[list[int]]:
    """Record the row count of each shuffle containing ``column`` in the block's Parquet writes."""
    original_write = DataFrameWriter.parquet
    counts = []

    def visit(node) -> None:
        name = node.nodeName()
        if name == "Exchange" and column in list(node.schema().fieldNames()):
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if name == "AdaptiveSparkPlan":
            visit(node.executedPlan())
        if name.endswith("QueryStage"):
            visit(node.plan())
        for index in range(node.children().size()):
            visit(node.children().apply(index))

    def write_with_metrics(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        visit(execution.executedPlan())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_with_metrics):
        yield counts


@contextmanager
def stopped_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before (or just ``after``) commit ``number``, 1-based."""
    original_commit = Store.commit
    commit_counter = itertools.count(1)

    def commit(store: Store, **kwargs: object) -> None:
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            original_commit(store, **kwargs)
        if should_fail:
            raise RuntimeError("simulated stop")

    with patch.object(Store, "commit", commit), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield
