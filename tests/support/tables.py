"""Helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll import limits
from tillroll.registry import Job
from tillroll.sources.schemas import TABLES
from tillroll.workspace import materialize

SMALL_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    limits.HOT_KEY_ROWS.setting: "20",
    limits.MAX_BASKET_ROWS.setting: "5",
    limits.MAX_SET_ITEMS.setting: "10",
    limits.MAX_SEARCH_VALUES.setting: "64",
    limits.MAX_FACTOR_VALUES.setting: "50",
    limits.MAX_PHOTOS_PER_BATCH.setting: "5",
}
SCENARIOS = {
    "sample": ("sample_dir", {}),
    "awkward without ANSI mode": ("awkward_dir", {"spark.sql.ansi.enabled": "false"}),
    "awkward with small limits": ("awkward_dir", SMALL_LIMITS),
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_selected_jobs(
    request: pytest.FixtureRequest, spark: SparkSession
) -> tuple[str, dict[Job, Future]]:
    """Run the ``job`` of each selected test in the module for one scenario, concurrently since small jobs are mostly idle."""
    fixture_name, settings = SCENARIOS[request.param]
    input_dir = request.getfixturevalue(fixture_name)
    jobs = {
        test.callspec.params["job"]
        for test in request.session.items
        if test.module is request.module
    }

    def run_job(job: Job) -> DataFrame:
        return materialize(job(spark, input_dir))

    with session_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        return input_dir, {job: pool.submit(run_job, job) for job in jobs}


def append_rows(base_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Append rows as a new Parquet file to each named table under ``base_dir``, padding short rows with nulls."""
    for name, rows in tables.items():
        table_path = base_dir / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        records = [dict(zip(TABLES[name].names, row)) for row in rows]
        part_path = table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(TABLES[name])), part_path
        )
    return str(base_dir)


def write_files(base_dir: Path, files: Mapping[str, bytes | str]) -> str:
    """Write each file to its relative path under ``base_dir``."""
    for path, content in files.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(base_dir)


def get_file_mtimes(base_dir: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under ``base_dir``."""
    return {
        path: path.stat().st_mtime_ns for path in base_dir.rglob("*") if path.is_file()
    }


def run_sql(input_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB against the tables in ``input_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        table_path = Path(input_dir, f"{name}.parquet")
        if table_path.exists():
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
    return connection.sql(sql)


def run_sql_to_pandas(input_dir: str, sql: str) -> pd.DataFrame:
    """Return the result of ``run_sql`` as a pandas DataFrame."""
    result = run_sql(input_dir, sql)
    return pd.DataFrame(result.fetchall(), columns=result.columns)


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key that compares non-float values first, since floats may differ by rounding error."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, input_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as the SQL result, which must be non-empty."""
    result = run_sql(input_dir, sql)
    expected = result.fetchall()
    assert df.columns == list(
        result.columns
    ), f"got {df.columns}, expected {result.columns}"
    assert expected, "the tables give this job nothing to do"
    assert_rows(df, expected)
