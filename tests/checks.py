"""Test helpers for comparing results regardless of row and column order."""

import math
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from courtform.plans.catalog import Job, equivalent_sql
from courtform.schemas import INPUT_TABLES
from courtform.sources.input_tables import input_path


def collect_rows(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def bytes_read(spark: SparkSession) -> int:
    """Return the total bytes this JVM has read through Hadoop file systems so far."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


@contextmanager
def jobs_run(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def collect_column(result: DataFrame, column: str, order_by: str) -> list:
    return [
        row[column]
        for row in sorted(collect_rows(result), key=lambda row: row[order_by])
    ]


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(input_path(data_dir, table)).to_pylist()


def run_reference_sql(job: Job, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            connection.read_parquet(input_path(data_dir, table)).create_view(table)
        return connection.sql(equivalent_sql(job)).to_arrow_table()


def _sort_key(row: dict) -> tuple:
    """Build a sort key with non-float values first, so floating-point error does not determine row pairing."""
    values = [
        value.timestamp() if isinstance(value, datetime) else value
        for _, value in sorted(row.items())
    ]
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in values
    ]
    return exact_values, [
        round(value, 6) for value in values if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert row.keys() == expected_row.keys()
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def assert_quantile(
    estimate: float | None, probability: float, values: list[float]
) -> None:
    """Assert that the quantile estimate has a rank error of at most 1%, or is None for empty input."""
    if not values:
        assert estimate is None
        return
    assert sum(value < estimate for value in values) <= (probability + 0.01) * len(
        values
    )
    assert sum(value > estimate for value in values) <= (1.01 - probability) * len(
        values
    )


class BackgroundJobRunner:
    """Run jobs in a thread pool ahead of their tests. Jobs on small tables mostly wait, so they overlap well."""

    def __init__(self):
        self._pool = ThreadPoolExecutor(4)
        self._runs: dict[object, Future] = {}

    def start(self, key, job: Job, *args, **kwargs) -> None:
        self._runs[key] = self._pool.submit(lambda: job(*args, **kwargs).toArrow())

    def __getitem__(self, key) -> pa.Table:
        return self._runs[key].result()

    def __enter__(self):
        return self

    def __exit__(self, *_):
        self._pool.shutdown(cancel_futures=True)
