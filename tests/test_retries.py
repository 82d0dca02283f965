"""Jobs produce the same results when tasks fail late and are retried. The task failures are injected."""

import uuid
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from courtform.functions.hashing import seeded_hash
from courtform.operators import quantiles
from courtform.operators.observed import write_and_count
from courtform.operators.selection import lowest_fraction_predicate
from courtform.session import create_session
from courtform.storage.buckets import BucketLayout
from courtform.storage.tables import write_table

ROWS = 60_001


def _fail_first_attempt(df: DataFrame, folder: Path) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted all of its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (folder / f"failure-{uuid.uuid4().hex}").touch()
            raise ConnectionError("A made-up failure")

    return df.mapInArrow(yield_then_fail, df.schema)


def _run_with_task_failures(folder: Path) -> dict:
    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
    }
    with create_session("local[2,2]", spark_conf) as spark:
        spark.sparkContext.setLogLevel("OFF")
        df = spark.range(ROWS, numPartitions=2).selectExpr(
            "id", "IF(id % 3 = 0, NULL, id) AS sparse"
        )
        df = _fail_first_attempt(df, folder)
        saved_df, counts = write_and_count(df, f"{folder}/counted")
        bucketed_df = write_table(
            df, f"{folder}/buckets", layout=BucketLayout(("id",), 4)
        )
        numeric_df = df.selectExpr("double(id) AS id")
        summary = quantiles.summarise(
            numeric_df, [0.25], quantiles.sketch_brackets(numeric_df, ["id"], [0.25])
        )["id"]
        return {
            "saved": saved_df.count(),
            "counted": {
                row.column_name: (row.row_count, row.null_count)
                for row in counts.null_profile().collect()
            },
            "in_buckets": tuple(
                bucketed_df.selectExpr("count(*)", "count(DISTINCT id)").first()
            ),
            "held_out": df.filter(
                lowest_fraction_predicate(df, seeded_hash(["id"], "split", 1), 0.2)
            ).count(),
            "described": (summary.count, summary.quantiles),
        }


@pytest.fixture(scope="module")
def results(tmp_path_factory):
    """Run the jobs in a separate process, because the shared Spark session does not retry tasks."""
    folder = tmp_path_factory.mktemp("retries")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        job_results = pool.submit(_run_with_task_failures, folder).result()
    assert any(folder.glob("failure-*"))
    return job_results


def test_write_metrics_exclude_failed_attempts(results):
    assert results["saved"] == ROWS
    assert results["counted"] == {"id": (ROWS, 0), "sparse": (ROWS, 20_001)}


def test_bucketed_table_contains_each_row_exactly_once(results):
    assert results["in_buckets"] == (ROWS, ROWS)


def test_split_size_is_exact_after_retries(results):
    assert results["held_out"] == 12_001


def test_quantiles_are_exact_after_retries(results):
    assert results["described"] == (ROWS, [15_000])
