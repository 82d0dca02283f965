"""Sliced windows match the results of a single window per key and distribute long series across tasks."""

import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id, struct

from courtform.operators.joins import as_of_join
from courtform.operators.rolling import RollingStat, rolling_stats, with_rolling
from courtform.operators.series import (
    MAX_SLICES_SETTING,
    SLICE_ROWS_SETTING,
    CumulativeMeasure,
    OrderedSeries,
    with_series_measures,
    first_rows,
    last_rows,
    position,
    lag_measure,
)
from tests.checks import assert_same_rows, collect_column, collect_rows

SCHEMA = "id int, key string, day int, value double"
# Two players with five and two values.
CAREERS = [(n, "a", n, value) for n, value in enumerate([1.0, None, 4.0, 10.0, 2.0])]
CAREERS += [(5, "b", 0, 7.0), (6, "b", 1, 9.0)]
BY_KEY = {"by": ["key"], "order_by": ["day", "id"]}

entries = st.tuples(
    st.sampled_from(["hot", "hot", "hot", "rare", None]),
    st.none() | st.integers(-2, 2),
    st.none() | st.integers(-9, 9).map(float),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(entries, min_size=15, max_size=70), st.integers(1, 12), st.integers(0, 3)
)
def test_sliced_measures_match_python_reference(
    sliced_spark, generated_entries, window, shift
):
    rows = [(row_id, *entry) for row_id, entry in enumerate(generated_entries)]
    measures = {
        "median": RollingStat("value", "median", window, shift=shift).as_measure(),
        "before": lag_measure("id"),
        "nth": position(),
        "total": CumulativeMeasure(F.sum, col("value"), include_current=False),
        "lowest": CumulativeMeasure(F.min, col("value")),
    }
    result_df = with_series_measures(
        sliced_spark.createDataFrame(rows, SCHEMA), measures=measures, **BY_KEY
    )

    expected = []
    for key in {row[1] for row in rows}:
        series = sorted(
            (row for row in rows if row[1] == key),
            key=lambda row: (row[2] is None, row[2] or 0, row[0]),
        )

        def get_non_null_values(start, stop, series=series):
            return [
                row[3]
                for row in series[max(start, 0) : max(stop, 0)]
                if row[3] is not None
            ]

        for index, row in enumerate(series):
            window_values = get_non_null_values(
                index + 1 - shift - window, index + 1 - shift
            )
            prior_values = get_non_null_values(0, index)
            expected.append(
                {
                    "id": row[0],
                    "median": (
                        statistics.median(window_values)
                        if window_values and index
                        else None
                    ),
                    "before": series[index - 1][0] if index else None,
                    "nth": index + 1,
                    "total": sum(prior_values) if prior_values else None,
                    "lowest": min(get_non_null_values(0, index + 1), default=None),
                }
            )
    assert_same_rows(result_df.select("id", *measures), expected)


def test_reused_slice_boundaries_handle_short_and_empty_slices(sliced_spark):
    full_df = sliced_spark.range(400).selectExpr("id", "'only' AS key")
    series = OrderedSeries(full_df, ["key"], ["id"])
    sparse_df = full_df.filter("id % 37 = 0")
    result_df = series.measure(
        sparse_df, {"sum": RollingStat("id", "sum", 3).as_measure(), "nth": position()}
    )
    ids = list(range(0, 400, 37))
    assert series.is_sliced
    expected_sums = [
        float(sum(ids[max(n - 3, 0) : n])) if n else None for n in range(len(ids))
    ]
    assert_same_rows(
        result_df.drop("key"),
        [
            {"id": ids[n], "sum": expected_sums[n], "nth": n + 1}
            for n in range(len(ids))
        ],
    )


@pytest.mark.parametrize(("slice_rows", "max_slices"), [(500, 1000), (1, 40)])
def test_skewed_key_on_single_day_is_distributed_across_partitions(
    spark, slice_rows, max_slices
):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, slice_rows)
    session.conf.set(MAX_SLICES_SETTING, max_slices)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(40_000).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key", "1 AS day"
    )
    numbered_df = with_series_measures(
        skewed_df, measures={"nth": position()}, **BY_KEY
    )
    partition_stats = collect_rows(
        numbered_df.groupBy(spark_partition_id()).agg(
            count("*").alias("rows"),
            expr("bool_and(nth = IF(key = 0, id / 2 + 1, 1)) AS right"),
        )
    )
    assert all(stats["right"] for stats in partition_stats)
    assert sum(stats["rows"] for stats in partition_stats) == 40_000
    assert max(stats["rows"] for stats in partition_stats) < 10_000


def test_short_series_are_not_sliced(spark):
    assert not OrderedSeries(spark.createDataFrame(CAREERS, SCHEMA), **BY_KEY).is_sliced


def test_rolling_aggregates_over_three_preceding_rows(spark):
    expected = {
        "mean": [None, 1, 1, 2.5, 7, None, 7],
        "sum": [None, 1, 1, 5, 14, None, 7],
        "std": [None, None, None, 4.5**0.5, 18**0.5, None, None],
        "min": [None, 1, 1, 1, 4, None, 7],
        "max": [None, 1, 1, 4, 10, None, 7],
        "median": [None, 1, 1, 2.5, 7, None, 7],
    }
    stats = [RollingStat("value", agg, 3) for agg in expected]
    result_df = with_rolling(spark.createDataFrame(CAREERS, SCHEMA), stats, **BY_KEY)
    rows = collect_rows(result_df.orderBy("id"))
    for agg, values in expected.items():
        assert [row[f"value_{agg}_last3"] for row in rows] == pytest.approx(values)


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"shift": 0}, [None, 1, 2.5, 7, 16 / 3, None, 8]),
        ({"shift": 2}, [None, None, 1, 1, 2.5, None, None]),
        ({"min_periods": 2}, [None, None, None, 2.5, 7, None, None]),
    ],
)
def test_shift_and_min_periods_apply_per_player(spark, options, expected):
    result_df = rolling_stats(
        spark.createDataFrame(CAREERS, SCHEMA), "value", window=3, **options, **BY_KEY
    )
    assert collect_column(result_df, "value_mean_last3", "id") == pytest.approx(
        expected
    )


def test_unknown_column_is_skipped_with_warning(spark):
    df = spark.createDataFrame(CAREERS, SCHEMA)
    with pytest.warns(UserWarning, match="no column 'aces'"):
        result_df = rolling_stats(df, ["aces", "value"], "max", **BY_KEY)
    assert result_df.columns == [*df.columns, "value_max_last5"]


@pytest.mark.parametrize(
    "options", [{"agg": "mode"}, {"shift": -1}, {"window": 0}, {"min_periods": 6}]
)
def test_rolling_stat_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        RollingStat("value", **options)


def test_first_and_last_rows_sort_nulls_last(spark):
    df = spark.createDataFrame(CAREERS, SCHEMA)
    assert collect_column(first_rows(df, ["key"], ["value"], 2), "id", "id") == [
        0,
        4,
        5,
        6,
    ]
    assert collect_column(last_rows(df, ["key"], ["value"]), "id", "id") == [1, 6]


@pytest.mark.parametrize(
    ("strict", "expected"),
    [(False, [None, 4.0, 2.0, None]), (True, [None, None, 2.0, None])],
)
def test_as_of_join_returns_latest_state_even_with_null_value(
    sliced_spark, strict, expected
):
    left_rows = [(0, "a", -1), (1, "a", 2), (2, "a", 99), (3, "c", 5)]
    left_df = sliced_spark.createDataFrame(left_rows, "id int, key string, day int")
    history_df = sliced_spark.createDataFrame(CAREERS, SCHEMA)
    joined_df = as_of_join(
        left_df,
        history_df,
        by=["key"],
        time="day",
        state=struct("day", "value"),
        row_key="id",
        strict=strict,
    )
    assert (
        collect_column(joined_df.select("id", "state.value"), "value", "id") == expected
    )
