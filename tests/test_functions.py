"""Tests for column expressions."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import array, col, lit

from courtform.functions import csv_text, dates, hashing, numbers, scores
from tests.checks import collect_column


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type: str, values) -> list:
        df = spark.createDataFrame(list(enumerate(values)), f"id int, x {data_type}")
        return collect_column(df.withColumn("y", expression), "y", "id")

    return evaluate_expression


def test_parse_double_accepts_only_finite_decimals(evaluate):
    expected = {"1.5": 1.5, "1e3": 1000.0, " +7 ": 7.0}
    expected |= dict.fromkeys(["abc", "", "NaN", "1d", "0x1F", "1e999", "1\n"])
    assert evaluate(numbers.parse_double(col("x")), "string", expected) == list(
        expected.values()
    )


def test_round_half_even_rounds_the_scaled_double(evaluate):
    assert evaluate(
        numbers.round_half_even(col("x")), "double", [0.125, 2.675, 1.015, 0.545]
    ) == [0.12, 2.68, 1.01, 0.55]


def test_ratios_are_null_for_zero_denominator(evaluate):
    ratios = array(
        numbers.percent(lit(1), col("x")), numbers.win_ratio(col("x"), col("x") * 3)
    )
    assert evaluate(ratios, "int", [0, 4]) == [[None, None], [25.0, 0.25]]


def test_rank_baseline_treats_null_rank_as_worst(evaluate):
    baseline_score = numbers.rank_baseline_score(col("x")[0], col("x")[1])
    ranks = [
        [1.0, 2.0],
        [2.0, 1.0],
        [900.0, None],
        [None, 900.0],
        [None, None],
        [3.0, 3.0],
    ]
    assert evaluate(baseline_score, "array<double>", ranks) == [1, 0, 1, 0, 0.5, 0.5]


def test_mondays_between_handles_ranges_with_and_without_mondays(evaluate):
    mondays = dates.mondays_between(lit(date(2024, 1, 2)), col("x"))
    end_dates = [date(2024, 1, 3), date(2024, 1, 15)]
    assert evaluate(mondays, "date", end_dates) == [
        [],
        [date(2024, 1, 8), date(2024, 1, 15)],
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_date_raises_regardless_of_ansi_mode(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert session.sql("SELECT 19920229 AS day").select(
        dates.parse_date_key("day")
    ).first()[0] == date(1992, 2, 29)
    with pytest.raises(Exception, match="Invalid date|Not a real day"):
        session.sql("SELECT 19930229 AS day").select(
            dates.parse_date_key("day")
        ).first()


def test_truncate_to_utc_hour_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    hours_df = session.sql("SELECT timestamp'2005-03-01 12:45:00Z' AS sent").select(
        dates.truncate_to_utc_hour("sent").alias("hour")
    )
    assert collect_column(hours_df, "hour", "hour") == [
        datetime(2005, 3, 1, 12, tzinfo=timezone.utc)
    ]


def test_random_bits_are_uniform_and_independent_across_salts(spark):
    counts_df = (
        spark.range(40_000)
        .groupBy(
            hashing.random_bit(["id"], "sides", 42),
            hashing.random_bit(["id"], "split", 42),
        )
        .count()
    )
    assert [row["count"] for row in counts_df.collect()] == pytest.approx(
        [10_000] * 4, abs=350
    )


def test_fingerprint_distinguishes_null_positions(spark):
    df = spark.createDataFrame([(None, 1), (1, None), (1, None)], "a int, b int")
    assert df.select(hashing.fingerprint(["a", "b"])).distinct().count() == 2


def test_parse_csv_fields_handles_quotes_and_empty_fields(evaluate):
    expected = {
        "a,, b,": ["a", "", " b", ""],
        '"a,""b""",""': ['a,"b"', ""],
        '5" tall,x': ['5" tall', "x"],
        'a,"open': None,
        'a,"open""': None,
    }
    assert evaluate(csv_text.parse_csv_fields(col("x")), "string", expected) == list(
        expected.values()
    )


def test_parses_score_totals_and_completion_status(evaluate):
    expected = {
        "6-4 6-7(5) [10-8]": [2, 1, 12, 11],
        "6-2 3-1 RET": [1, 0, 9, 3],
        "6-5": [0, 0, 6, 5],
        None: [0, 0, 0, 0],
    }
    totals = scores.parse_score_totals(col("x"))
    assert evaluate(totals, "string", expected) == list(expected.values())
    status = scores.completion_status(col("x"), totals[0] + totals[1])
    assert evaluate(status, "string", expected) == [
        "played",
        "retired",
        "unknown",
        "unknown",
    ]
