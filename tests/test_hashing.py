"""Tests for deterministic hash-based sampling."""

from courtform.functions.hashing import random_bit, draw_is_below, uniform_draw
from courtform.models.features import with_split
from tests.checks import get_executed_plan


def test_draw_is_below_matches_numeric_comparison(spark):
    df = spark.range(5000)
    draw = uniform_draw(["id"], "split", 7)
    first_draw = df.select(draw).first()[0]
    thresholds = (
        -0.5,
        0.0,
        0.2,
        0.5,
        1.0,
        1.5,
        first_draw,
        first_draw - 2**-40,
        first_draw + 2**-40,
    )
    comparison_df = df.select(
        [
            draw_is_below(["id"], "split", 7, threshold) == (draw < threshold)
            for threshold in thresholds
        ]
    )
    assert comparison_df.distinct().collect() == [(True,) * len(thresholds)]


def test_side_and_split_assignment_avoid_base_conversion(spark):
    assert "conv(" not in get_executed_plan(
        with_split(spark.range(9), ["id"]).withColumn(
            "side", random_bit(["id"], "sides", 7)
        )
    )
