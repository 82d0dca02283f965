"""Tests for exact-size train/test splits."""

from hashlib import md5

import pytest

from courtform.functions.hashing import seeded_hash
from courtform.models.features import with_exact_split, with_split
from courtform.operators.selection import lowest_fraction_predicate
from tests.checks import get_executed_plan


def _lowest_hash_keys(size: int, limit: int, seed: int = 42) -> set[int]:
    return set(
        sorted(
            range(size), key=lambda key: md5(f"split:{seed}:{key}".encode()).hexdigest()
        )[:limit]
    )


def _collect_test_ids(split_df) -> set[int]:
    return {row.id for row in split_df.filter("split = 'test'").collect()}


@pytest.mark.parametrize(
    ("size", "share", "wanted"),
    [
        (0, 0.2, 0),
        (1, 0.2, 1),
        (5, 0.2, 1),
        (6, 0.2, 2),
        (100, 0.07, 7),
        (9, 0, 0),
        (9, 1, 9),
        (50_001, 0.2, 10_001),
    ],
)
def test_exact_split_assigns_lowest_hashes_to_test_set(spark, size, share, wanted):
    split_df = with_exact_split(spark.range(size), ["id"], share)
    assert _collect_test_ids(split_df) == _lowest_hash_keys(size, wanted)
    assert "Exchange" not in get_executed_plan(
        split_df
    ) and "Sort" not in get_executed_plan(split_df)


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = spark.range(9000, numPartitions=1)
    assert _collect_test_ids(
        with_exact_split(df.orderBy(df.id.desc()).repartition(23), ["id"])
    ) == _lowest_hash_keys(9000, 1800)
    assert (
        _collect_test_ids(with_exact_split(df, ["id"], seed=7))
        == _lowest_hash_keys(9000, 1800, seed=7)
        != _lowest_hash_keys(9000, 1800)
    )
    approx_test_ids = _collect_test_ids(with_split(df, ["id"]))
    assert approx_test_ids == _lowest_hash_keys(9000, len(approx_test_ids))


def test_hash_threshold_is_found_over_multiple_iterations(spark):
    df = spark.range(5000)
    predicate = lowest_fraction_predicate(
        df, seeded_hash(["id"], "split", 42), 0.37, digits_per_step=1
    )
    assert {row.id for row in df.filter(predicate).collect()} == _lowest_hash_keys(
        5000, 1850
    )


def test_rejects_duplicate_keys_at_threshold_and_invalid_fraction(spark):
    duplicates_df = spark.range(10).selectExpr("7 AS id")
    hash_col = seeded_hash(["id"], "split", 42)
    with pytest.raises(ValueError, match="among 10 rows with one key"):
        lowest_fraction_predicate(duplicates_df, hash_col, 0.2, digits_per_step=16)
    with pytest.raises(ValueError, match="from 0 to 1"):
        lowest_fraction_predicate(duplicates_df, hash_col, 20)
