"""Tests that jobs avoid unnecessary shuffles of wide rows."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from courtform.incremental.matches import (
    merge_updates,
    init_history_table,
    init_matches_table,
)
from courtform.operators import form, match_datasets, ratings
from courtform.operators.tournament_datasets import entrants_with_form
from courtform.plans.datasets import jobs as datasets
from courtform.plans.inputs import load_clean_results, match_layout
from courtform.session import clone_session
from courtform.storage.store import TableStore
from courtform.storage.tables import write_table
from tests import samples
from tests.checks import (
    assert_same_rows,
    collect_column,
    get_executed_plan,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def large_spark(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    return clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", line))
        for line in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


def count_column_shuffles(df, column: str) -> int:
    return sum(column in columns for columns in get_shuffle_columns(df))


def test_pre_match_dataset_does_not_shuffle_opponent_attributes(
    large_spark, awkward_dir
):
    pre_match_df = datasets.pre_match_dataset(large_spark, awkward_dir)
    assert (
        count_column_shuffles(pre_match_df, "player_age"),
        count_column_shuffles(pre_match_df, "opponent_age"),
    ) == (2, 0)


@pytest.fixture
def gathered(monkeypatch):
    """Record, for each table store write, whether the rows were first shuffled by the partition column."""
    shuffle_flags = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        if kwargs.get("partitionBy") == "part":
            shuffle_flags.append(count_column_shuffles(writer._df, "part") > 0)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return shuffle_flags


@pytest.mark.parametrize(("buckets", "again"), [(16, False), (160, True)])
def test_history_is_reshuffled_only_for_high_bucket_counts(
    spark, tmp_path, gathered, buckets, again
):
    store = TableStore(spark, str(tmp_path), buckets)
    init_matches_table(store, samples.make_raw_matches_df(spark, samples.match()))
    init_history_table(store)
    assert gathered == [True, again]


def test_history_from_bucketed_matches_does_not_shuffle_name_columns(
    large_spark, awkward_dir, tmp_path
):
    matches_df = write_table(
        load_clean_results(large_spark, awkward_dir),
        str(tmp_path),
        layout=match_layout(large_spark),
    )
    history_df = form.history(matches_df, in_buckets=True)
    assert (
        count_column_shuffles(history_df, "player_name")
        == count_column_shuffles(history_df, "winner_name")
        == 0
    )
    assert_same_rows(history_df, form.history(matches_df))


def test_merge_write_reuses_join_partitioning(spark, tmp_path, gathered):
    store = TableStore(spark, str(tmp_path), buckets=16)
    init_matches_table(store, samples.make_raw_matches_df(spark, samples.match()))
    merge_updates(
        store,
        samples.make_input_df(
            spark, "match_updates", [samples.match(update_id=1, issued_at=samples.NOON)]
        ),
    )
    assert gathered == [True, False]


def test_matches_are_shuffled_once_when_few_tournaments_have_conflicting_metadata(
    spark, tmp_path
):
    match_rows = [
        samples.match(tourney_id=f"T{i}", tourney_name=f"Open {i}") for i in range(3000)
    ]
    conflicting_row = samples.match(
        tourney_id="T7", tourney_name="Renamed", match_num=2
    )
    data_dir = samples.write_tables(
        tmp_path, tour_matches=samples.with_row_ids([*match_rows, conflicting_row])
    )
    result_df = datasets.match_dataset(
        clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "6k"}), data_dir
    )
    assert count_column_shuffles(result_df, "winner_name") == 1
    columns = ["row_id", "tourney_name", "tourney_name_t", "surface_t"]
    assert_same_rows(
        result_df.select(columns),
        run_reference_sql(datasets.match_dataset, data_dir).select(columns),
    )


def test_bradley_terry_strengths_are_unchanged_by_chunking_opponent_lists(
    spark, tmp_path, monkeypatch
):
    match_rows = [
        samples.match(winner_id=1, loser_id=2 + i % 5, match_num=i) for i in range(7)
    ]
    matches_df = load_clean_results(
        spark,
        samples.write_tables(tmp_path, tour_matches=samples.with_row_ids(match_rows)),
    )
    baseline = ratings.fit_bradley_terry(matches_df).toArrow()
    monkeypatch.setattr(ratings, "_OPPONENTS_PER_LIST", 2)
    assert_same_rows(ratings.fit_bradley_terry(matches_df), baseline)
    assert collect_column(baseline, "match_count", "player_id") == [7, 2, 2, 1, 1, 1]


def test_entrants_with_form_shuffles_snapshots_twice(large_spark, awkward_dir):
    result_df = entrants_with_form(load_clean_results(large_spark, awkward_dir))
    assert count_column_shuffles(result_df, "max_minutes_l5") == 2


def test_elo_ratings_are_not_broadcast_in_any_season(spark, tmp_path, monkeypatch):
    match_rows = [samples.match(tourney_date=day) for day in (19950102, 19960101)]
    plans = []
    original_materialize = ratings.materialize
    monkeypatch.setattr(
        ratings,
        "materialize",
        lambda df, **kwargs: plans.append(get_executed_plan(df))
        or original_materialize(df, **kwargs),
    )
    ratings.compute_elo_ratings(
        load_clean_results(
            spark,
            samples.write_tables(
                tmp_path, tour_matches=samples.with_row_ids(match_rows)
            ),
        )
    )
    assert "SortMergeJoin" in plans[-1] and not any(
        "Broadcast" in plan for plan in plans
    )


def test_with_both_forms_uses_one_window_lookup_per_column_and_one_hash_per_match(
    large_spark, awkward_dir
):
    matches_df = load_clean_results(large_spark, awkward_dir)
    paired_df = match_datasets.with_both_forms(matches_df, form.history(matches_df))
    columns = [
        "row_id",
        "player_1",
        "winner",
        "minutes_sum_last5",
        "minutes_sum_last5_p2",
    ]
    plan = get_executed_plan(paired_df.select(columns))
    assert (plan.count("md5("), plan.count("windowspecdefinition(row_id")) == (1, 1)
    assert count_column_shuffles(paired_df, "player_1") == 0
    assert_same_rows(
        paired_df.select(columns),
        run_reference_sql(datasets.match_dataset, awkward_dir).select(columns),
    )


def test_matches_are_shuffled_once_when_tournament_metadata_cannot_be_broadcast(
    large_spark, awkward_dir
):
    result_df = datasets.match_dataset(large_spark, awkward_dir)
    assert (
        count_column_shuffles(result_df, "winner_name"),
        count_column_shuffles(result_df, "tourney_name_t"),
    ) == (1, 0)
    assert_same_rows(result_df, run_reference_sql(datasets.match_dataset, awkward_dir))


def test_with_elo_adds_ratings_without_broadcast(spark, tmp_path):
    match_rows = [
        samples.match(tourney_date=day, winner_id=1, loser_id=2, surface="Clay")
        for day in (19950102, 19960101)
    ]
    matches_df = load_clean_results(
        spark,
        samples.write_tables(tmp_path, tour_matches=samples.with_row_ids(match_rows)),
    )
    rated_df = ratings.with_elo(matches_df, by=["surface"])
    assert sorted(
        (row.winner_rating, row.loser_rating) for row in rated_df.collect()
    ) == [(1500, 1500), (1516, 1484)]
    assert "Broadcast" not in get_executed_plan(rated_df)
