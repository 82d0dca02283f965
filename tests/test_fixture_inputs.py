"""Tests for pruning player history when computing features for upcoming matches."""

import threading

import pytest

from courtform.models.scoring import forecast_fixtures
from courtform.operators import match_datasets
from courtform.plans.datasets.jobs import upcoming_match_features
from courtform.session import clone_session
from courtform.sources.input_tables import load
from tests import samples
from tests.checks import (
    assert_same_rows,
    collect_column,
    get_executed_plan,
    run_reference_sql,
)


def test_history_is_pruned_to_fixture_lookback_windows(spark, tmp_path, monkeypatch):
    date_keys = [*range(19950101, 19950121), *[19950201] * 7, 19950202]
    matches = [
        samples.match(
            winner_id=1,
            loser_id=2,
            tourney_date=date_key,
            match_num=match_num,
            minutes=float(match_num),
        )
        for match_num, date_key in enumerate(date_keys)
    ]
    pairing = {"tourney_id": "T", "match_num": 1, "player_1": 1, "player_2": 3}
    fixtures = [
        {"fixture_id": date_key, "tourney_date": date_key, **pairing}
        for date_key in (19950119, 19950201, 19950202, 19960101)
    ]
    data_dir = samples.write_tables(
        tmp_path, tour_matches=samples.with_row_ids(matches), upcoming_matches=fixtures
    )
    captured_dfs = []
    materialize = match_datasets.materialize
    monkeypatch.setattr(
        match_datasets,
        "materialize",
        lambda df: captured_dfs.append(materialize(df)) or captured_dfs[-1],
    )
    features = upcoming_match_features(spark, data_dir).toArrow()
    assert collect_column(captured_dfs[0], "match_num", "match_num") == [
        *range(13, 20),
        *range(22, 28),
    ]
    assert collect_column(features, "minutes_sum_last5", "fixture_id") == [
        75,
        85,
        120,
        125,
    ]
    assert_same_rows(features, run_reference_sql(upcoming_match_features, data_dir))


def test_history_is_pruned_before_shuffle_with_auto_broadcast_disabled(
    spark, awkward_dir, monkeypatch
):
    plans = []
    materialize = match_datasets.materialize
    monkeypatch.setattr(
        match_datasets,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    features_df = upcoming_match_features(
        clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        awkward_dir,
    )
    plan_before_pruning = plans[0][
        plans[0].index(", Partial") : plans[0].index("FileScan")
    ]
    assert (
        "Generate explode" in plan_before_pruning
        and "Exchange" not in plan_before_pruning
    )
    assert_same_rows(
        features_df, run_reference_sql(upcoming_match_features, awkward_dir)
    )


@pytest.mark.parametrize("groups", [1, 3])
def test_form_is_computed_per_player_within_shared_groups(
    spark, awkward_dir, monkeypatch, groups
):
    monkeypatch.setattr(match_datasets, "_PLAYER_GROUPS", groups)
    assert_same_rows(
        upcoming_match_features(spark, awkward_dir),
        run_reference_sql(upcoming_match_features, awkward_dir),
    )
