"""Unit tests for the cleaning, profiling, ranking and training dataset operators."""

from datetime import date

import pytest

from courtform.models import features
from courtform.operators import (
    cleaning,
    form,
    match_datasets,
    players,
    profiling,
    rankings,
    snapshots,
)
from courtform.operators.tournament_datasets import MEASURES, entrants_with_form
from courtform.schemas import MODEL_INPUTS
from tests import samples
from tests.checks import assert_same_rows, collect_column, collect_rows
from tests.samples import match, make_raw_matches_df


def clean_matches(spark, *matches):
    return cleaning.clean(make_raw_matches_df(spark, *matches))


def test_cleaning_rules_handle_edge_cases(spark):
    valid_rows = [
        match(tourney_date=19910101),
        match(tourney_name="laver cup"),
        match(tourney_name=None),
    ]
    excluded_rows = [match(tourney_date=19901231), match(tourney_name="Laver Cup 2019")]
    excluded_rows += [match(tourney_level=level) for level in ("a", "A ", "D", None)]
    assert collect_column(
        clean_matches(spark, *valid_rows, *excluded_rows), "row_id", "row_id"
    ) == [1, 2, 3]


def test_cleaning_rules_are_configurable(spark):
    early_match = match(tourney_level="D", tourney_date=19890102)
    excluded_match = match(tourney_level="D", tourney_name="Cup 7")
    raw_df = make_raw_matches_df(spark, early_match, excluded_match)
    assert collect_column(
        cleaning.clean(raw_df, 1989, ["D"], r"Cup \d"), "row_id", "row_id"
    ) == [1]


def test_coerce_numeric_casts_only_string_columns(spark):
    df = spark.createDataFrame([(1, "1e3"), (2, "1d")], "id int, value string")
    assert_same_rows(
        cleaning.coerce_numeric(df),
        [{"id": 1, "value": 1000.0}, {"id": 2, "value": None}],
    )


def test_backfills_heights_from_winner_or_loser_without_adding_rows(spark):
    matches_df = clean_matches(
        spark,
        match(winner_name="Ana", winner_ht=185.0, loser_name="Bo", loser_ht=190.0),
        match(winner_name="Bo", loser_name="Ana"),
        match(winner_name="Cy", winner_ht=180.0, loser_name="Di"),
        match(winner_name="Cy", winner_ht=183.0, loser_name=None, loser_ht=170.0),
        match(winner_name=None, loser_name="Cy"),
    )
    backfilled_rows = collect_rows(players.backfill(matches_df).orderBy("row_id"))
    assert [
        (row["winner_ht"], row["loser_ht"], row["filled"]) for row in backfilled_rows
    ] == [
        (185, 190, 0),
        (190, 185, 2),
        (180, None, 0),
        (183, 170, 0),
        (None, 183, 1),
    ]


def test_backfill_supports_other_attributes(spark):
    matches_df = clean_matches(
        spark, match(winner_name="Ana", winner_hand="L"), match(loser_name="Ana")
    )
    assert collect_column(
        players.backfill(matches_df, "hand"), "loser_hand", "row_id"
    ) == [None, "L"]


def test_exactly_half_null_column_is_not_dropped(spark):
    df = spark.createDataFrame(
        [(1, 1), (1, None), (None, None), (None, None)], "half int, most int"
    )
    assert profiling.without_sparse_columns(df).columns == ["half"]
    assert profiling.without_sparse_columns(df.limit(0)).columns == ["half", "most"]


def test_describe_interpolates_quartiles_and_reports_all_null_columns(spark):
    df = spark.createDataFrame(
        [(value, None, "x") for value in (1, 2, 3, 4)],
        "some int, none double, text string",
    )
    all_null_stats, non_null_stats = collect_rows(
        profiling.describe(df).orderBy("column_name")
    )
    assert list(non_null_stats.values())[1:] == pytest.approx(
        [4, 2.5, (5 / 3) ** 0.5, 1, 1.75, 2.5, 3.25, 4]
    )
    assert list(all_null_stats.values()) == ["none", 0, *[None] * 7]


def test_missing_week_is_not_counted_and_does_not_end_streak(spark):
    top_player_by_date = {
        20240101: 1,
        20240108: 1,
        20240122: 1,
        20240129: 2,
        20240205: 1,
    }
    rows = [
        {"circuit_id": 1, "ranking_date": day, "rank": 1, "player": player}
        for day, player in top_player_by_date.items()
    ]
    rankings_df = cleaning.with_date(
        samples.make_input_df(spark, "tour_rankings", rows), "ranking_date"
    )
    names_df = spark.createDataFrame(
        [(1, "Ana"), (2, "Bo")], "player_id long, player_name string"
    )
    assert collect_column(
        rankings.weeks_at_top(rankings_df, names_df), "weeks", "place"
    ) == [4, 1]
    assert collect_column(
        rankings.longest_streaks(rankings_df, names_df), "longest_streak", "place"
    ) == [3, 1]
    assert collect_column(
        rankings.missing_weeks(rankings_df), "missing_date", "missing_date"
    ) == [date(2024, 1, 15)]


@pytest.fixture(scope="module")
def one_career(spark):
    def make_player_match(tourney_date, match_num, won, minutes, rank):
        side = "winner" if won else "loser"
        overrides = {
            f"{side}_name": "Ana",
            f"{side}_id": 7,
            f"{side}_rank": rank,
            "minutes": minutes,
        }
        return match(
            tourney_id=str(tourney_date),
            tourney_name="Open",
            tourney_date=tourney_date,
            match_num=match_num,
            **overrides,
        )

    return clean_matches(
        spark,
        make_player_match(19910107, 1, True, 60.0, 10.0),
        make_player_match(19910107, 2, True, 80.0, 10.0),
        make_player_match(19910107, 3, False, 130.0, 10.0),
        make_player_match(19910304, 1, False, 90.0, 8.0),
        make_player_match(19910401, 1, True, 100.0, None),
    )


def test_snapshots_weight_wins_and_losses_equally_and_forward_fill_counters_and_ranks(
    one_career,
):
    columns = [
        *snapshots.COUNTERS,
        "mean_minutes",
        "mean_mean_minutes_l5",
        "tourney_date_next",
        "rank_next",
    ]
    assert [
        tuple(row)
        for row in snapshots.build_snapshots(one_career)
        .orderBy("tourney_date")
        .select(*columns)
        .collect()
    ] == [
        (2, 1, 100, 100, date(1991, 3, 4), 8),
        (2, 2, 90, 95, date(1991, 4, 1), 8),
        (3, 2, 100, 290 / 3, date(1991, 4, 8), 8),
    ]


def test_entrants_use_stats_as_of_previous_tournament(one_career):
    entrants_df = cleaning.conform_types(
        entrants_with_form(one_career), rounded=MEASURES
    )
    assert (len(entrants_df.columns), len(MEASURES)) == (44, 26)
    player_df = (
        entrants_df.filter("player_name = 'Ana'")
        .orderBy("tourney_date")
        .select("win_percentage", "rank", "is_winner")
    )
    assert [tuple(row) for row in player_df.collect()] == [(0.67, 8, 0), (0.5, 8, 0)]


def test_entrants_by_id_do_not_fan_out_on_shared_names_formats_or_duplicate_finals(
    spark,
):
    shared_fields = {
        "tourney_name": "Open",
        "winner_name": "Ana",
        "loser_name": "Ana",
        "round": "F",
    }
    matches_df = clean_matches(
        spark,
        match(best_of=3, **shared_fields),
        match(best_of=5, match_num=2, winner_id=2, loser_id=1, **shared_fields),
    )
    assert entrants_with_form(matches_df).count() == 2 * 2 * 2
    by_id_df = entrants_with_form(matches_df, player_key="player_id", unique=True)
    assert collect_column(by_id_df, "is_winner", "player_id") == [0, 1]


def test_form_features_do_not_leak_current_or_future_matches(sliced_spark):
    def compute_form(aces: float) -> list[dict]:
        season = [
            match(match_num=i, w_ace=aces if i == 12 else float(i)) for i in range(20)
        ]
        history_df = form.history(clean_matches(sliced_spark, *season))
        return collect_rows(
            history_df.orderBy("match_num", "results").select(*form.FORM_COLUMNS)
        )

    baseline = compute_form(1.0)
    perturbed = compute_form(99.0)
    assert {i // 2 for i in range(40) if baseline[i] != perturbed[i]} == set(
        range(13, 18)
    )


def test_input_policies(spark):
    df = match_datasets.labelled_matches(clean_matches(spark, match()))
    assert len(df.columns) == 1 + 152
    assert features.select_inputs(df) == list(MODEL_INPUTS)
    assert features.columns_by_kind(df)["date"] == ["tourney_date", "tourney_date_t"]

    pre_match_inputs = set(features.select_inputs(df, "pre_match"))
    assert pre_match_inputs >= {
        *form.FORM_COLUMNS,
        "results_sum_last5_p2",
        "player_rank",
    }
    assert not pre_match_inputs & {
        "minutes",
        "minutes_p2",
        "results",
        "results_p2",
        "p_ace",
        "player_1",
        "row_id",
        "winner",
    }
    with pytest.raises(ValueError, match="Unknown input policy"):
        features.select_inputs(df, "all")
