"""Tests for the training and scoring jobs, evaluated on held-out rows against a baseline that picks the better rank."""

import json
import math
import shutil
from collections import defaultdict
from dataclasses import asdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from courtform.models import boosting, features, forecasting, tuning
from courtform.models.registry import ModelRegistry
from courtform.plans.calls import jobs as call_jobs
from courtform.plans.datasets import jobs as datasets
from courtform.plans.inputs import StagedDataDir
from courtform.plans.streams.jobs import stream_score_requests
from courtform.plans.training import jobs
from courtform.plans.updates.jobs import merge_match_updates
from courtform.schemas import MODEL_INPUTS
from courtform.storage.scratch import materialize
from courtform.storage.tables import read_table
from tests import by_hand, samples
from tests.checks import (
    BackgroundJobRunner,
    assert_same_rows,
    read_input_rows,
    collect_rows,
    run_reference_sql,
)

GRID = tuning.ParamGrid(depths=(2, 3), learning_rates=(0.1, 0.3), max_trees=6)


@pytest.fixture(scope="module")
def published(tmp_path_factory):
    return tmp_path_factory.mktemp("published")


@pytest.fixture(scope="module")
def training(spark, data_dir, published):
    return jobs.train_match_model(
        spark, data_dir, str(published), boosting.COMPACT_PARAMS
    ).toArrow()


@pytest.fixture(scope="module")
def saved(tmp_path_factory):
    return tmp_path_factory.mktemp("saved")


@pytest.fixture(scope="module")
def runs(spark, data_dir, published, saved, training):
    staged_dir = StagedDataDir(data_dir, match_dataset=str(published / "match_dataset"))
    with BackgroundJobRunner() as runner:
        for job in (
            jobs.retrain_and_promote,
            jobs.evaluate_match_model,
            jobs.train_pre_match_model,
        ):
            runner.start(job, job, spark, data_dir, str(saved))
        runner.start(
            jobs.early_stopping_curve,
            jobs.early_stopping_curve,
            spark,
            staged_dir,
            str(saved),
        )
        runner.start(
            jobs.tune_match_model, jobs.tune_match_model, spark, staged_dir, GRID
        )
        for job in (
            jobs.score_with_saved_model,
            jobs.walk_forward_backtest,
            jobs.tournament_favourites,
        ):
            runner.start(job, job, spark, staged_dir)
        for job in (
            *(
                stream_score_requests,
                jobs.predict_upcoming_matches,
                jobs.model_input_importance,
            ),
            *(
                call_jobs.score_record_requests,
                call_jobs.score_split_requests,
                call_jobs.enforce_model_signature,
            ),
        ):
            runner.start(job, job, spark, staged_dir, str(published))
        yield runner


def _rank_baseline_score(row: dict) -> float:
    """Return the rank baseline's score (1 if correct, 0.5 if tied, else 0), assuming the row's player won."""
    player_rank, opponent_rank = (
        math.inf if row[name] is None else row[name]
        for name in ("player_rank", "opponent_rank")
    )
    return 0.5 if player_rank == opponent_rank else float(player_rank < opponent_rank)


@pytest.fixture(scope="module")
def labelled(data_dir):
    splits = {
        row["row_id"]: row["split"]
        for row in collect_rows(run_reference_sql(datasets.holdout_split, data_dir))
    }
    return {
        row["row_id"]: row
        | {
            "split": splits[row["row_id"]],
            "credit": abs(row["winner"] - _rank_baseline_score(row)),
        }
        for row in collect_rows(
            run_reference_sql(datasets.model_feature_table, data_dir)
        )
    }


@pytest.fixture(scope="module")
def winners_by_season(data_dir):
    seasons = defaultdict(dict)
    for row in collect_rows(run_reference_sql(datasets.pre_match_dataset, data_dir)):
        if row["results"] == 1:
            seasons[row["tourney_date"].year][row["row_id"]] = _rank_baseline_score(row)
    return dict(sorted(seasons.items()))


def _assert_meets_rank_baseline(scored_rows: list[dict], labelled: dict) -> float:
    accuracy = fmean(
        row["prediction"] == labelled[row["row_id"]]["winner"] for row in scored_rows
    )
    assert (
        accuracy
        >= fmean(labelled[row["row_id"]]["credit"] for row in scored_rows) - 0.03
    )
    return accuracy


@pytest.mark.parametrize(
    "job",
    [
        *(call_jobs.score_record_requests, stream_score_requests),
        *(jobs.predict_upcoming_matches, jobs.model_input_importance),
    ],
)
def test_missing_champion_model_raises_without_training(spark, data_dir, tmp_path, job):
    with pytest.raises(LookupError, match="No model has been promoted"):
        job(spark, data_dir, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_evaluation_reports_metrics_per_split(runs, labelled, saved):
    report = collect_rows(runs[jobs.evaluate_match_model])
    assert_same_rows(
        pq.read_table(saved / "evaluation_metrics"),
        [row | asdict(boosting.COMPACT_PARAMS) for row in report],
    )
    assert sorted(row["split"] for row in report) == ["test", "train"]
    for row in report:
        split_rows = [
            match for match in labelled.values() if match["split"] == row["split"]
        ]
        assert row["row_count"] == len(split_rows)
        assert row["label_1_pct"] == pytest.approx(
            100 * fmean(match["winner"] for match in split_rows)
        )
        assert row["label_0_pct"] + row["label_1_pct"] == pytest.approx(100)
        assert row["baseline_accuracy"] == pytest.approx(
            fmean(match["credit"] for match in split_rows)
        )
        assert (
            row["correct"] / len(split_rows)
            == row["accuracy"]
            >= row["baseline_accuracy"] - 0.03
        )


def test_reloaded_model_gives_same_predictions(runs, labelled):
    scored_rows = collect_rows(runs[jobs.score_with_saved_model])
    assert sorted(row["row_id"] for row in scored_rows) == sorted(labelled)
    assert all(row["prediction"] == row["reloaded_prediction"] for row in scored_rows)
    _assert_meets_rank_baseline(scored_rows, labelled)


def test_tuning_evaluates_only_best_candidate_on_test_set(runs):
    best, *others = sorted(
        collect_rows(runs[jobs.tune_match_model]),
        key=lambda row: row["validation_log_loss"],
    )
    assert best["chosen"] and best["validation_log_loss"] < math.log(2)
    assert best["test_accuracy"] >= best["test_baseline_accuracy"] - 0.03
    assert [(row["chosen"], row["test_accuracy"]) for row in others] == [
        (False, None)
    ] * 3
    assert ("trees" in best["at_grid_edge"]) == (best["trees"] == GRID.max_trees)


def test_loss_curve_ends_at_saved_early_stopped_model(spark, runs, data_dir, saved):
    curve = sorted(
        collect_rows(runs[jobs.early_stopping_curve]), key=lambda row: row["trees"]
    )
    model = ModelRegistry(spark, str(saved / "early_stopped_model")).load(1)
    assert [row["trees"] for row in curve] == list(range(1, model.params.trees + 1))
    assert model.params.trees < 200 and model.trees.numFeatures == 2 * 39
    validation_losses = [row["validation_log_loss"] for row in curve]
    assert validation_losses == sorted(validation_losses, reverse=True)

    test_df = features.with_split(datasets.model_feature_table(spark, data_dir)).filter(
        "split = 'test'"
    )
    true_label_probs = [
        abs(1 - row["winner"] - row["probability"])
        for row in collect_rows(model.predict(test_df))
    ]
    assert (
        math.log(2)
        > curve[-1]["test_log_loss"]
        == pytest.approx(-fmean(map(math.log, true_label_probs)))
    )


def test_importance_covers_all_inputs_and_flags_leakage(runs):
    report = sorted(
        collect_rows(runs[jobs.model_input_importance]), key=lambda row: row["place"]
    )
    assert sorted(row["input_name"] for row in report) == sorted(MODEL_INPUTS)
    assert "rank" in report[0]["input_name"]
    assert {row["input_name"] for row in report if not row["known_before_play"]} == {
        "minutes",
        "minutes_p2",
    }
    assert {row["input_name"] for row in report if row["is_identifier"]} == {
        "player_1",
        "player_2",
    }


def test_pre_match_model_forecasts_latest_two_seasons(
    spark, runs, winners_by_season, saved
):
    baseline_scores = {
        row_id: score
        for season in list(winners_by_season.values())[-2:]
        for row_id, score in season.items()
    }
    winner_probs = {
        row["row_id"]: row["winner_chance"]
        for row in collect_rows(runs[jobs.train_pre_match_model])
    }
    assert winner_probs.keys() == baseline_scores.keys()
    assert all(0 < prob < 1 for prob in winner_probs.values())
    assert fmean(-math.log(prob) for prob in winner_probs.values()) < 0.69
    assert (
        fmean(prob > 0.5 for prob in winner_probs.values())
        >= fmean(baseline_scores.values()) - 0.03
    )
    assert (
        ModelRegistry(spark, str(saved / "pre_match_model")).load(1).params
        == forecasting.PRE_MATCH_PARAMS
    )


def test_walk_forward_backtest(runs, winners_by_season):
    report = sorted(
        collect_rows(runs[jobs.walk_forward_backtest]), key=lambda row: row["test_year"]
    )
    assert [row["test_year"] for row in report] == list(winners_by_season)[-3:]
    for row in report:
        season = winners_by_season[row["test_year"]]
        train_count = sum(
            len(matches)
            for year, matches in winners_by_season.items()
            if year < row["test_year"]
        )
        assert (row["train_matches"], row["test_matches"]) == (train_count, len(season))
        assert row["baseline_accuracy"] == pytest.approx(fmean(season.values()))
        assert (
            row["log_loss"] < 0.69
            and row["accuracy"] >= row["baseline_accuracy"] - 0.05
        )


def test_time_split_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="nothing to learn from"):
        forecasting.split_by_time(spark.sql("SELECT date'1995-01-02' AS tourney_date"))


def test_tournament_winners_rank_among_favourites(runs):
    tournaments = defaultdict(list)
    ranked_rows = collect_rows(runs[jobs.tournament_favourites])
    for row in sorted(
        ranked_rows, key=lambda row: (-row["title_chance"], row["player_id"])
    ):
        tournaments[row["tourney_id"]].append(row)
    winner_percent_ranks = []
    for entrants in tournaments.values():
        assert sum(row["title_chance"] for row in entrants) == pytest.approx(1)
        assert [row["favourite_place"] for row in entrants] == list(
            range(1, len(entrants) + 1)
        )
        opponent_count = max(len(entrants) - 1, 1)
        winner_percent_ranks += [
            (row["favourite_place"] - 1) / opponent_count
            for row in entrants
            if row["is_winner"]
        ]
    assert fmean(winner_percent_ranks) <= 0.35


def test_holdout_labels_do_not_leak_into_title_probabilities(spark, data_dir):
    train_df, test_df = forecasting.split_by_time(
        materialize(datasets.entrant_dataset(spark, data_dir))
    )
    flipped_df = test_df.withColumn("is_winner", 1 - test_df.is_winner)
    assert_same_rows(
        *(
            forecasting.predict_title_probabilities(train_df, df).drop("is_winner")
            for df in (test_df, flipped_df)
        )
    )


def test_every_upcoming_match_is_scored_or_undecided(runs, data_dir):
    forecasts = {
        row["fixture_id"]: row
        for row in collect_rows(runs[jobs.predict_upcoming_matches])
    }
    assert sorted(forecasts) == sorted(
        row["fixture_id"] for row in read_input_rows(data_dir, "upcoming_matches")
    )
    for row in forecasts.values():
        player_ids = (row["player_1"], row["player_2"])
        if None in player_ids:
            assert (row["status"], row["probability"], row["predicted_winner"]) == (
                "undecided",
                None,
                None,
            )
        else:
            assert (row["status"], row["predicted_winner"]) == (
                "scored",
                player_ids[row["probability"] > 0.5],
            )

    follows_ranking = [
        forecasts[row["fixture_id"]]["prediction"] == (opp_rank < rank)
        for row in collect_rows(
            run_reference_sql(datasets.upcoming_match_features, data_dir)
        )
        if (rank := row["player_rank"])
        and (opp_rank := row["opponent_rank"])
        and max(rank, opp_rank) >= 4 * min(rank, opp_rank)
    ]
    assert fmean(follows_ranking) >= 0.8


def _direct_predictions(spark, model, requests: list[dict]) -> list[dict]:
    """Return the model's predictions for records parsed by the Python reference decoder."""
    records = [
        (request["request_id"], pos, *by_hand.extract_model_inputs(record).values())
        for request in requests
        for pos, record in enumerate(request["records"] or [])
    ]
    input_schema = ", ".join(f"{name} double" for name in MODEL_INPUTS)
    records_df = spark.createDataFrame(
        records, f"request_id long, pos int, {input_schema}"
    )
    scored_df = model.predict(records_df, lenient=True)
    return collect_rows(
        scored_df.select("request_id", "pos", "prediction").orderBy("request_id", "pos")
    )


def test_empty_request_stream_returns_no_rows(spark, published, training, tmp_path):
    shutil.copytree(published / "match_model", tmp_path / "output" / "match_model")
    assert stream_score_requests(
        spark, samples.write_tables(tmp_path), str(tmp_path / "output")
    ).isEmpty()
