"""Model training, evaluation and prediction jobs.

Jobs that use the champion model load it from ``output_dir`` and fail if none exists there. When
``output_dir`` is omitted, they first publish a trial model to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courtform.models import (
    boosting,
    evaluation,
    features,
    forecasting,
    scoring,
    tuning,
)
from courtform.models.boosting import COMPACT_PARAMS, FULL_PARAMS, BoostingParams
from courtform.models.features import LABEL, TEST, TRAIN, VALIDATION
from courtform.models.registry import ModelRegistry
from courtform.plans.datasets import jobs as datasets
from courtform.plans.inputs import load_clean_results
from courtform.plans.training import retraining
from courtform.plans.training.champion import (
    fit_on_train_rows,
    load_champion,
    publish,
    publish_trial_model,
    save_metrics,
    trial_examples,
)
from courtform.schemas import MATCH_KEY
from courtform.session import run_concurrently
from courtform.sources.input_tables import load
from courtform.storage.scratch import materialize, resolve_output_folder
from courtform.storage.tables import write_table

_EARLY_STOPPING_PARAMS = BoostingParams(learning_rate=0.05, flag_missing=True)


def _split_features(
    spark: SparkSession, data_dir: str, validation_share: float = 0.0
) -> DataFrame:
    features_df = datasets.model_feature_table(spark, data_dir)
    return materialize(
        features.with_split(features_df, validation_share=validation_share)
    )


def rank_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline accuracy: the better-ranked player's win rate per season and tournament level."""
    return evaluation.rank_baseline(
        load_clean_results(spark, data_dir), ["tourney_year", "tourney_level"]
    )


def train_match_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: BoostingParams = FULL_PARAMS,
) -> DataFrame:
    """Train the full match model, record class balance and accuracy, and publish it as the new champion."""
    return publish(spark, data_dir, resolve_output_folder(spark, output_dir), params)


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: BoostingParams | None = None,
) -> DataFrame:
    """Retrain with the updates, promote the challenger only if it beats the champion, and score the new matches.

    The models are compared by log loss on a 20% holdout of the new matches. For each new match,
    ``chance_v1`` and ``chance_v2`` are the probabilities that the old and new versions assign to the
    winner. ``params`` defaults to the champion's parameters, or the compact ones if there is no champion.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    scored_df = retraining.serve(
        retraining.challenge(spark, data_dir, output_dir, params), output_dir
    )
    return scored_df.select(
        *MATCH_KEY,
        "winner_id",
        "loser_id",
        "split",
        "chance_v1",
        "chance_v2",
        "champion_version",
        "served_chance",
    )


def evaluate_match_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: BoostingParams = COMPACT_PARAMS,
) -> DataFrame:
    """Fit a match model without publishing it, and save class balance and accuracy for the train and test splits."""
    features_df = _split_features(spark, data_dir)
    scored_df = fit_on_train_rows(features_df, params).predict(features_df)
    return save_metrics(
        scored_df,
        params,
        f"{resolve_output_folder(spark, output_dir)}/evaluation_metrics",
    )


def tune_match_model(
    spark: SparkSession, data_dir: str, grid: tuning.ParamGrid = tuning.ParamGrid()
) -> DataFrame:
    """Grid-search depth and learning rate on a validation split, then evaluate the best candidate on the test split.

    Each candidate uses its best tree count. ``at_grid_edge`` lists the hyperparameters for which it is on
    the grid boundary. If the best candidate has any, extend the grid in that direction and rerun.
    """
    features_df = _split_features(spark, data_dir, validation_share=features.TEST_SHARE)
    losses = tuning.validation_losses(
        features_df, features.select_inputs(features_df), grid
    )
    best = min(losses, key=losses.get)
    scored_df = fit_on_train_rows(features_df, best).predict(
        features_df.filter(col("split") == TEST)
    )
    metrics_df = evaluation.accuracy_report(scored_df).selectExpr(
        "true AS chosen",
        "accuracy AS test_accuracy",
        "baseline_accuracy AS test_baseline_accuracy",
    )
    candidates_df = spark.createDataFrame(
        [
            (
                params.depth,
                params.learning_rate,
                params.trees,
                loss,
                ",".join(grid.edges(params)),
                params == best,
            )
            for params, loss in losses.items()
        ],
        "depth int, learning_rate double, trees int, validation_log_loss double, at_grid_edge string, chosen boolean",
    )
    return candidates_df.join(metrics_df, "chosen", "left").select(
        *candidates_df.columns, *metrics_df.columns[1:]
    )


def early_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: BoostingParams = _EARLY_STOPPING_PARAMS,
) -> DataFrame:
    """Train with early stopping on a validation split, save the model, and return each split's loss by tree count.

    The model distinguishes missing inputs from observed values. It is versioned separately from the match model.
    """
    features_df = _split_features(spark, data_dir, validation_share=features.TEST_SHARE)
    early_stopping = boosting.EarlyStopping(col("split") == VALIDATION)
    train_val_df = features_df.filter(col("split") != TEST)
    model = boosting.fit(
        train_val_df,
        features.select_inputs(features_df),
        LABEL,
        params,
        stopping=early_stopping,
    )
    curve_df = evaluation.learning_curve(model, features_df, (TRAIN, VALIDATION, TEST))
    losses = curve_df.filter(col("trees") == model.params.trees).drop("trees").first()
    ModelRegistry(
        spark, f"{resolve_output_folder(spark, output_dir)}/early_stopped_model"
    ).save(model, losses.asDict())
    return curve_df


def model_input_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report feature importance for the champion's 39 inputs, flagging those that are unreliable in production."""
    model_dir = output_dir or publish_trial_model(spark, data_dir)
    champion = load_champion(spark, model_dir)
    is_test = col("split") == TEST
    if output_dir:
        test_df = materialize(
            features.with_split(datasets.model_feature_table(spark, data_dir)).filter(
                is_test
            )
        )
    else:
        test_df = trial_examples(spark, model_dir).filter(is_test)
    return evaluation.input_importance(champion, test_df)


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: BoostingParams = COMPACT_PARAMS,
) -> DataFrame:
    """Return predictions before saving a model and after reloading it as the champion, with the columns reordered.

    The two should match. The model is published to a separate registry so the active champion is not replaced.
    """
    registry_path = f"{resolve_output_folder(spark, output_dir)}/reloaded_model"
    features_df = _split_features(spark, data_dir)
    model = fit_on_train_rows(features_df, params)
    registry = ModelRegistry(spark, registry_path)
    registry.promote(registry.save(model))

    before_df = (
        model.predict(features_df)
        .drop("probability")
        .withColumnRenamed("prediction", "before")
    )
    after_df = (
        ModelRegistry(spark, registry_path)
        .champion()
        .predict(before_df.select(*reversed(before_df.columns)))
    )
    return after_df.selectExpr(
        "row_id",
        "player_1",
        "player_2",
        LABEL,
        "before AS prediction",
        "prediction AS reloaded_prediction",
    )


def _materialize_fixture_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(datasets.upcoming_match_features(spark, data_dir))


def predict_upcoming_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the champion's forecast for every upcoming match where both players are known."""
    if output_dir:
        champion = load_champion(spark, output_dir)
        features_df = datasets.upcoming_match_features(spark, data_dir)
    else:
        # Run concurrently: the steps are independent, and each leaves cores idle between its many stages.
        steps = (publish_trial_model, _materialize_fixture_inputs)
        output_dir, features_df = run_concurrently(
            spark, lambda step: step(spark, data_dir), steps
        )
        champion = load_champion(spark, output_dir)
    forecasts_df = scoring.forecast_fixtures(
        load(spark, data_dir, "upcoming_matches"), features_df, champion
    )
    return write_table(forecasts_df, f"{output_dir}/forecasts")


def train_pre_match_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: BoostingParams = forecasting.PRE_MATCH_PARAMS,
) -> DataFrame:
    """Fit and save a leakage-free model on the earlier seasons, and forecast the latest two."""
    train_df, test_df = forecasting.split_by_time(
        materialize(datasets.pre_match_dataset(spark, data_dir))
    )
    model = forecasting.fit_pre_match(train_df, params)
    ModelRegistry(
        spark, f"{resolve_output_folder(spark, output_dir)}/pre_match_model"
    ).save(model)
    return forecasting.winner_chances(model, test_df).drop("rank_credit")


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    params: BoostingParams = forecasting.PRE_MATCH_PARAMS,
) -> DataFrame:
    """Retrain before each of the latest three seasons, and compare the forecasts with the ranking baseline."""
    return forecasting.backtest(
        materialize(datasets.pre_match_dataset(spark, data_dir)), params=params
    )


def tournament_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tournament winner model on the earlier seasons, and rank the entrants of the latest two."""
    entrants_df = materialize(datasets.entrant_dataset(spark, data_dir))
    return forecasting.predict_title_probabilities(
        *forecasting.split_by_time(entrants_df)
    )
