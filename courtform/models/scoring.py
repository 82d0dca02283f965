"""Score requests and fixtures with the match model, and monitor request inputs for drift."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    sort_array,
    struct,
    when,
)

from courtform.models.boosting import BoostedModel
from courtform.operators.profiling import describe_approx
from courtform.operators.sets import union_all
from courtform.operators.sides import appearances
from courtform.schemas import NUMERIC_DETAILS
from courtform.sources.payloads import explode_input_records

OK, REJECTED = "ok", "rejected"
MONITORED_INPUTS = (
    "draw_size",
    "best_of",
    "minutes",
    *(f"player_{detail}" for detail in NUMERIC_DETAILS),
)

_DECILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def score_requests(decoded_df: DataFrame, model: BoostedModel) -> DataFrame:
    """Return one row per decoded request with its ``status`` and, if accepted, its ``predictions`` in record order.

    Rejected requests keep their ``body`` for quarantine. Collecting a request's predictions into an array
    is safe because they are always much smaller than the request body.
    """
    requests_df = decoded_df.withColumns(
        {
            "size": array_size("records"),
            "body": when(col("records").isNull(), col("body")),
        }
    )
    request_cols = ["request_id", "sent_at", "size", "body"]
    indexed_prediction = when(col("pos").isNotNull(), struct("pos", "prediction"))
    is_accepted = col("size").isNotNull()
    return (
        model.predict(
            explode_input_records(
                requests_df, list(model.inputs), keep=request_cols, keep_empty=True
            ),
            lenient=True,
        )
        .groupBy(*request_cols)
        .agg(sort_array(collect_list(indexed_prediction)).alias("placed"))
        .select(
            "request_id",
            "sent_at",
            when(is_accepted, OK).otherwise(REJECTED).alias("status"),
            col("size").alias("records"),
            when(is_accepted, col("placed.prediction")).alias("predictions"),
            "body",
        )
    )


def build_responses(scored_df: DataFrame) -> DataFrame:
    """Return the ID and predictions of each accepted request."""
    return scored_df.filter(col("status") == OK).select("request_id", "predictions")


def get_rejected_requests(scored_df: DataFrame) -> DataFrame:
    """Return the requests that could not be parsed, with their raw bodies."""
    return scored_df.filter(col("status") == REJECTED).select(
        "request_id", "sent_at", "body"
    )


def forecast_fixtures(
    fixtures_df: DataFrame, features_df: DataFrame, model: BoostedModel
) -> DataFrame:
    """Forecast every fixture in ``features_df``, and mark fixtures with a missing player as ``undecided``.

    ``probability`` is the probability that player 2 wins.
    """
    fixture_cols = ["fixture_id", "player_1", "player_2"]
    scored_df = model.predict(features_df).selectExpr(
        *fixture_cols,
        "'scored' AS status",
        "probability",
        "prediction",
        "IF(prediction = 1, player_2, player_1) AS predicted_winner",
    )
    undecided_df = fixtures_df.filter(
        "player_1 IS NULL OR player_2 IS NULL"
    ).selectExpr(*fixture_cols, "'undecided' AS status")
    return union_all([scored_df, undecided_df])


def input_drift(decoded_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Profile the monitored inputs in the request records and for both players in the training matches."""
    records_df = explode_input_records(decoded_df, MONITORED_INPUTS)
    return union_all(
        describe_approx(df, MONITORED_INPUTS, quantiles=_DECILES).selectExpr(
            f"'{source}' AS source",
            "column_name AS input_name",
            "row_count AS records",
            "row_count - value_count AS null_count",
            "mean",
            *_DECILES,
        )
        for source, df in {
            "training": appearances(matches_df),
            "requests": records_df,
        }.items()
    )
