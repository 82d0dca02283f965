"""Small models are scored with native SQL expressions and match MLlib's results. All test requests are synthetic."""

import json

import pytest

from courtform.models import boosting, scoring
from courtform.models.boosting import BoostingParams
from courtform.sources import payloads
from tests import samples
from tests.checks import collect_column, get_executed_plan

INPUTS = ["player_rank", "opponent_rank"]


@pytest.fixture(scope="module")
def duels(spark):
    """Return matches where the better rank wins and unranked players lose. Some ranks are negative, tiny or infinite."""
    edge_cases_sql = "WHEN 0 THEN NULL WHEN 1 THEN double('inf') WHEN 2 THEN -id WHEN 3 THEN id * 1e-9D"
    return spark.range(1000, numPartitions=2).selectExpr(
        "id",
        f"CASE id % 10 {edge_cases_sql} ELSE pmod(hash(id, 1), 100) END AS player_rank",
        "pmod(hash(id, 2), 100) AS opponent_rank",
        "int(id % 10 != 1 AND coalesce(player_rank > opponent_rank, true)) AS winner",
    )


@pytest.fixture(scope="module")
def model(duels):
    return boosting.fit(
        duels, INPUTS, "winner", BoostingParams(3, 4, 0.1, 1.0, flag_missing=True)
    )


def test_small_model_matches_pipeline_probabilities_without_udf(model, duels):
    assert " in {" in model.trees.toDebugString and " <= " in model.trees.toDebugString
    scored_df = model.predict(duels)
    expected = [row["_chances"][1] for row in model.pipeline.transform(duels).collect()]
    assert "UDF" not in get_executed_plan(scored_df)
    assert collect_column(scored_df, "probability", "id") == pytest.approx(
        expected, abs=1e-15
    )


def _decode_split_request(spark, data: list[list]):
    body = json.dumps(
        {
            "dataframe_split": {
                "index": list(range(len(data))),
                "columns": INPUTS,
                "data": data,
            }
        }
    )
    return payloads.decode_split(
        samples.make_input_df(
            spark, "split_requests", samples.make_request_rows([body])
        )
    )


def test_lossy_cast_fails_even_for_unused_feature(duels):
    train_df = duels.selectExpr("*", "3 AS best_of")
    stump = boosting.fit(
        train_df, [*INPUTS, "best_of"], "winner", BoostingParams(1, 1, input_share=1.0)
    )
    with pytest.raises(Exception, match="best_of does not fit int: fraction"):
        stump.predict(duels.selectExpr("*", "id + 0.5D AS best_of")).select(
            "prediction"
        ).collect()


def test_requests_are_scored_without_udf(spark, model):
    responses_df = scoring.score_requests(
        _decode_split_request(spark, [[5, 90], [90, 5], [None, 50]]), model
    )
    assert "UDF" not in get_executed_plan(responses_df)
    assert collect_column(responses_df, "predictions", "request_id") == [[0, 1, 1]]


def test_fixtures_are_forecast_without_udf(spark, model):
    fixtures_df = spark.range(2).selectExpr(
        "id AS fixture_id", "7L AS player_1", "8L AS player_2"
    )
    features_df = fixtures_df.selectExpr(
        "*",
        "5 + 85D * fixture_id AS player_rank",
        "int(90 - 85 * fixture_id) opponent_rank",
    )
    forecasts_df = scoring.forecast_fixtures(fixtures_df, features_df, model)
    assert "UDF" not in get_executed_plan(forecasts_df)
    assert collect_column(forecasts_df, "predicted_winner", "fixture_id") == [7, 8]
