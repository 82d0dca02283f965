"""Test histogram-based gradient-boosted trees against MLlib."""

from dataclasses import replace

import pytest
from pyspark.ml.linalg import DenseVector
from pyspark.sql.functions import col

from courtform.models import boosting
from courtform.models.boosting import BoostingParams, EarlyStopping
from courtform.session import configure, clone_session
from tests.checks import collect_column

INPUTS = ["player_rank", "opponent_rank", "height", "never_known"]


def make_matchups_df(spark):
    """Generate matchups where the better-ranked player usually wins and a null height lowers the win rate."""
    return spark.range(3000, numPartitions=3).selectExpr(
        "id",
        "IF(id % 10 = 0, NULL, pmod(hash(id, 1), 100)) AS player_rank",
        "pmod(hash(id, 2), 100) AS opponent_rank",
        "IF(id % 7 = 0, NULL, 170 + pmod(hash(id, 3), 20)) AS height",
        "double(NULL) AS never_known",
        "int(coalesce(player_rank, 80) + IF(height IS NULL, 30, 0) + hash(id, 4) % 70 > opponent_rank) AS winner",
    )


def predict_probabilities(model, df) -> list[float]:
    return collect_column(model.predict(df), "probability", "id")


def test_model_with_missing_indicators_uses_dense_vectors_and_matches_pipeline(spark):
    df = make_matchups_df(spark)
    model = boosting.fit(
        df, INPUTS[:3], "winner", BoostingParams(trees=1, depth=2, flag_missing=True)
    )
    wide_df = df.withColumns({f"extra{i}": col("id") + 1 for i in range(9)})
    stump = boosting.fit(
        wide_df,
        wide_df.columns[-9:],
        "winner",
        BoostingParams(trees=1, depth=1, flag_missing=True),
    )
    assert isinstance(
        stump.vectorize(wide_df).first()[stump.trees.getFeaturesCol()], DenseVector
    )
    assert predict_probabilities(model, df) == [
        row["_chances"][1] for row in model.pipeline.transform(df).collect()
    ]


def test_configure_limits_codegen_method_size_unless_overridden(spark):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    assert configure(spark.newSession()).conf.get(config_key) == "8000"
    assert (
        configure(clone_session(spark, {config_key: "65535"})).conf.get(config_key)
        == "65535"
    )
