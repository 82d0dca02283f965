"""Tests for fitting, saving and scoring boosted trees on synthetic data with a known labelling rule."""

import inspect
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr, lit

from courtform.models import boosting, tuning
from courtform.models.boosting import BoostingParams, EarlyStopping
from courtform.models.registry import ModelRegistry
from courtform.plans.training.jobs import train_match_model
from tests.checks import assert_same_rows

INPUTS = ["player_rank", "opponent_rank", "noise", "never_known"]
SMALL = BoostingParams(trees=12, depth=4, learning_rate=0.05)


@pytest.fixture(scope="module")
def planted(spark):
    """Build synthetic matches where the better-ranked player always wins and an unranked player always loses."""
    return spark.range(3000, numPartitions=2).selectExpr(
        "id",
        "IF(id % 10 = 0, NULL, pmod(hash(id, 1), 100)) AS player_rank",
        "pmod(hash(id, 2), 100) AS opponent_rank",
        "IF(id % 7 = 0, double('nan'), hash(id, 3)) AS noise",
        "double(NULL) AS never_known",
        "int(coalesce(player_rank > opponent_rank, true)) AS winner",
    )


@pytest.fixture(scope="module")
def model(planted):
    return boosting.fit(planted.filter("id < 2000"), INPUTS, "winner", SMALL)


def _held_out_accuracy(model, planted) -> float:
    return (
        model.predict(planted.filter("id >= 2000"))
        .agg(expr("avg(int(prediction = winner))"))
        .first()[0]
    )


def test_training_job_defaults_to_1000_boosting_rounds(spark):
    classifier = boosting.build_classifier(
        inspect.signature(train_match_model).parameters["params"].default, "winner"
    )
    param_names = (
        "maxIter",
        "maxDepth",
        "stepSize",
        "featureSubsetStrategy",
        "seed",
        "lossType",
    )
    assert [classifier.getOrDefault(name) for name in param_names] == [
        1000,
        5,
        0.01,
        "0.5",
        42,
        "logistic",
    ]


def test_boosting_learns_rule_with_configured_hyperparameters(model, planted):
    gbt_model = model.trees
    assert (gbt_model.getMaxIter(), gbt_model.getStepSize(), gbt_model.numFeatures) == (
        12,
        0.05,
        len(INPUTS),
    )
    assert gbt_model.treeWeights[1:] == [SMALL.learning_rate] * (SMALL.trees - 1)
    assert max(tree.depth for tree in gbt_model.trees) == SMALL.depth
    assert _held_out_accuracy(model, planted) > 0.9


@pytest.fixture(scope="module")
def rare_nulls(spark):
    """Build 60,000 rows where only the 12 with a null height have label 1. The rest include extreme non-null values."""
    height_expr = "CASE id % 5000 WHEN 0 THEN NULL WHEN 1 THEN -1e15D WHEN 2 THEN double('-inf') ELSE hash(id) END"
    return spark.range(60_000, numPartitions=4).selectExpr(
        "id", f"{height_expr} AS height", "int(height IS NULL) AS winner"
    )


def test_missing_indicators_are_needed_for_rare_nulls_and_saved_with_model(
    spark, rare_nulls, tmp_path
):
    def count_errors(model) -> int:
        return model.predict(rare_nulls).filter("prediction != winner").count()

    stump_params = BoostingParams(trees=1, depth=1, input_share=1.0)
    unflagged, flagged = (
        boosting.fit(
            rare_nulls, ["height"], "winner", replace(stump_params, flag_missing=flag)
        )
        for flag in (0, 1)
    )
    registry = ModelRegistry(spark, str(tmp_path))
    reloaded = registry.load(registry.save(flagged))
    assert (count_errors(unflagged), count_errors(reloaded), reloaded.gains()) == (
        12,
        0,
        [1.0],
    )
    assert (
        reloaded.predict(spark.sql("SELECT double('nan') AS height")).first().prediction
        == 1
    )


def test_early_stopping_ends_at_last_tree_that_improves_validation_loss(spark):
    df = spark.range(1200, numPartitions=1).selectExpr(
        "id % 2 AS signal",
        *(f"hash(id, {i}) AS noise{i}" for i in range(3)),
        "int(IF(pmod(hash(id), 4) = 0, 1 - id % 2, id % 2)) AS winner",
        "IF(id >= 600, true, NULL) AS held_out",
    )
    params = BoostingParams(trees=500, depth=3, learning_rate=0.2, input_share=1.0)
    input_cols = df.columns[:4]
    stopped_model = boosting.fit(
        df, input_cols, "winner", params, stopping=EarlyStopping(col("held_out"))
    )
    assert 1 < stopped_model.params.trees == stopped_model.trees.getNumTrees < 30

    extra_tree_params = replace(params, trees=stopped_model.params.trees + 1)
    curve = boosting.fit(
        df.filter("held_out IS NULL"), input_cols, "winner", extra_tree_params
    ).losses(df.filter("held_out"))
    assert stopped_model.losses(df.filter("held_out")) == pytest.approx(curve[:-1])
    assert curve[:-1] == sorted(curve[:-1], reverse=True) and curve[-1] > curve[-2]
    with pytest.raises(ValueError, match="rows to validate on"):
        boosting.fit(
            df, input_cols, "winner", params, stopping=EarlyStopping(lit(False))
        )


def test_tuning_prefers_small_model_for_simple_noisy_rule(spark):
    df = spark.range(1200, numPartitions=2).selectExpr(
        "id % 2 AS signal",
        *(f"hash(id, {i}) AS noise{i}" for i in range(4)),
        "int(IF(pmod(hash(id), 4) = 0, 1 - id % 2, id % 2)) AS winner",
        "IF(id < 400, 'train', 'validation') AS split",
    )
    grid = tuning.ParamGrid(depths=(1, 5), learning_rates=(0.3,), max_trees=6)
    losses = tuning.validation_losses(df, df.columns[:5], grid)
    best_params = min(losses, key=losses.get)
    assert (best_params.depth, len(losses)) == (1, 2)
    assert all(params.trees < grid.max_trees for params in losses if params.depth == 5)
    assert tuning.ParamGrid().edges(BoostingParams(40, 3, 0.3)) == [
        "learning_rate",
        "trees",
    ]


def test_predict_resolves_inputs_by_name_and_accepts_strings(model, planted):
    string_df = planted.select(
        *(col(name).cast("string") for name in reversed(INPUTS)), "id"
    )
    assert_same_rows(
        *(model.predict(df).select("id", "probability") for df in (string_df, planted))
    )
    with pytest.raises(ValueError, match="lacks the model inputs noise"):
        model.predict(planted.drop("noise"))


def test_predict_rejects_lossy_cast_unless_lenient(model, planted):
    fractional_df = planted.withColumn("opponent_rank", col("opponent_rank") + 0.5)
    with pytest.raises(Exception, match="opponent_rank does not fit int: fraction"):
        model.predict(fractional_df).select("prediction").collect()
    assert (
        len(model.predict(fractional_df, lenient=True).select("prediction").collect())
        == 3000
    )


def test_reloaded_model_preserves_output_types(spark, model, planted, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    narrow_types = {"probability": "float", "prediction": "tinyint"}
    reloaded = registry.load(registry.save(replace(model, outputs=narrow_types)))
    assert dict(reloaded.predict(planted).dtypes[-2:]) == narrow_types
    assert dict(model.predict(planted).dtypes[-2:]) == {
        "probability": "double",
        "prediction": "int",
    }


def test_champion_is_last_promoted_version(spark, model, planted, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    assert [
        registry.save(model, {"test_accuracy": accuracy}) for accuracy in (0.9, 0.8)
    ] == [1, 2]
    with pytest.raises(LookupError):
        registry.champion()
    with pytest.raises(LookupError):
        registry.promote(3)
    registry.promote(2)
    registry.promote(1)

    reopened = ModelRegistry(spark, str(tmp_path))
    champion = reopened.champion()
    assert reopened.card(reopened.champion_version)["metrics"] == {"test_accuracy": 0.9}
    assert (list(champion.inputs.items()), champion.params) == (
        planted.select(*INPUTS).dtypes,
        SMALL,
    )
    assert_same_rows(
        champion.predict(planted).drop("noise"), model.predict(planted).drop("noise")
    )
