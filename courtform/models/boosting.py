"""Gradient-boosted trees for binary classification, as an MLlib pipeline that handles missing values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, when

from courtform.models import growing, histograms, signature, tree_sql
from courtform.operators.cleaning import coerce_numeric
from courtform.operators.sides import SEED
from courtform.session import run_concurrently
from courtform.storage.scratch import resolve_checkpoint_root

OUTPUT_TYPES = {"probability": "double", "prediction": "int"}
# Session config: short fits on at most this many rows use MLlib, which has less startup overhead.
SMALL_FIT_ROWS_SETTING = "spark.courtform.boosting.smallFitRows"
_DEFAULT_SMALL_FIT_ROWS = 250_000

# MLlib trees do not accept nulls. An out-of-range sentinel lets a tree isolate them or group them with
# the extreme they resemble: a missing rank or seed sorts last (worst), any other missing value first.
_NULL_SENTINEL = "1e15D"
_NULLS_LAST_SUFFIXES = ("_rank", "_seed")
# MLlib trees do not accept infinities either.
_MAX_FEATURE_VALUE = "1e300D"
# MLlib does not regularise the values of small leaves, so enforce a minimum leaf size.
_MIN_LEAF_SHARE = 0.01
# A minimum fraction would prevent isolating rare nulls, so models with missing indicators use a row count instead.
_MIN_LEAF_ROWS = 5
_FEATURES, _VALIDATES = "_features", "_validates"
# MLlib's intermediate columns, named to avoid collisions with the scored DataFrame's columns.
_MLLIB_COLUMNS = {
    "featuresCol": _FEATURES,
    "rawPredictionCol": "_margins",
    "probabilityCol": "_chances",
    "predictionCol": "_class",
}


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``input_share`` is the fraction of features considered at each split.

    Rare nulls share a bin with the real values closest to their sentinel. ``flag_missing`` adds a binary
    missing indicator per input. Indicators are never binned, so a tree can separate missing values from
    real ones however rare they are.
    """

    trees: int = 1000
    depth: int = 5
    learning_rate: float = 0.01
    input_share: float = 0.5
    seed: int = SEED
    flag_missing: bool = False


@dataclass(frozen=True)
class EarlyStopping:
    """Hold out rows where ``validates`` is true, and stop at the first tree that does not reduce validation loss.

    ``tolerance`` is the minimum relative improvement per tree. ``BoostingParams.trees`` becomes an upper bound.
    """

    validates: Column
    tolerance: float = 0.0


FULL_PARAMS = BoostingParams()
FULL_PARAMS_WITH_FLAGS = BoostingParams(flag_missing=True)
# For jobs that need a good model rather than the best one.
COMPACT_PARAMS = BoostingParams(trees=10, learning_rate=0.1)


@dataclass(frozen=True)
class BoostedModel:
    """A fitted pipeline with the names and types of its input and output columns."""

    pipeline: PipelineModel
    inputs: Mapping[str, str]
    outputs: Mapping[str, str]
    params: BoostingParams

    @property
    def trees(self) -> GBTClassificationModel:
        return self.pipeline.stages[-1]

    def gains(self) -> list[float]:
        """Return each feature's importance as a fraction of total gain, including splits on its missing indicator."""
        importances = self.trees.featureImportances.toArray()
        return (
            importances.reshape(2 if self.params.flag_missing else 1, -1)
            .sum(axis=0)
            .tolist()
        )

    def losses(self, df: DataFrame) -> list[float]:
        """Return the mean log loss on labelled data after each boosting iteration, computed in a single pass."""
        # MLlib reports twice the usual log loss.
        return [
            loss / 2 for loss in self.trees.evaluateEachIteration(self.vectorize(df))
        ]

    def _filled(self, df: DataFrame, lenient: bool) -> tuple[DataFrame, list[str]]:
        """Return the DataFrame with imputed feature columns added, and the names of those columns."""
        prepared_df = (
            _coerce_numeric_inputs(df, self.inputs)
            if lenient
            else signature.conform(df, self.inputs)
        )
        imputer, assembler, _ = self.pipeline.stages
        return imputer.transform(prepared_df), assembler.getInputCols()

    def vectorize(self, df: DataFrame, lenient: bool = False) -> DataFrame:
        """Add the feature vector column that ``trees`` expects."""
        imputed_df, feature_cols = self._filled(df, lenient)
        # With missing indicators the assembler emits sparse vectors, which would need a search at every tree node.
        return imputed_df.withColumn(_FEATURES, array_to_vector(array(*feature_cols)))

    def predict(self, df: DataFrame, lenient: bool = False) -> DataFrame:
        """Add ``probability`` (of label 1) and ``prediction``. Scoring requires no shuffle.

        Inputs are cast to their saved types, and a lossy cast raises an error.
        If ``lenient``, numeric values are used as is and unparseable strings are treated as missing.
        """
        if tree_sql.is_small(self.trees):
            scored_df, feature_cols = self._filled(df, lenient)
            probability = tree_sql.chance(self.trees, feature_cols)
            dtypes = dict(df.dtypes)
            cast_cols = [
                f"`{name}`"
                for name, saved_type in self.inputs.items()
                if dtypes[name] != saved_type
            ]
            if cast_cols and not lenient:
                # Spark would otherwise prune the casts of columns the trees do not use, skipping their validation.
                probability = when(F.hash(*cast_cols) >= -(2**31), probability)
        else:
            scored_df = self.trees.transform(self.vectorize(df, lenient))
            probability = vector_to_array(col(_MLLIB_COLUMNS["probabilityCol"]))[1]
        scored_df = scored_df.select(*df.columns, probability.alias("probability"))
        predictions_df = scored_df.withColumn("prediction", col("probability") > 0.5)
        return predictions_df.withColumns(
            {name: col(name).cast(dtype) for name, dtype in self.outputs.items()}
        )


def _coerce_numeric_inputs(df: DataFrame, inputs: Mapping[str, str]) -> DataFrame:
    signature.require_inputs(df, inputs)
    dtypes = dict(df.dtypes)
    string_cols = [
        name
        for name, dtype in inputs.items()
        if dtypes[name] == "string" and dtype not in ("string", "date")
    ]
    return coerce_numeric(df, string_cols) if string_cols else df


def _build_preprocessing_stages(
    features: Mapping[str, str], flag_missing: bool
) -> tuple[SQLTransformer, VectorAssembler]:
    """Build the stages that assemble named SQL expressions into a vector: imputed values, then any missing indicators."""
    nullable_exprs = {
        name: f"nanvl(double({expression}), NULL)"
        for name, expression in features.items()
    }

    def build_impute_sql(name: str) -> str:
        sign = "" if name.removesuffix("_p2").endswith(_NULLS_LAST_SUFFIXES) else "-"
        return f"greatest(least(coalesce({nullable_exprs[name]}, {sign}{_NULL_SENTINEL}), {_MAX_FEATURE_VALUE}), -{_MAX_FEATURE_VALUE})"

    feature_exprs = {f"_x_{name}": build_impute_sql(name) for name in nullable_exprs}
    if flag_missing:
        feature_exprs |= {
            f"_lacks_{name}": f"double({value} IS NULL)"
            for name, value in nullable_exprs.items()
        }
    select_list = ", ".join(
        f"{expression} AS `{name}`" for name, expression in feature_exprs.items()
    )
    return (
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(feature_exprs), outputCol=_FEATURES),
    )


def _training_vector(feature_cols: Sequence[str], num_continuous: int) -> Column:
    """Build the feature vector, marking all features after the first ``num_continuous`` as binary.

    MLlib computes bins for continuous features from a sample, which could miss a rare indicator.
    """
    binary_attrs = [
        {"idx": index} for index in range(num_continuous, len(feature_cols))
    ]
    attributes = {
        "num_attrs": len(feature_cols),
        "attrs": {"binary": binary_attrs} if binary_attrs else {},
    }
    return array_to_vector(array(*feature_cols)).alias(
        _FEATURES, metadata={"ml_attr": attributes}
    )


def build_classifier(params: BoostingParams, label_col: str) -> GBTClassifier:
    """Return an MLlib ``GBTClassifier`` configured from ``params``."""
    classifier = GBTClassifier(
        labelCol=label_col,
        maxIter=params.trees,
        maxDepth=params.depth,
        stepSize=params.learning_rate,
        featureSubsetStrategy=str(float(params.input_share)),
        seed=params.seed,
        minWeightFractionPerNode=0.0 if params.flag_missing else _MIN_LEAF_SHARE,
        minInstancesPerNode=_MIN_LEAF_ROWS if params.flag_missing else 1,
    )
    return classifier.copy(
        {classifier.getParam(name): column for name, column in _MLLIB_COLUMNS.items()}
    )


def _fit_with_mllib(
    examples: DataFrame, num_continuous: int, booster: GBTClassifier
) -> GBTClassificationModel:
    *feature_cols, label_col, _ = examples.columns
    validation_cols = [_VALIDATES] if booster.isSet("validationIndicatorCol") else []
    # MLlib writes the margins to the checkpoint directory every few trees.
    resolve_checkpoint_root(examples.sparkSession)
    # Training makes many passes, so first rebalance into partitions of even byte size.
    return booster.fit(
        examples.select(
            _training_vector(feature_cols, num_continuous), label_col, *validation_cols
        ).hint("rebalance")
    )


def _fit_boosters(
    examples: DataFrame, num_continuous: int, boosters: Sequence[GBTClassifier]
) -> list[GBTClassificationModel]:
    """Fit each booster. With many rows or trees, features are binned to one byte and all boosters share each pass."""
    spark = examples.sparkSession
    row_count, validation_count = examples.agg(count("*"), count_if(_VALIDATES)).first()
    if row_count == validation_count:
        raise ValueError("There are no rows to train on")
    is_small = row_count <= int(
        spark.conf.get(SMALL_FIT_ROWS_SETTING, str(_DEFAULT_SMALL_FIT_ROWS))
    )
    # On small datasets, early stopping ends training quickly regardless of the tree limit.
    is_short = validation_count or all(
        booster.getMaxIter() <= growing.SHORT_FIT_TREES for booster in boosters
    )
    if (is_small and is_short) or not all(
        1 <= booster.getMaxDepth() <= histograms.MAX_DEPTH for booster in boosters
    ):
        return run_concurrently(
            spark,
            lambda booster: _fit_with_mllib(examples, num_continuous, booster),
            boosters,
        )
    with histograms.BinnedRows(
        examples,
        num_continuous,
        row_count - validation_count,
        validation_count,
        boosters[0].getSeed(),
    ) as binned:
        return growing.grow(spark, binned, boosters)


def fit(
    df: DataFrame,
    input_cols: Sequence[str],
    label_col: str,
    params: BoostingParams,
    derived_features: Mapping[str, str] | None = None,
    stopping: EarlyStopping | None = None,
) -> BoostedModel:
    """Fit gradient-boosted trees with logistic loss. Rows with null inputs are included in training.

    The features are the numeric inputs followed by ``derived_features``: named SQL expressions over the inputs,
    used to encode strings and dates. These expressions are saved as part of the pipeline. The returned
    model's ``params`` hold the actual number of trees, which may be below the limit if ``stopping`` is set.
    """
    return fit_each(df, input_cols, label_col, [params], derived_features, stopping)[0]


def fit_each(
    df: DataFrame,
    input_cols: Sequence[str],
    label_col: str,
    candidates: Sequence[BoostingParams],
    derived_features: Mapping[str, str] | None = None,
    stopping: EarlyStopping | None = None,
) -> list[BoostedModel]:
    """Like ``fit``, for several parameter sets at once. ``df`` is scanned repeatedly, so it should be cheap to compute."""
    if len({params.flag_missing for params in candidates}) != 1:
        raise ValueError("Need one or more candidates that agree in flag_missing")
    dtypes = dict(df.dtypes)
    features = {
        name: f"`{name}`"
        for name in input_cols
        if dtypes[name] not in ("string", "date")
    } | dict(derived_features or {})
    imputer, assembler = _build_preprocessing_stages(
        features, candidates[0].flag_missing
    )
    boosters = [build_classifier(params, label_col) for params in candidates]
    is_validation = lit(False)
    if stopping:
        if df.filter(stopping.validates).isEmpty():
            raise ValueError("Early stopping needs rows to validate on")
        is_validation = stopping.validates.eqNullSafe(True)
        for booster in boosters:
            booster.setParams(
                validationIndicatorCol=_VALIDATES, validationTol=stopping.tolerance
            )
    examples = imputer.transform(df).select(
        *assembler.getInputCols(), label_col, is_validation.alias(_VALIDATES)
    )
    # Each model gets its own stages because two threads cannot use the same SQLTransformer concurrently.
    return [
        BoostedModel(
            PipelineModel(
                [*_build_preprocessing_stages(features, params.flag_missing), gbt_model]
            ),
            {name: dtypes[name] for name in input_cols},
            OUTPUT_TYPES,
            replace(params, trees=gbt_model.getNumTrees),
        )
        for params, gbt_model in zip(
            candidates, _fit_boosters(examples, len(features), boosters)
        )
    ]
