"""Hyperparameter tuning for the match model on a validation split."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from courtform.models import boosting
from courtform.models.boosting import BoostedModel, BoostingParams
from courtform.models.features import LABEL, TRAIN, VALIDATION
from courtform.session import run_concurrently


@dataclass(frozen=True)
class ParamGrid:
    """Search grid of depths and learning rates. Each pair is evaluated at every tree count up to ``max_trees``."""

    depths: Sequence[int] = (2, 3, 5)
    learning_rates: Sequence[float] = (0.05, 0.1, 0.3)
    max_trees: int = 40

    def edges(self, params: BoostingParams) -> list[str]:
        """Return the names of hyperparameters on the grid boundary, whose optimum may lie outside the grid."""
        on_boundary = {
            "depth": params.depth in (min(self.depths), max(self.depths)),
            "learning_rate": params.learning_rate
            in (min(self.learning_rates), max(self.learning_rates)),
            "trees": params.trees == self.max_trees,
        }
        return [name for name, is_boundary in on_boundary.items() if is_boundary]


def validation_losses(
    df: DataFrame, feature_cols: Sequence[str], grid: ParamGrid
) -> dict[BoostingParams, float]:
    """Return the best tree count and its validation log loss for each depth and learning rate.

    All models are fitted together on the train split; test rows are never read. A boosted model can be
    evaluated at any smaller tree count, so one fit gives the whole loss curve.
    """
    train_df, validation_df = (
        df.filter(col("split") == split) for split in (TRAIN, VALIDATION)
    )

    def find_best_iteration(model: BoostedModel) -> tuple[BoostingParams, float]:
        losses = model.losses(validation_df)
        return replace(model.params, trees=losses.index(min(losses)) + 1), min(losses)

    candidates = [
        BoostingParams(grid.max_trees, *pair)
        for pair in product(grid.depths, grid.learning_rates)
    ]
    return dict(
        run_concurrently(
            df.sparkSession,
            find_best_iteration,
            boosting.fit_each(train_df, feature_cols, LABEL, candidates),
        )
    )
