"""End-to-end pipeline that trains and publishes a model from a directory of match files and scores every match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from courtform.models import features
from courtform.models.boosting import (
    FULL_PARAMS_WITH_FLAGS,
    BoostedModel,
    BoostingParams,
)
from courtform.models.evaluation import chance_of_label
from courtform.models.features import LABEL
from courtform.operators.series import with_series_measures, position
from courtform.plans.feed.preparation import save_match_stages
from courtform.plans.reports import write_examples
from courtform.plans.training.champion import (
    fit_on_train_rows,
    load_champion,
    promote_with_metrics,
)
from courtform.schemas import MATCH_KEY
from courtform.storage.tables import write_table

# Maps each output column to (source column if player 1 won, source column if player 2 won).
_COLUMNS_BY_OUTCOME = {
    "winner_id": ("player_1", "player_2"),
    "loser_id": ("player_2", "player_1"),
    "winner_rank": ("player_rank", "opponent_rank"),
    "loser_rank": ("opponent_rank", "player_rank"),
}


def winner_chances(model: BoostedModel, examples: DataFrame) -> DataFrame:
    """Return the predicted win probability of each match's actual winner. ``copy_no`` disambiguates duplicate match keys."""
    predictions = model.predict(examples).select(
        "row_id",
        *MATCH_KEY,
        *(
            expr(f"IF({LABEL} = 0, {if_p1_won}, {if_p2_won}) AS {name}")
            for name, (if_p1_won, if_p2_won) in _COLUMNS_BY_OUTCOME.items()
        ),
        "split",
        chance_of_label().alias("winner_chance"),
    )
    numbered_df = with_series_measures(
        predictions,
        MATCH_KEY,
        [*_COLUMNS_BY_OUTCOME, "row_id"],
        {"copy_no": position()},
    )
    return numbered_df.select(
        *MATCH_KEY,
        col("copy_no").cast("int"),
        *_COLUMNS_BY_OUTCOME,
        "split",
        "winner_chance",
    )


def publish_from_files(
    spark: SparkSession,
    files_dir: str,
    output_dir: str,
    params: BoostingParams = FULL_PARAMS_WITH_FLAGS,
    ignore_case: bool = False,
) -> DataFrame:
    """Build the match-level table, train with an exact 80/20 split, and publish the model as the champion.

    In addition to the stage tables, writes ``training_examples``, ``label_balance``, ``training_metrics`` and
    the returned ``winner_chances`` to ``output_dir``. The latter is scored with the model reloaded by its champion alias.
    Stages completed by a previous run on the same files are reused.
    """
    dataset = save_match_stages(spark, files_dir, output_dir, ignore_case)[
        "match_dataset"
    ]
    features_df = dataset.select(
        "row_id", "tourney_id", "tourney_date", LABEL, *features.select_inputs(dataset)
    )
    examples, _ = write_examples(features.with_exact_split(features_df), output_dir)
    model = fit_on_train_rows(examples, params)
    promote_with_metrics(model, model.predict(examples), output_dir)
    return write_table(
        winner_chances(load_champion(spark, output_dir), examples),
        f"{output_dir}/winner_chances",
    )
