"""Jobs that build training and inference datasets."""

from pyspark.sql import DataFrame, SparkSession

from courtform.models import features
from courtform.models.evaluation import label_balance
from courtform.operators import (
    form,
    match_datasets,
    repeated_columns,
    sides,
    tournament_datasets,
)
from courtform.operators.sets import literal_table
from courtform.plans.inputs import (
    load_clean_results,
    match_layout,
    load_saved_stage,
    get_stage_path,
)
from courtform.plans.reports import write_examples, write_with_null_report
from courtform.schemas import MATCH_KEY
from courtform.sources.input_tables import load
from courtform.storage.buckets import read_bucket_layout
from courtform.storage.scratch import materialize, resolve_output_folder
from courtform.storage.tables import export_csv, write_table


def assign_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomise each match's sides with a fixed seed, so that column order does not leak the label."""
    labelled = sides.assign_sides(load_clean_results(spark, data_dir))
    return labelled.select("row_id", *MATCH_KEY, "player_1", "player_2", features.LABEL)


def holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deterministically hold out about 20% of labelled matches for testing, and write each split's label balance."""
    labelled = sides.assign_sides(load_clean_results(spark, data_dir))
    split_df = features.with_split(
        labelled.select("row_id", "tourney_year", features.LABEL)
    )
    write_table(
        label_balance(split_df),
        f"{resolve_output_folder(spark, output_dir)}/label_balance",
    )
    return split_df


def exact_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of labelled matches (rounded up) for testing, without a global sort."""
    labelled = sides.assign_sides(load_clean_results(spark, data_dir))
    return features.with_exact_split(
        labelled.select("row_id", "tourney_year", features.LABEL)
    )


def paired_player_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write clean matches and player history bucketed by match, then join both players' form without a shuffle.

    Saved stages already referenced by ``data_dir`` are reused as is.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    clean_path = (
        get_stage_path(data_dir, "clean_matches") or f"{output_dir}/clean_matches"
    )
    matches, history = (
        load_saved_stage(spark, data_dir, stage)
        for stage in ("clean_matches", "player_history")
    )
    if matches is None:
        matches = write_table(
            load_clean_results(spark, data_dir), clean_path, layout=match_layout(spark)
        )
    if history is None:
        history_layout = match_layout(spark, like=clean_path, then_by=["results"])
        history = form.history(
            matches, in_buckets=bool(read_bucket_layout(spark, clean_path))
        )
        history = write_table(
            history, f"{output_dir}/player_history", layout=history_layout
        )
    form_cols = [*form.FORM_COLUMNS, *(f"{name}_p2" for name in form.FORM_COLUMNS)]
    paired = match_datasets.with_both_forms(matches, history)
    return paired.select(
        "row_id", *MATCH_KEY, "player_1", "player_2", features.LABEL, *form_cols
    )


def match_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match-level training table: random sides, the label, and both players' history and form."""
    if (saved := load_saved_stage(spark, data_dir, "match_dataset")) is not None:
        return saved
    clean_path = get_stage_path(data_dir, "clean_matches")
    return match_datasets.labelled_matches(
        load_clean_results(spark, data_dir),
        load_saved_stage(spark, data_dir, "player_history"),
        in_buckets=bool(clean_path and read_bucket_layout(spark, clean_path)),
    )


def drop_repeated_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the match-level table without duplicate columns, and report which columns were dropped.

    A column is dropped only if it equals an earlier column in every row, regardless of side assignment.
    """
    dataset = load_saved_stage(spark, data_dir, "match_dataset")
    if dataset is None:
        dataset = materialize(match_dataset(spark, data_dir))
    candidate_map = repeated_columns.find_canonical_columns(dataset.drop("row_id"))
    canonical_map = repeated_columns.filter_swap_invariant(
        candidate_map, match_datasets.SIDE_SWAP_COLUMNS
    )
    unique_cols = [name for name in canonical_map if canonical_map[name] == name]
    write_table(
        dataset.select("row_id", *unique_cols),
        f"{resolve_output_folder(spark, output_dir)}/lean_match_dataset",
    )
    report = (
        {
            "column_name": name,
            "position": position,
            "same_as": None if name in unique_cols else canonical_name,
            "kept": name in unique_cols,
        }
        for position, (name, canonical_name) in enumerate(
            canonical_map.items(), start=1
        )
    )
    return literal_table(
        spark, report, "column_name string, position int, same_as string, kept boolean"
    )


def model_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the match-level table to the label and the match model's 39 numeric features."""
    return features.feature_table(match_dataset(spark, data_dir))


def training_table_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the split feature table and report each split's size, label balance and nulls without a second scan.

    Large differences between splits in any of these metrics would make the test accuracy misleading.
    """
    examples = features.with_split(model_feature_table(spark, data_dir))
    _, counts = write_examples(examples, resolve_output_folder(spark, output_dir))
    join_keys = ["split", "row_count"]
    return (
        counts.shape()
        .join(counts.label_balance(), join_keys)
        .join(counts.null_profile(), join_keys)
    )


def pre_match_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a leakage-free training table with both sides of each match, using only pre-match information."""
    return match_datasets.pre_match_views(load_clean_results(spark, data_dir))


def upcoming_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match model's features for upcoming matches from each player's prior results."""
    return match_datasets.fixture_inputs(
        load(spark, data_dir, "upcoming_matches"), load_clean_results(spark, data_dir)
    )


def tournament_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tournament-level training table keyed by player name, its null profile and a CSV rounded to two decimals."""
    path = f"{resolve_output_folder(spark, output_dir)}/tournament_dataset"
    saved = write_with_null_report(
        tournament_datasets.entrants_with_form(load_clean_results(spark, data_dir)),
        path,
    )
    export_csv(tournament_datasets.round_measures(saved), f"{path}_csv")
    return saved


def entrant_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a tournament-level table keyed by player id, with exactly one row per entrant."""
    return tournament_datasets.entrants_with_record(load_clean_results(spark, data_dir))
