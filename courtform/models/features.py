"""Feature selection and train/test splitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import when
from pyspark.sql.types import DateType, NumericType, TimestampType

from courtform.functions.hashing import draw_is_below, seeded_hash
from courtform.operators.selection import lowest_fraction_predicate
from courtform.operators.sides import SEED

LABEL = "winner"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TEST_SHARE = 0.2

# Column name substrings that identify IDs, either player's serve statistics and the match outcome.
_EXCLUDED_NAME_PARTS = ("_id", "p_", "o_", "results")


def columns_by_kind(df: DataFrame) -> dict[str, list[str]]:
    """Group column names by data type into ``number``, ``date`` and ``text``."""
    columns_by_type: dict[str, list[str]] = {"number": [], "date": [], "text": []}
    for field in df.schema:
        if isinstance(field.dataType, NumericType):
            columns_by_type["number"].append(field.name)
        else:
            columns_by_type[
                (
                    "date"
                    if isinstance(field.dataType, (DateType, TimestampType))
                    else "text"
                )
            ].append(field.name)
    return columns_by_type


def is_identifier(column: str) -> bool:
    """Return whether the column is an identifier, which a model could only memorise."""
    return "_id" in column or column in ("player_1", "player_2")


def is_pre_match_column(column: str) -> bool:
    """Return whether the column is known before the match, unlike its duration, serve statistics and outcome."""
    name = column.removesuffix("_p2")
    return "_last" in name or not (
        name in ("minutes", "results", "score", LABEL) or name.startswith(("p_", "o_"))
    )


def select_inputs(df: DataFrame, policy: str = "standard") -> list[str]:
    """Return the numeric feature columns of a match-level DataFrame, in schema order.

    * ``standard`` filters by name substring and yields the inputs sent in scoring requests. It keeps the
      player IDs and the match duration, and drops all rolling serve statistics.
    * ``pre_match`` keeps exactly the columns known before the match, excluding IDs.
    """
    numeric_cols = [name for name in columns_by_kind(df)["number"] if name != LABEL]
    if policy == "standard":
        return [
            name
            for name in numeric_cols
            if not any(substring in name for substring in _EXCLUDED_NAME_PARTS)
        ]
    if policy == "pre_match":
        return [
            name
            for name in numeric_cols
            if is_pre_match_column(name) and not is_identifier(name)
        ]
    raise ValueError(f"Unknown input policy {policy!r}; choose standard or pre_match")


def feature_table(dataset: DataFrame, policy: str = "standard") -> DataFrame:
    """Select ``row_id``, the label and the feature columns from the match-level dataset."""
    return dataset.select("row_id", LABEL, *select_inputs(dataset, policy))


def with_split(
    df: DataFrame,
    keys: Sequence[str] = ("row_id",),
    test_share: float = TEST_SHARE,
    validation_share: float = 0.0,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` from a deterministic hash of the keys. Requires no shuffle and does not stratify by label."""
    split = when(draw_is_below(keys, "split", seed, test_share), TEST)
    if validation_share:
        split = split.when(
            draw_is_below(keys, "split", seed, test_share + validation_share),
            VALIDATION,
        )
    return df.withColumn("split", split.otherwise(TRAIN))


def with_exact_split(
    df: DataFrame,
    keys: Sequence[str] = ("row_id",),
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` with exactly ``ceil(test_share * n)`` test rows. The keys must be unique and cheap to read.

    Uses the same hash as ``with_split``, so the two differ only for the few rows between their thresholds.
    """
    is_test = lowest_fraction_predicate(
        df, seeded_hash(keys, "split", seed), test_share
    )
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))
