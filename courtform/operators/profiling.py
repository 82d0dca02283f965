"""Data profiling: null counts, distributions, distinct counts and min/max values."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    format_string,
    inline_outer,
    lit,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType

from courtform.functions.arrays import string_array_literal
from courtform.functions.dates import format_date
from courtform.functions.numbers import percent
from courtform.operators import cleaning, players
from courtform.operators.quantiles import sketch_brackets, summarise
from courtform.operators.sets import literal_table, union_all
from courtform.schemas import SIDES

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
MAX_NULL_PCT = 50

# A KLL sketch of this size has a normalized rank standard error of about 0.1%.
_QUANTILE_SKETCH_SIZE = 1000
# Distinct counts are exact up to 2**14 and have a standard error of 0.8% above that.
_SKETCH_SIZE_LOG2 = 14
# Number of tasks that partially merge each season's sketches before the final merge.
_SKETCH_MERGE_WIDTH = 64


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    measures: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate all given columns in a single pass, returning one row per group and ``column_name``.

    Each measure is a SQL aggregate expression with ``{}`` as the column placeholder.
    """

    def build_summary_sql(column: str) -> str:
        fields = (
            f"{template.format(f'`{column}`')} AS {name}"
            for name, template in measures.items()
        )
        return f"struct('{column}' AS column_name, {', '.join(fields)})"

    summaries = expr(f"array({', '.join(map(build_summary_sql, columns))})")
    return (
        df.groupBy(*by)
        .agg(summaries.alias("summaries"))
        .select(*by, inline_outer("summaries"))
    )


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def _with_null_pct(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn(
        "null_pct", percent(col("null_count"), col("row_count"))
    )


def null_profile(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return the null count and percentage for each column, optionally per group."""
    measures = {"row_count": "count(*)", "null_count": "count(*) - count({})"}
    return _with_null_pct(aggregate_per_column(df, columns or df.columns, measures, by))


def null_profile_by_stage(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the matches' null profile at each stage: ``raw``, ``clean`` and ``filled`` (heights imputed).

    The wide table is scanned once and never shuffled: the effect of imputation is counted per player name.
    """
    stages = expr(
        "explode(IF(is_clean, array('raw', 'clean', 'filled'), array('raw'))) AS stage"
    )
    flagged = cleaning.with_season(raw_df).withColumn(
        "is_clean", cleaning.cleaning_outcome() == cleaning.OUTCOME_KEPT
    )
    counts = null_profile(flagged, columns, ["is_clean"]).select(
        stages, "column_name", "row_count", "null_count"
    )

    # This DataFrame has a row for every stage and column, so a stage without matches is still reported.
    imputable = (
        players.attribute_gaps(cleaning.clean(raw_df))
        .filter(col("fill_value").isNotNull())
        .agg(
            *(F.sum(f"missing_as_{side}").alias(side) for side in SIDES),
            lit(True).alias("is_clean"),
        )
        .withColumn("column_name", explode(string_array_literal(columns)))
        .select("*", stages)
    )
    n_imputed = expr(
        "IF(stage = 'filled', map('winner_ht', winner, 'loser_ht', loser)[column_name], 0)"
    )
    adjustments = imputable.select(
        "stage",
        "column_name",
        lit(0).alias("row_count"),
        (-coalesce(n_imputed, lit(0))).alias("null_count"),
    )
    return _with_null_pct(
        union_all([counts, adjustments])
        .groupBy("stage", "column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("null_count").alias("null_count"),
        )
    )


def with_kept_flag(profile: DataFrame, max_null_pct: float = MAX_NULL_PCT) -> DataFrame:
    """Add ``kept`` to a null profile: false for columns that are more than ``max_null_pct`` null."""
    return profile.withColumn(
        "kept", col("null_count") * 100 <= col("row_count") * max_null_pct
    )


def without_sparse_columns(
    df: DataFrame, max_null_pct: float = MAX_NULL_PCT, profile: DataFrame | None = None
) -> DataFrame:
    """Drop columns that are more than ``max_null_pct`` null. Pass ``profile`` to reuse an existing null profile."""
    flagged = with_kept_flag(
        null_profile(df) if profile is None else profile, max_null_pct
    )
    return df.drop(
        *(
            name
            for (name,) in flagged.filter(~col("kept")).select("column_name").collect()
        )
    )


def describe(
    df: DataFrame,
    quantiles: Mapping[str, float] = QUARTILES,
    few_values: Collection[str] = (),
) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact interpolated quantiles of each numeric column.

    Dates are converted to days since 1970-01-01 and have no stddev. Nulls and NaN are ignored. Spark's
    exact ``percentile`` would hold a whole column in one task, so ``operators.quantiles`` is used instead.
    Low-cardinality columns listed in ``few_values`` skip the sketch, which avoids scanning them twice.
    """
    date_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DateType)
    ]
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    cast_exprs = [f"double(unix_date(`{name}`)) AS `{name}`" for name in date_cols]
    cast_exprs += [
        f"nanvl(double(`{name}`), NULL) AS `{name}`" for name in numeric_cols
    ]
    numeric_df = df.selectExpr(*cast_exprs)
    probabilities = list(quantiles.values())
    brackets = sketch_brackets(
        numeric_df,
        [name for name in numeric_cols if name not in few_values],
        probabilities,
    )
    summaries = summarise(numeric_df, probabilities, brackets) if cast_exprs else {}
    stat_names = ["mean", "std", "min_value", *quantiles, "max_value"]

    def build_summary_row(name: str) -> dict:
        if not (stats := summaries.get(name)):
            return {"column_name": name, "value_count": 0}
        values = [
            stats.mean,
            stats.std if name in numeric_cols else None,
            stats.lowest,
            *stats.quantiles,
            stats.highest,
        ]
        return {
            "column_name": name,
            "value_count": stats.count,
            **dict(zip(stat_names, values)),
        }

    schema = ", ".join(
        [
            "column_name string",
            "value_count long",
            *(f"`{name}` double" for name in stat_names),
        ]
    )
    return literal_table(
        df.sparkSession, map(build_summary_row, date_cols + numeric_cols), schema
    )


def describe_approx(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute exact counts, mean, min and max plus approximate quantiles in one pass with bounded memory."""

    def build_quantile_sql(probability: float) -> str:
        sketch = f"kll_sketch_agg_double(double({{0}}), {_QUANTILE_SKETCH_SIZE})"
        return f"IF(count({{0}}) > 0, kll_sketch_get_quantile_double({sketch}, {probability}D), NULL)"

    measures = {
        "row_count": "count(*)",
        "value_count": "count({})",
        "mean": "avg(double({}))",
        "min_value": "double(min({}))",
        **{
            name: build_quantile_sql(probability)
            for name, probability in quantiles.items()
        },
        "max_value": "double(max({}))",
    }
    return aggregate_per_column(df, columns, measures, by)


def distinct_counts_approx(matches: DataFrame) -> DataFrame:
    """Count matches and estimate distinct players and tournaments, per season and overall (period ``all``).

    Theta sketches are used because their estimate depends only on the set of values, not on order.
    """

    def build_sketch(column: str) -> Column:
        return theta_sketch_agg(xxhash64(column), _SKETCH_SIZE_LOG2)

    def estimate_distinct(column: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(column, _SKETCH_SIZE_LOG2)).alias(
            column
        )

    partial_sketches = (
        matches.withColumn("spread", spark_partition_id() % _SKETCH_MERGE_WIDTH)
        .groupBy("tourney_year", "spread")
        .agg(
            count("*").alias("row_count"),
            theta_union(
                build_sketch("winner_id"), build_sketch("loser_id"), _SKETCH_SIZE_LOG2
            ).alias("players"),
            build_sketch("tourney_id").alias("tournaments"),
        )
    )
    return (
        partial_sketches.withColumn(
            "period", explode(array(format_string("%04d", "tourney_year"), lit("all")))
        )
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            estimate_distinct("players"),
            estimate_distinct("tournaments"),
        )
    )


def oldest_and_newest_matches(matches: DataFrame) -> DataFrame:
    """Return the earliest and latest match by date, breaking ties by the lowest ``row_id`` (loaded first)."""
    epoch_day = unix_date("tourney_date")

    def first_by(sort_key: Column) -> Column:
        return F.min(
            struct(
                sort_key.alias("precedence"),
                "row_id",
                "tourney_date",
                "winner_name",
                "loser_name",
            )
        )

    return (
        matches.agg(
            first_by(epoch_day).alias("oldest"), first_by(-epoch_day).alias("newest")
        )
        .unpivot([], None, "boundary", "found")
        .filter(col("found").isNotNull())
        .select(
            "boundary",
            "found.row_id",
            format_date("found.tourney_date").alias("match_date"),
            "found.winner_name",
            "found.loser_name",
        )
    )
