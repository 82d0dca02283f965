"""Out-of-time forecasting: train on earlier seasons using only pre-match features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, lit, log, when

from courtform.functions.numbers import rank_baseline_score
from courtform.models import boosting
from courtform.models.boosting import BoostedModel, BoostingParams
from courtform.models.summaries import without_summary
from courtform.operators.joins import join_lookup
from courtform.operators.leaderboards import with_leaderboard_position
from courtform.operators.sets import union_all
from courtform.schemas import SURFACES

PRE_MATCH_PARAMS = BoostingParams(trees=8, depth=3, learning_rate=0.15, input_share=1.0)

# Rank imputed for unranked players, far worse than any real rank.
_UNRANKED_FILL_VALUE = 5000
_BACKTEST_SCHEMA = (
    "test_year int, train_matches bigint, test_matches bigint, "
    "baseline_accuracy double, accuracy double, log_loss double"
)


def _log_rank(column: str) -> str:
    return f"ln(greatest(coalesce({column}, {_UNRANKED_FILL_VALUE}), 1))"


def _log_count(column: str) -> str:
    return f"log1p(greatest({column}, 0))"


# Trees split on one feature at a time, so differences between the two players are added as explicit features.
_MATCH_FEATURES = {
    "day": "unix_date(date(tourney_date))",
    **{f"on_{surface.lower()}": f"surface <=> '{surface}'" for surface in SURFACES},
    "rank_gap": f"{_log_rank('opponent_rank')} - {_log_rank('player_rank')}",
    "points_gap": f"{_log_count('player_rank_points')} - {_log_count('opponent_rank_points')}",
    "recent_wins_gap": "coalesce(results_sum_last5, 0) - coalesce(results_sum_last5_p2, 0)",
}
# Nulls are imputed with typical values, and the win rate is smoothed towards 0.5 for players with few matches.
_ENTRANT_FEATURES = (
    _log_rank("rank"),
    "rank IS NULL",
    _log_count("rank_points"),
    "rank_points IS NULL",
    "(prior_wins + 2) / (prior_wins + prior_losses + 4)",
    _log_count("prior_wins + prior_losses"),
    "coalesce(age, 25)",
    "coalesce(height, 185)",
    "hand <=> 'L'",
    _log_count("coalesce(draw_size, 32)"),
    "best_of <=> 5",
    *(f"tourney_level <=> '{level}'" for level in ("G", "M", "F")),
    *(f"surface <=> '{surface}'" for surface in SURFACES),
)


def count_rows_per_season(df: DataFrame) -> dict[int, int]:
    """Return the row count for each calendar year in the data, ordered by year."""
    return dict(sorted(df.groupBy(F.year("tourney_date")).count().collect()))


def split_by_time(
    df: DataFrame, num_test_seasons: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Return train and test DataFrames, holding out the latest ``num_test_seasons`` seasons in the data."""
    seasons = list(count_rows_per_season(df))
    if len(seasons) <= num_test_seasons:
        raise ValueError(
            f"Holding out {num_test_seasons} of {len(seasons)} seasons leaves nothing to learn from"
        )
    is_train = F.year("tourney_date") < seasons[-num_test_seasons]
    return df.filter(is_train), df.filter(~is_train)


def fit_pre_match(
    views: DataFrame, params: BoostingParams = PRE_MATCH_PARAMS
) -> BoostedModel:
    """Fit a model that predicts ``results`` from the output of ``match_datasets.pre_match_views``."""
    input_cols = [name for name in views.columns if name not in ("row_id", "results")]
    return boosting.fit(views, input_cols, "results", params, _MATCH_FEATURES)


def winner_chances(model: BoostedModel, views: DataFrame) -> DataFrame:
    """Return each match winner's predicted win probability, averaged over both players' views,
    and ``rank_credit``, the score of a baseline that picks the better-ranked player."""
    is_winner = col("results") == 1
    return (
        model.predict(views)
        .groupBy("row_id", F.year("tourney_date").alias("tourney_year"))
        .agg(
            avg(
                when(is_winner, col("probability")).otherwise(1 - col("probability"))
            ).alias("winner_chance"),
            F.max(
                when(
                    is_winner,
                    rank_baseline_score(col("player_rank"), col("opponent_rank")),
                )
            ).alias("rank_credit"),
        )
    )


def backtest(
    views: DataFrame,
    num_test_seasons: int = 3,
    params: BoostingParams = PRE_MATCH_PARAMS,
) -> DataFrame:
    """For each of the latest seasons, train on all earlier seasons and evaluate against the ranking baseline."""
    spark = views.sparkSession
    season_counts = count_rows_per_season(views)
    year = F.year("tourney_date")

    def evaluate_season(season: int) -> DataFrame:
        model = fit_pre_match(views.filter(year < season), params)
        train_matches = (
            sum(
                count
                for train_season, count in season_counts.items()
                if train_season < season
            )
            // 2
        )
        return winner_chances(model, views.filter(year == season)).agg(
            lit(season).alias("test_year"),
            lit(train_matches).cast("long").alias("train_matches"),
            F.count("*").alias("test_matches"),
            avg("rank_credit").alias("baseline_accuracy"),
            avg((col("winner_chance") > 0.5).cast("int")).alias("accuracy"),
            avg(-log("winner_chance")).alias("log_loss"),
        )

    test_years = list(season_counts)[1:][-num_test_seasons:]
    # Each fit caches nearly all rows, so run them sequentially.
    return (
        union_all(map(evaluate_season, test_years))
        if test_years
        else spark.createDataFrame([], _BACKTEST_SCHEMA)
    )


def predict_title_probabilities(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Rank the entrants of each tournament in ``test_df`` by title probability, which sums to 1 per tournament.

    Both DataFrames come from ``tournament_datasets.entrants_with_record``. A logistic regression fitted on the earlier
    tournaments in ``train_df`` scores each entrant independently, and scores are then normalised per tournament.
    """
    features = array_to_vector(
        expr(f"array({', '.join(f'double({term})' for term in _ENTRANT_FEATURES)})")
    )
    estimator = LogisticRegression(labelCol="is_winner", regParam=1e-3, tol=1e-4)
    model = without_summary(
        train_df.sparkSession,
        estimator.fit(train_df.select("is_winner", features.alias("features"))),
    )

    # The lower bound avoids division by zero when the training data contains no champions.
    score = greatest(vector_to_array(col("probability"))[1], lit(1e-12))
    scored_df = model.transform(test_df.withColumn("features", features)).select(
        "tourney_id", "player_id", "is_winner", score.alias("score")
    )
    totals_df = scored_df.groupBy("tourney_id").agg(F.sum("score").alias("total"))
    probabilities_df = join_lookup(scored_df, totals_df, "tourney_id").selectExpr(
        "tourney_id", "player_id", "is_winner", "score / total AS title_chance"
    )
    return with_leaderboard_position(
        probabilities_df,
        ["tourney_id"],
        "title_chance",
        "player_id",
        place="favourite_place",
    )
