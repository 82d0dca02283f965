"""Weekly ranking lists: leaders, streaks at number 1, calendar gaps and ranks at match time.

All functions expect ``ranking_date`` to be a date column. Each circuit has its own ranking lists.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    lit,
    size,
    struct,
    unix_date,
    when,
    year,
)

from courtform.functions.dates import format_date, mondays_between
from courtform.functions.numbers import to_indicator
from courtform.operators.joins import as_of_join, join_lookup
from courtform.operators.leaderboards import with_leaderboard_position
from courtform.operators.series import (
    CumulativeMeasure,
    OrderedSeries,
    first_rows,
    lag_measure,
)
from courtform.operators.sides import appearances

_RANKING_LIST_KEY = ("circuit_id", "ranking_date")


def with_names(rankings: DataFrame, player_names: DataFrame) -> DataFrame:
    """Left join ``player_name`` by player id. Ids with several name rows fan out; unmatched ids get null."""
    joined = join_lookup(
        rankings, player_names.withColumnRenamed("player_id", "player"), "player"
    )
    return joined.select(*rankings.columns, "player_name")


def filter_by_rank(rankings: DataFrame, rank: int = 1) -> DataFrame:
    """Return the rows with the given rank, including ties and duplicates."""
    return rankings.filter(col("rank") == rank)


def first_and_last_leaders(rankings: DataFrame) -> DataFrame:
    """Return the top-ranked player on each circuit's earliest and latest list, breaking ties by lowest id."""
    epoch_day = unix_date("ranking_date")

    def find_leader(boundary: str, sort_key: Column) -> Column:
        entry = struct(sort_key.alias("precedence"), "rank", "player", "ranking_date")
        return F.min(entry).withField("boundary", lit(boundary))

    return (
        rankings.groupBy("circuit_id")
        .agg(
            array(
                find_leader("oldest", epoch_day), find_leader("newest", -epoch_day)
            ).alias("leaders")
        )
        .select("circuit_id", inline("leaders"))
        .select(
            "circuit_id",
            "boundary",
            format_date("ranking_date").alias("list_date"),
            "rank",
            "player",
        )
    )


def weeks_at_top(rankings: DataFrame, player_names: DataFrame) -> DataFrame:
    """Count rank 1 rows per circuit and player name, with leaderboard position. Unnamed players are excluded."""
    per_player = filter_by_rank(rankings).groupBy("circuit_id", "player").count()
    per_name = (
        with_names(per_player, player_names)
        .filter(col("player_name").isNotNull())
        .groupBy("circuit_id", "player_name")
        .agg(F.sum("count").alias("weeks"))
    )
    return with_leaderboard_position(per_name, ["circuit_id"], "weeks", "player_name")


def number_one_streaks(
    rankings: DataFrame, player_names: DataFrame | None = None
) -> DataFrame:
    """Group each circuit's consecutive rank 1 rows for the same player into sequentially numbered streaks.

    Players are identified by id, or by name if ``player_names`` (one name per id) is given; a row with a null
    name then forms its own streak. Only a change of player ends a streak: missing weeks do not.
    """
    top_ranked = filter_by_rank(rankings)
    series = OrderedSeries(top_ranked, ["circuit_id"], ["ranking_date", "player"])
    entries = top_ranked.groupBy(*_RANKING_LIST_KEY, "player").count()
    player_col = "player"
    if player_names is not None:
        entries = with_names(entries, player_names)
        player_col = "player_name"

    entries = series.measure(entries, {"predecessor": lag_measure(player_col)})
    is_streak_start = 1 - to_indicator(col(player_col) == col("predecessor"))
    return (
        series.measure(entries, {"reign_no": CumulativeMeasure(F.sum, is_streak_start)})
        .groupBy(
            "circuit_id", col("reign_no").cast("int").alias("reign_no"), player_col
        )
        .agg(
            F.min("ranking_date").alias("first_date"),
            F.max("ranking_date").alias("last_date"),
            F.sum("count").alias("weeks"),
            F.max(when(is_streak_start == 1, col("predecessor"))).alias(
                f"previous_{player_col}"
            ),
        )
    )


def longest_streaks(rankings: DataFrame, player_names: DataFrame) -> DataFrame:
    """Return the longest number 1 streak, streak count and leaderboard position per circuit and player name."""
    per_name = (
        number_one_streaks(rankings, player_names)
        .filter(col("player_name").isNotNull())
        .groupBy("circuit_id", "player_name")
        .agg(F.max("weeks").alias("longest_streak"), count("*").alias("streaks"))
    )
    return with_leaderboard_position(
        per_name, ["circuit_id"], "longest_streak", "player_name"
    )


def missing_mondays() -> Column:
    """Return an aggregate expression for the Mondays missing between a group's first and last ranking date.

    Expects one row per ranking list, so that group size is bounded by the date range.
    """
    return array_except(
        mondays_between(F.min("ranking_date"), F.max("ranking_date")),
        collect_set("ranking_date"),
    )


def missing_weeks(rankings: DataFrame) -> DataFrame:
    """Return one row per circuit and Monday without a ranking list, with the circuit's total missing count."""
    return (
        rankings.select(*_RANKING_LIST_KEY)
        .distinct()
        .groupBy("circuit_id")
        .agg(missing_mondays().alias("missing"))
        .select(
            "circuit_id",
            explode("missing").alias("missing_date"),
            size("missing").cast("long").alias("missing_total"),
        )
    )


def _best_entry_sort_fields() -> list[Column]:
    """Return struct fields whose maximum is a player's best entry: lowest rank, then most points."""
    return [(-col("rank").cast("long")).alias("merit"), col("points"), col("rank")]


def fill_gaps(rankings: DataFrame) -> DataFrame:
    """Forward-fill ranking lists to every Monday in each circuit's date range, keeping each player's best entry."""
    next_date = lead("ranking_date").over(
        Window.partitionBy("circuit_id").orderBy("ranking_date")
    )
    valid_until = coalesce(date_sub(next_date, 1), "ranking_date")
    calendar = (
        rankings.select(*_RANKING_LIST_KEY)
        .distinct()
        .withColumn("until", valid_until)
        .select(
            *_RANKING_LIST_KEY,
            explode(mondays_between(col("ranking_date"), col("until"))).alias(
                "week_date"
            ),
        )
    )
    entries = rankings.groupBy(*_RANKING_LIST_KEY, "player").agg(
        F.max(struct(*_best_entry_sort_fields())).alias("best")
    )
    return join_lookup(entries, calendar, _RANKING_LIST_KEY, "inner").select(
        "circuit_id",
        "week_date",
        "player",
        "best.rank",
        "best.points",
        col("ranking_date").alias("source_date"),
        (col("ranking_date") < col("week_date")).alias("carried"),
    )


def year_end_top(rankings: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` players, ordered by rank and then id, on each circuit's last list of every year."""
    year_end_dates = rankings.groupBy(
        "circuit_id", year("ranking_date").alias("ranking_year")
    ).agg(F.max("ranking_date").alias("ranking_date"))
    entries = (
        join_lookup(rankings, year_end_dates, _RANKING_LIST_KEY, "inner")
        .groupBy(*_RANKING_LIST_KEY, "ranking_year", "player")
        .agg(F.min("rank").alias("rank"))
    )
    top_n = first_rows(
        entries, ["circuit_id", "ranking_year"], ["rank", "player"], n, numbered="place"
    )
    return top_n.select(
        "circuit_id", "ranking_year", "place", "ranking_date", "rank", "player"
    )


def ranks_at_matches(matches: DataFrame, rankings: DataFrame) -> DataFrame:
    """For both players in each match, look up the best entry on their latest list as of the tournament date."""
    player_matches = appearances(matches).select(
        "row_id",
        "results",
        "player_id",
        col("player_rank").alias("stated_rank"),
        "tourney_date",
    )
    joined = as_of_join(
        player_matches,
        rankings.withColumns(
            {"player_id": col("player"), "tourney_date": col("ranking_date")}
        ),
        by=["player_id"],
        time="tourney_date",
        state=struct("ranking_date", *_best_entry_sort_fields()),
        row_key="row_id",
        strict=False,
    )
    return joined.select(
        "row_id",
        "results",
        "player_id",
        "stated_rank",
        "state.ranking_date",
        datediff("tourney_date", "state.ranking_date").alias("days_old"),
        col("state.rank").alias("listed_rank"),
        col("state.points").alias("listed_points"),
        coalesce("stated_rank", "state.rank").alias("filled_rank"),
    )
