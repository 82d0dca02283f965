"""Match-level datasets for model training on cleaned matches and inference on fixtures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    datediff,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from courtform.operators import form
from courtform.operators.cleaning import with_season
from courtform.operators.joins import as_of_join, join_lookup, is_broadcastable
from courtform.operators.rolling import as_measures
from courtform.operators.series import OrderedSeries, with_series_measures, last_rows
from courtform.operators.sides import (
    APPEARANCE_ORDER,
    SEED,
    appearances,
    assign_sides,
    mirror_column_name,
    orient,
    with_other_side,
)
from courtform.operators.tournaments import conflicting_descriptions, first_descriptions
from courtform.operators.versions import last_loaded
from courtform.schemas import (
    MATCH_KEY,
    MODEL_INPUTS,
    NUMERIC_DETAILS,
    SIDE_INPUTS,
    TOURNAMENT_DETAILS,
)
from courtform.storage.scratch import materialize

_DAYS_PER_YEAR = 365.25
_SIDE_COLUMNS = tuple(name for name in form.HISTORY_COLUMNS if name not in MATCH_KEY)
_TOURNAMENT_COLUMNS = tuple(f"{name}_t" for name in TOURNAMENT_DETAILS)
# Maps each ``labelled_matches`` column that depends on the random side assignment to its counterpart after a swap.
SIDE_SWAP_COLUMNS = {
    "player_1": "player_2",
    "player_2": "player_1",
    "winner": "results",
    **{name: f"{name}_p2" for name in _SIDE_COLUMNS},
    **{f"{name}_p2": name for name in _SIDE_COLUMNS},
}
# Maps player 2 columns of ``labelled_matches`` to the player 1 columns that they duplicate.
MIRRORED_COLUMNS = {
    f"{name}_p2": mirror_column_name(name)
    for name in _SIDE_COLUMNS
    if name not in ("results", *form.FORM_COLUMNS)
}
_PLAYER_DETAILS = tuple(f"player_{detail}" for detail in NUMERIC_DETAILS)
# Model features that are carried forward from a player's earlier matches to a fixture.
_CARRY_FORWARD_DETAILS = (
    "player_ht",
    "player_age",
    "player_rank",
    "player_rank_points",
)
_MODEL_FORM = tuple(
    statistic for statistic in form.FORM_STATS if statistic.name in SIDE_INPUTS
)
# Number of hash buckets for player ids. Bounds the size of the fixture player lookup regardless of the fixture count.
_PLAYER_GROUPS = 2**21


def with_both_forms(
    matches: DataFrame, history: DataFrame, seed: int = SEED
) -> DataFrame:
    """Assign random sides and add the ``winner`` label and both players' form (suffixed ``_p2`` for player 2).

    The window and the join are both keyed on ``row_id``, so tables bucketed by it need no
    shuffle or sort.
    """
    over_clause = "OVER (PARTITION BY row_id ORDER BY results)"
    winner_form_cols = {
        f"_winner_{name}": F.expr(f"lead({name}) {over_clause}")
        for name in form.FORM_COLUMNS
    }
    losers_df = (
        history.select("row_id", "results", *form.FORM_COLUMNS)
        .withColumns(winner_form_cols)
        .filter("results = 0")
    )
    paired_df = losers_df.selectExpr(
        "row_id",
        *winner_form_cols,
        *(f"{name} AS _loser_{name}" for name in form.FORM_COLUMNS),
    )
    # Force a sort-merge join: Spark underestimates this side from the few bytes scanned and would broadcast it too readily.
    form_df = paired_df.hint("merge")
    side_exprs = (
        f"IF(winner = {side}, _winner_{name}, _loser_{name}) AS {name}{suffix}"
        for side, suffix in enumerate(("", "_p2"))
        for name in form.FORM_COLUMNS
    )
    return (
        assign_sides(matches.join(form_df, "row_id"), seed)
        .selectExpr("*", *side_exprs)
        .drop(*form_df.columns[1:])
    )


def _with_own_tournament(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the ``_t`` columns, using the match's own values unless its tournament id has conflicting descriptions.

    Only conflicting ids are looked up. If the lookup is too large to broadcast, it is joined to the match ids first.
    """
    conflicts_df = materialize(
        conflicting_descriptions(matches).withColumnRenamed("first", "_first")
    )
    if is_broadcastable(conflicts_df):
        df = df.join(conflicts_df, "tourney_id", "left")
    else:
        details_by_row = join_lookup(
            matches.select("row_id", "tourney_id"), conflicts_df, "tourney_id", "inner"
        )
        df = df.join(details_by_row.drop("tourney_id").hint("merge"), "row_id", "left")
    detail_exprs = (
        f"CASE WHEN _first IS NOT NULL THEN _first.{name} WHEN tourney_id IS NOT NULL THEN {name} END AS {name}_t"
        for name in TOURNAMENT_DETAILS
    )
    return df.selectExpr("*", *detail_exprs).drop("_first")


def _with_tournament(
    matches: DataFrame, described: DataFrame | None, in_buckets: bool
) -> DataFrame:
    """Add the ``_t`` columns. For bucketed matches, only the id columns are shuffled for the lookup."""
    described = matches if described is None else described
    tournaments = first_descriptions(described).toDF("tourney_id", *_TOURNAMENT_COLUMNS)
    if not in_buckets:
        return join_lookup(matches, tournaments, "tourney_id")
    details_by_row = join_lookup(
        matches.select("row_id", "tourney_id"), tournaments, "tourney_id"
    )
    return matches.join(details_by_row.drop("tourney_id").hint("merge"), "row_id")


def labelled_matches(
    matches: DataFrame,
    history: DataFrame | None = None,
    described: DataFrame | None = None,
    seed: int = SEED,
    in_buckets: bool = False,
) -> DataFrame:
    """Return one row per match with random sides, the ``winner`` label and both players' history.

    Player 1's history columns have no suffix, player 2's end in ``_p2`` and the tournament's in
    ``_t``. Precomputed ``form.history`` and ``tournaments.descriptions`` for the same matches can be passed
    in. Set ``in_buckets`` if the matches are bucketed by ``row_id``. Only the form columns are read from
    ``history``; all other history columns are derived from the match row, oriented to each player.
    """
    history = form.history(matches) if history is None else history
    if described is None and not in_buckets:
        enriched_df = _with_own_tournament(
            with_both_forms(matches, history, seed), matches
        )
    else:
        enriched_df = with_both_forms(
            _with_tournament(matches, described, in_buckets), history, seed
        )

    def build_p2_expr(name: str) -> str:
        if name in form.FORM_COLUMNS:
            return f"{name}_p2"
        return f"{'1 - results' if name == 'results' else mirror_column_name(name)} AS {name}_p2"

    return orient(enriched_df, 1 - col("winner")).selectExpr(
        "row_id",
        *MATCH_KEY,
        "player_1",
        "player_2",
        "winner",
        *_SIDE_COLUMNS,
        *map(build_p2_expr, _SIDE_COLUMNS),
        *_TOURNAMENT_COLUMNS,
    )


def pre_match_views(matches: DataFrame) -> DataFrame:
    """Return one row per match and player, with the ``results`` label and pre-match features only.

    Matches are deduplicated by match key, because a duplicate would leak its result into the form columns.
    """
    player_series = OrderedSeries(appearances(matches), ["player_id"], APPEARANCE_ORDER)
    appearances_df = player_series.measure(
        appearances(last_loaded(matches)), as_measures(form.FORM_STATS)
    )
    # Shuffle each row with only its own player's details; the opponent's come from the match's other row.
    shared_cols = [
        "row_id",
        "results",
        "tourney_date",
        "surface",
        "draw_size",
        "best_of",
    ]
    player_cols = [*_PLAYER_DETAILS, *form.FORM_COLUMNS]
    return with_other_side(
        appearances_df.select(*shared_cols, *player_cols), player_cols
    ).selectExpr(
        *shared_cols,
        *_PLAYER_DETAILS,
        *(f"{name}_p2 AS {mirror_column_name(name)}" for name in _PLAYER_DETAILS),
        *form.FORM_COLUMNS,
        *(f"{name}_p2" for name in form.FORM_COLUMNS),
    )


def _prune_to_lookback(
    appearances_df: DataFrame, fixture_players: DataFrame, lookback: int
) -> DataFrame:
    """Prune appearances to those that could be among a player's last ``lookback`` before one of their fixtures.

    Keeps the last ``lookback`` rows before a player's first fixture, and up to that many per date from then on.
    The cutoff is the earliest fixture date in the player's hash bucket. This may keep a few extra rows, but
    the lookup can always be broadcast, so full player histories are never shuffled.
    """
    hash_bucket = pmod(
        xxhash64(col("player_id").cast("long")), lit(_PLAYER_GROUPS)
    ).alias("_group")
    cutoff_dates = fixture_players.groupBy(hash_bucket).agg(
        F.min("tourney_date").alias("_drawn_from")
    )
    period = F.expr("IF(tourney_date < _drawn_from, NULL, tourney_date)")
    candidates_df = (
        appearances_df.select("*", hash_bucket)
        .join(broadcast(cutoff_dates), "_group")
        .withColumn("_period", period)
    )
    return last_rows(
        candidates_df, ["player_id", "_period"], APPEARANCE_ORDER, lookback
    ).select(*appearances_df.columns)


def _player_states(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """Return structs ``one`` and ``two`` per fixture, holding each player's state after their latest prior match."""
    form_measures = {
        statistic.name: statistic.as_outlook() for statistic in _MODEL_FORM
    }
    fixture_players = fixtures.select(
        "fixture_id",
        "tourney_date",
        posexplode(array("player_1", "player_2")).alias("slot", "player_id"),
    )
    source_cols = dict.fromkeys(statistic.column for statistic in _MODEL_FORM)
    appearances_df = appearances(matches).select(
        "player_id",
        "row_id",
        *MATCH_KEY,
        "results",
        *_CARRY_FORWARD_DETAILS,
        *source_cols,
    )
    pruned_df = materialize(
        _prune_to_lookback(
            appearances_df,
            fixture_players,
            1 + max(measure.reach for measure in form_measures.values()),
        )
    )
    states_df = as_of_join(
        fixture_players,
        with_series_measures(pruned_df, ["player_id"], APPEARANCE_ORDER, form_measures),
        by=["player_id"],
        time="tourney_date",
        state=struct(
            *map(F.expr, APPEARANCE_ORDER), *_CARRY_FORWARD_DETAILS, *form_measures
        ),
        row_key="fixture_id",
        strict=True,
    )
    age_at_fixture = (
        col("state.player_age")
        + datediff("tourney_date", "state.tourney_date") / _DAYS_PER_YEAR
    )
    state = col("state").withField("player_age", age_at_fixture)
    return states_df.groupBy("fixture_id").agg(
        F.max(when(col("slot") == 0, state)).alias("one"),
        F.max(when(col("slot") == 1, state)).alias("two"),
    )


def _side_inputs(own: str, other: str) -> dict[str, str]:
    """Build the SQL expressions for one side's features, given the names of both players' state structs."""
    return (
        dict.fromkeys(SIDE_INPUTS, "double(NULL)")
        | {name: name for name in ("draw_size", "tourney_year", "best_of")}
        | {name: f"{own}.{name}" for name in _CARRY_FORWARD_DETAILS}
        | {
            mirror_column_name(name): f"{other}.{name}"
            for name in _CARRY_FORWARD_DETAILS
        }
        | {statistic.name: f"{own}.{statistic.name}" for statistic in _MODEL_FORM}
    )


def fixture_inputs(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """Build model features for each fixture that has both players, using their matches before the fixture date.

    Ages are adjusted to the fixture date. Seeds and match duration are not yet known and remain null.
    """
    valid_fixtures = with_season(fixtures).dropna(subset=["player_1", "player_2"])
    feature_exprs = (
        _side_inputs("one", "two")
        | {f"{name}_p2": expr for name, expr in _side_inputs("two", "one").items()}
        | {"draw_size_t": "draw_size", "tourney_year_t": "tourney_year"}
    )
    return valid_fixtures.join(
        _player_states(valid_fixtures, matches), "fixture_id"
    ).selectExpr(
        "fixture_id",
        *(f"{feature_exprs.get(name, name)} AS {name}" for name in MODEL_INPUTS),
    )
