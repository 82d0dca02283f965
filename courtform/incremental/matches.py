"""Incremental maintenance of the current matches table and the rolling form derived from it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from courtform.operators import cleaning, form, versions
from courtform.operators.rolling import with_rolling
from courtform.operators.sides import APPEARANCE_ORDER, appearances
from courtform.schemas import MATCH_KEY
from courtform.storage.scratch import materialize
from courtform.storage.store import TableChange, TableStore, collect_partition_ids

MATCHES, HISTORY = "matches", "history_by_season"

# Current matches have unique keys, so they need no row id to break ties.
_ORDER_COLUMNS = APPEARANCE_ORDER[:-1]
_MEASURE_COLUMNS = tuple(
    dict.fromkeys(statistic.column for statistic in form.FORM_STATS)
)
# A season is a small fraction of the table, so each of its partitions combines this many buckets.
_BUCKETS_PER_SEASON_PARTITION = 16
# With more partitions per season, writing one file per task and partition would produce small files.
_MAX_DIRECT_WRITE_PARTITIONS = 4
# Partition id = bucket group * multiplier + year.
_PARTITION_ID_MULTIPLIER = 10_000
_PLAYER_SEASON_KEY = ["player_id", "tourney_year"]


def _partition_id(store: TableStore, key: str, year: Column) -> Column:
    return (
        floor(store.bucket(key) / _BUCKETS_PER_SEASON_PARTITION)
        * _PARTITION_ID_MULTIPLIER
        + year
    )


def _match_partition_id(store: TableStore) -> Column:
    """Return a match's partition id. New results fall in one season, and each tournament in one of its partitions."""
    return _partition_id(store, "tourney_id", F.year("tourney_date"))


def _history_partition_id(store: TableStore) -> Column:
    return _partition_id(store, "player_id", col("tourney_year"))


def _can_skip_repartition(store: TableStore) -> bool:
    """Check whether rows already shuffled by a join or window can be written without repartitioning."""
    return store.buckets <= _MAX_DIRECT_WRITE_PARTITIONS * _BUCKETS_PER_SEASON_PARTITION


def init_matches_table(store: TableStore, raw_matches: DataFrame) -> None:
    """Create the current matches table from an initial load if it does not exist."""
    if MATCHES not in store:
        store.commit(
            {
                MATCHES: TableChange(
                    versions.current_rows(raw_matches), _match_partition_id(store)
                )
            }
        )


def _eligible_appearances(matches: DataFrame) -> DataFrame:
    return appearances(cleaning.clean(matches)).select(
        *MATCH_KEY, *_PLAYER_SEASON_KEY, *_MEASURE_COLUMNS
    )


def _with_rolling_form(player_appearances: DataFrame) -> DataFrame:
    return with_rolling(player_appearances, form.FORM_STATS, order_by=_ORDER_COLUMNS)


def init_history_table(store: TableStore) -> None:
    """Create the rolling form history from the current matches if absent; ``merge_updates`` then maintains it.

    The input measures are stored too, so a player's form can be recomputed from the history alone.
    """
    if HISTORY not in store:
        history = _with_rolling_form(_eligible_appearances(store.read(MATCHES)))
        store.commit(
            {
                HISTORY: TableChange(
                    history,
                    _history_partition_id(store),
                    in_place=_can_skip_repartition(store),
                )
            }
        )


def read_form_history(store: TableStore) -> DataFrame:
    """Return one row per player per eligible match, with the player's pre-match form."""
    return store.read(HISTORY).select(
        *MATCH_KEY, "results", "player_id", *form.FORM_COLUMNS
    )


def _seasons_in_form_window(store: TableStore, changed_seasons: DataFrame) -> DataFrame:
    """Return player seasons within a form window of a changed season, flagging it and later ones as ``stale``.

    Distance is measured in appearances, so the window spans inactive years. Reads only two history columns.
    """
    bucket_groups = {
        partition // _PARTITION_ID_MULTIPLIER
        for partition in collect_partition_ids(
            changed_seasons, _history_partition_id(store)
        )
    }
    history = store.read(
        HISTORY,
        [
            partition
            for partition in store.partitions(HISTORY)
            if partition // _PARTITION_ID_MULTIPLIER in bucket_groups
        ],
    )
    season_counts = (
        history.groupBy(_PLAYER_SEASON_KEY)
        .count()
        .join(changed_seasons, "player_id", "left_semi")
    )
    preceding_window = Window.partitionBy("player_id").orderBy("tourney_year")
    following_window = preceding_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    is_changed = col("is_changed")
    start = col("end") - col("count")
    end = col("end")
    return (
        season_counts.join(
            changed_seasons.withColumn("is_changed", lit(True)),
            _PLAYER_SEASON_KEY,
            "full",
        )
        .fillna(0, "count")
        .withColumn("end", F.sum("count").over(preceding_window))
        .select(
            *_PLAYER_SEASON_KEY,
            (
                start - F.max(when(is_changed, end)).over(preceding_window)
                < form.FORM_WINDOW
            ).alias("stale"),
            (
                F.min(when(is_changed, start)).over(following_window) - end
                < form.FORM_WINDOW
            ).alias("leads_in"),
        )
        .filter("stale OR leads_in")
    )


def _build_history_change(
    store: TableStore, upserts: DataFrame, superseded: DataFrame
) -> TableChange:
    """Recompute the history of the player seasons that an inserted, updated or removed match can affect."""
    changed_seasons = materialize(
        _eligible_appearances(upserts.unionByName(superseded))
        .select(_PLAYER_SEASON_KEY)
        .distinct()
    )
    window_seasons = materialize(_seasons_in_form_window(store, changed_seasons))
    partition = _history_partition_id(store)
    history = store.read(
        HISTORY, collect_partition_ids(window_seasons, partition)
    ).drop(*form.FORM_COLUMNS)
    merged = versions.upsert(
        history.join(window_seasons, _PLAYER_SEASON_KEY, "left_semi"),
        _eligible_appearances(upserts),
        upserts,
    )

    stale_seasons = window_seasons.filter("stale")
    stale_partitions = collect_partition_ids(stale_seasons, partition)
    recomputed = _with_rolling_form(materialize(merged)).join(
        stale_seasons, _PLAYER_SEASON_KEY, "left_semi"
    )
    unchanged = store.read(HISTORY, stale_partitions).join(
        stale_seasons, _PLAYER_SEASON_KEY, "left_anti"
    )
    return TableChange(
        recomputed.unionByName(unchanged),
        partition,
        stale_partitions,
        _can_skip_repartition(store),
    )


def merge_updates(
    store: TableStore, updates: DataFrame, batch_id: int | None = None
) -> None:
    """Upsert new and corrected matches. If the history table exists, refresh it in the same commit."""
    updates = cleaning.with_date(updates, "tourney_date")
    partition = _match_partition_id(store)
    if MATCHES not in store:
        store.commit(
            {
                MATCHES: TableChange(
                    versions.effective_updates(updates, None), partition
                )
            },
            batch_id,
        )
        return
    existing = store.read(MATCHES, collect_partition_ids(updates, partition))
    upserts = materialize(versions.effective_updates(updates, existing))
    affected_partitions = collect_partition_ids(upserts, partition)
    if not affected_partitions:
        return

    target = store.read(MATCHES, affected_partitions)
    changes = {
        MATCHES: TableChange(
            versions.upsert(target, upserts),
            partition,
            affected_partitions,
            _can_skip_repartition(store),
        )
    }
    if HISTORY in store:
        superseded = target.join(upserts, list(MATCH_KEY), "left_semi")
        changes[HISTORY] = _build_history_change(store, upserts, superseded)
    store.commit(changes, batch_id)
