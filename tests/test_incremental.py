"""Test that updates rewrite only affected partitions and that streams handle restarts and replays."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from courtform.incremental.files import FILE_ROWS, load_new_deliveries
from courtform.incremental.matches import (
    HISTORY,
    MATCHES,
    merge_updates,
    init_history_table,
    init_matches_table,
    read_form_history,
)
from courtform.plans.streams import jobs as streams
from courtform.plans.updates.jobs import incremental_file_load, refresh_player_history
from courtform.storage.store import TableStore
from courtform.streaming import calls, runner, summaries
from tests import samples
from tests.checks import (
    assert_same_rows,
    collect_column,
    read_input_rows,
    run_reference_sql,
)
from tests.samples import NOON, make_delivery_rows, match

HEADER = "tourney_id,tourney_date,match_num,winner_id,loser_id"


def test_correction_rewrites_only_affected_season_and_player_buckets(spark, tmp_path):
    season_matches = [
        match(match_num=match_num, minutes=60.0) for match_num in (1, 2, 3)
    ]
    unrelated_matches = [
        match(tourney_date=19960101, match_num=n, winner_id=10 + n, loser_id=20 + n)
        for n in range(4)
    ]
    store = TableStore(spark, str(tmp_path), buckets=16)
    init_matches_table(
        store, samples.make_raw_matches_df(spark, *season_matches, *unrelated_matches)
    )
    init_history_table(store)
    files_before = {
        table: set(store.read(table).inputFiles()) for table in (MATCHES, HISTORY)
    }

    correction = match(update_id=1, issued_at=NOON, match_num=2, tourney_level="C")
    updates_df = samples.make_input_df(spark, "match_updates", [correction, correction])
    merge_updates(store, updates_df)
    assert collect_column(
        store.read(HISTORY).filter("player_id = 1"), "minutes_sum_last5", "match_num"
    ) == [None, 60.0]
    assert collect_column(store.read(MATCHES, [1995]), "origin", "match_num") == [
        "stored",
        "corrected",
        "stored",
    ]
    assert len(files_before[MATCHES] - set(store.read(MATCHES).inputFiles())) == 1
    assert len(files_before[HISTORY] - set(store.read(HISTORY).inputFiles())) <= 2

    version = store.version
    merge_updates(store, updates_df)
    assert store.version == version


def test_late_correction_rewrites_only_seasons_within_five_match_window(
    spark, tmp_path
):
    match_counts = {1991: 6, 1992: 3, 1993: 2, 1994: 1, 1995: 4, 1998: 1, 1999: 6}
    player_matches = [
        match(
            tourney_date=year * 10_000 + 601,
            match_num=match_num,
            minutes=float(year + match_num),
        )
        for year, match_count in match_counts.items()
        for match_num in range(match_count)
    ]
    unrelated_matches = [match(tourney_date=19960601, winner_id=8, loser_id=9)]
    correction = match(
        update_id=1, issued_at=NOON, tourney_date=19940601, match_num=0, minutes=7.0
    )
    tables = {
        "tour_matches": samples.with_row_ids(player_matches + unrelated_matches),
        "match_updates": [correction],
    }
    data_dir = samples.write_tables(tmp_path, **tables)
    store = TableStore(spark, str(tmp_path / "store"), buckets=16)
    init_matches_table(
        store, samples.make_raw_matches_df(spark, *player_matches, *unrelated_matches)
    )
    init_history_table(store)

    def list_files_by_season() -> dict[int, list[str]]:
        return {
            season: store.read(HISTORY, [season]).inputFiles()
            for season in store.partitions(HISTORY)
        }

    files_before = list_files_by_season()
    merge_updates(store, samples.make_input_df(spark, "match_updates", [correction]))
    assert [
        season
        for season, files in list_files_by_season().items()
        if files != files_before[season]
    ] == [1994, 1995, 1998]
    assert_same_rows(
        read_form_history(store), run_reference_sql(refresh_player_history, data_dir)
    )


def test_new_delivery_replaces_only_rows_from_same_file(spark, tmp_path):
    def load(*deliveries) -> list[int]:
        store = TableStore(spark, str(tmp_path), buckets=1)
        load_new_deliveries(
            store, samples.make_input_df(spark, "feed_lines", sum(deliveries, []))
        )
        return collect_column(store.read(FILE_ROWS), "match_num", "match_num")

    original = make_delivery_rows(
        1, [HEADER, "T,19950102,1,1,2", "T,19950102,2,1,2"], age=5
    )
    unrelated = make_delivery_rows(2, [HEADER, "U,19950102,3,1,2"], folder="south")
    outdated = make_delivery_rows(3, [HEADER, "T,19950102,4,1,2"], age=9)
    revised = make_delivery_rows(4, [HEADER, "T,19950102,5,1,2"], age=1)
    assert load(original, unrelated) == load(original, unrelated, outdated) == [1, 2, 3]
    assert load(revised) == load(original, unrelated, outdated, revised) == [3, 5]
    assert TableStore(spark, str(tmp_path)).version == 3


@pytest.mark.parametrize(
    ("job", "source", "handler", "table"),
    [
        (streams.stream_merge_updates, "match_updates", merge_updates, MATCHES),
        (
            streams.stream_latest_form,
            "tour_matches",
            summaries.update_form,
            summaries.FORM,
        ),
        (
            streams.stream_ranking_standings,
            "tour_rankings",
            summaries.update_standings,
            summaries.STANDINGS,
        ),
    ],
)
def test_stream_recovers_from_post_commit_failure_and_processes_backdated_file(
    spark, awkward_dir, tmp_path, job, source, handler, table
):
    rows = read_input_rows(awkward_dir, source)
    source_dir = tmp_path / "inbox"
    store_path = str(tmp_path / "store")
    source_dir.mkdir()

    def write_file_and_run(file_index: int, batch_handler) -> None:
        pq.write_table(
            samples.make_arrow_table(source, rows[file_index::2]),
            source_dir / f"{file_index}.parquet",
        )
        samples.backdate(
            source_dir / f"{file_index}.parquet", days=0 if file_index else 30
        )
        runner.start(
            runner.read_stream(spark, str(source_dir), source, 1),
            store_path,
            batch_handler,
        ).awaitTermination()

    def fail_after_commit(*args):
        handler(*args)
        raise InterruptedError

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        write_file_and_run(1, fail_after_commit)
    write_file_and_run(0, handler)

    expected = run_reference_sql(job, awkward_dir)
    assert_same_rows(
        TableStore(spark, store_path).read(table).select(*expected.column_names),
        expected,
    )


def test_requests_in_backdated_file_are_counted(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    store_path = str(tmp_path / "store")
    source_dir.mkdir()
    for days, request in zip(
        (0, 30),
        samples.make_request_rows(['{"data": [{}, {}]}', "broken"], minutes_apart=1),
    ):
        pq.write_table(
            samples.make_arrow_table("record_requests", [request]),
            source_dir / f"{days}.parquet",
        )
        samples.backdate(source_dir / f"{days}.parquet", days)
        stream_df = runner.read_stream(spark, str(source_dir), "record_requests")
        runner.start(stream_df, store_path, calls.count_calls).awaitTermination()
    (hourly_traffic,) = TableStore(spark, store_path).read(calls.TRAFFIC).collect()
    assert (
        hourly_traffic.requests,
        hourly_traffic.rejected,
        hourly_traffic.records,
    ) == (2, 1, 2)


def test_multi_file_table_is_streamed_in_place_exactly_once(
    spark, awkward_dir, tmp_path
):
    table_dir = tmp_path / "tour_rankings.parquet"
    spark.read.parquet(f"{awkward_dir}/tour_rankings.parquet").repartition(
        3
    ).write.parquet(str(table_dir))
    for _ in range(2):
        store = runner.replay(
            spark,
            str(tmp_path),
            "tour_rankings",
            f"{tmp_path}/store",
            summaries.update_standings,
        )
    assert store.version == 3
    assert not (tmp_path / "store" / "backlog").exists()
    assert_same_rows(
        store.read(summaries.STANDINGS),
        run_reference_sql(streams.stream_ranking_standings, awkward_dir),
    )


@pytest.mark.parametrize(
    ("files", "batch_bytes", "batches"), [(1, runner.BATCH_BYTES, 3), (6, 1, 6)]
)
def test_backfill_uses_bounded_batches_and_rerun_processes_only_new_files(
    spark, awkward_dir, tmp_path, files, batch_bytes, batches
):
    rankings_df = spark.read.parquet(f"{awkward_dir}/tour_rankings.parquet")
    batch_sizes = []
    rankings_df.repartition(files).write.parquet(f"{tmp_path}/tour_rankings.parquet")

    def record_batch_size(store, batch_df, batch_id) -> None:
        batch_sizes.append(batch_df.count())

    runner.replay(
        spark,
        str(tmp_path),
        "tour_rankings",
        f"{tmp_path}/store",
        record_batch_size,
        batch_bytes,
    )
    assert (len(batch_sizes), sum(batch_sizes)) == (batches, rankings_df.count())

    late_file = tmp_path / "tour_rankings.parquet" / "late.parquet"
    pq.write_table(rankings_df.limit(7).toArrow(), late_file)
    samples.backdate(late_file, days=30)
    runner.replay(
        spark,
        str(tmp_path),
        "tour_rankings",
        f"{tmp_path}/store",
        record_batch_size,
        batch_bytes,
    )
    assert batch_sizes[batches:] == [7]


def test_live_stream_merges_late_ranking_without_overwriting_latest_rank(
    spark, tmp_path
):
    source_dir = tmp_path / "inbox"
    store_path = str(tmp_path / "store")
    source_dir.mkdir()
    stream_df = runner.read_stream(spark, str(source_dir), "tour_rankings")
    query = runner.start(
        stream_df, store_path, summaries.update_standings, every="200 milliseconds"
    )
    try:
        for ranking_date, rank in ((19950109, 3), (19950102, 1)):
            row = {
                "circuit_id": 1,
                "player": 7,
                "ranking_date": ranking_date,
                "rank": rank,
            }
            pq.write_table(
                samples.make_arrow_table("tour_rankings", [row]), tmp_path / "draft"
            )
            samples.backdate(tmp_path / "draft", days=30 * (rank == 1))
            (tmp_path / "draft").rename(source_dir / f"{ranking_date}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    standing = TableStore(spark, store_path).read(summaries.STANDINGS).first()
    assert (standing.weeks_ranked, standing.best_rank, standing.last_rank) == (2, 1, 3)


@pytest.mark.parametrize(
    "job",
    [
        incremental_file_load,
        refresh_player_history,
        streams.stream_latest_form,
        streams.stream_request_traffic,
    ],
)
def test_initial_run_on_empty_input_returns_empty_table(spark, tmp_path, job):
    assert job(spark, samples.write_tables(tmp_path)).isEmpty()
