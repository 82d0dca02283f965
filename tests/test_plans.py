"""Tests for the physical plan properties that jobs need to scale to large, skewed data."""

import re

import pytest

from courtform.operators import cleaning
from courtform.operators.joins import join_lookup
from courtform.operators.tournament_datasets import entrants_with_form
from courtform.plans.calls import jobs as calls
from courtform.plans.datasets import jobs as datasets
from courtform.plans.exploration import jobs as exploration
from courtform.plans.feed import jobs as feed
from courtform.plans.form import jobs as form
from courtform.plans.players import jobs as players
from courtform.plans.rankings import jobs as rankings
from courtform.storage.scratch import materialize
from tests import samples
from tests.checks import get_executed_plan


@pytest.fixture(scope="module")
def large_spark(spark):
    """Return a session that simulates large data: no automatic broadcast joins and an 8 KB skew threshold."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "adaptive.advisoryPartitionSizeInBytes": "8k",
        "maxMetadataStringLength": "1000",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.mark.parametrize(
    "job",
    [
        *(
            calls.parse_record_requests,
            calls.parse_split_requests,
            feed.file_revision_changes,
        ),
        *(
            datasets.match_dataset,
            datasets.entrant_dataset,
            datasets.upcoming_match_features,
        ),
        *(
            form.last_ten_form,
            form.player_snapshots,
            players.backfill_heights,
            players.title_counts,
        ),
        *(
            rankings.fill_ranking_gaps,
            rankings.number_one_reigns,
            rankings.rank_at_match,
            rankings.year_end_leaders,
        ),
    ],
)
def test_plan_has_no_python_udf_forced_broadcast_cross_join_or_single_partition(
    large_spark, awkward_dir, job
):
    assert not re.search(
        "Python|Pandas|Broadcast|Cartesian|SinglePartition",
        get_executed_plan(job(large_spark, awkward_dir)),
    )


def test_history_uses_one_filtered_scan_one_shuffle_and_one_window(
    large_spark, awkward_dir
):
    plan = get_executed_plan(form.player_history(large_spark, awkward_dir))
    assert [plan.count(node) for node in ("FileScan", "Exchange", "Window ")] == [
        1,
        1,
        1,
    ]
    assert (
        "GreaterThanOrEqual(tourney_date,19910101)" in plan
        and "In(tourney_level" in plan
    )


def test_feature_table_prunes_serve_stat_and_name_columns(large_spark, awkward_dir):
    read_schemas = re.findall(
        r"ReadSchema: (.*)",
        get_executed_plan(datasets.model_feature_table(large_spark, awkward_dir)),
    )
    assert read_schemas and not any(
        "w_ace" in schema or "winner_name" in schema for schema in read_schemas
    )


def test_recent_match_limit_is_applied_before_shuffle(large_spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(datasets.pre_match_dataset(large_spark, awkward_dir)),
    )


def test_null_profile_scans_wide_table_once(large_spark, awkward_dir):
    read_schemas = re.findall(
        r"ReadSchema: (.*)",
        get_executed_plan(exploration.match_null_profile(large_spark, awkward_dir)),
    )
    assert sum("w_ace" in schema for schema in read_schemas) == 1


@pytest.mark.parametrize(
    "job", [calls.parse_record_requests, calls.parse_split_requests]
)
def test_request_body_is_parsed_once(large_spark, awkward_dir, job):
    assert get_executed_plan(job(large_spark, awkward_dir)).count("parseJson") == 1


def test_profile_fan_out_join_runs_last_and_is_salted_across_partitions(large_spark):
    profiles = [
        samples.match(winner_name="Ana", winner_id=i, tourney_date=19910107)
        for i in range(2000)
    ]
    entries = [samples.match(winner_name="Ana", tourney_id=f"T{i}") for i in range(80)]
    matches_df = materialize(
        cleaning.clean(samples.make_raw_matches_df(large_spark, *profiles, *entries))
    )
    session = large_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    matches_path = matches_df.inputFiles()[0].rpartition("/")[0]
    entrants_df = entrants_with_form(session.read.parquet(matches_path))

    plan = get_executed_plan(entrants_df)
    assert plan.count(matches_path.rpartition("/")[2]) == 4
    assert re.search(r"Join \[player_name#\d+, salt#", plan[: plan.index("Exchange")])
    partition_sizes = (
        entrants_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes)
        == 80 * 2000 + 80
        > 2 * max(size for _, size in partition_sizes)
    )


def test_lookup_join_splits_skewed_partition(large_spark):
    ids_df = large_spark.range(60_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "IF(id % 3 > 0, 0, id % 500) AS key", "hash(id) AS value"
    )
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), "key").where(
        "value % count = 0"
    )
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize(
    ("pattern", "is_plain"),
    [("Laver Cup", True), ("Laver.Cup", False), ("Laver|Davis", False)],
)
def test_exclude_events_avoids_regex_for_literal_patterns(
    large_spark, pattern, is_plain
):
    expected_names = [None, "", "laver cup", "Zoë Open"]
    events = [
        samples.match(tourney_name=name)
        for name in [*expected_names, "Laver Cup", "Zoë\nLaver Cup II"]
    ]
    filtered_df = cleaning.exclude_events(
        materialize(samples.make_raw_matches_df(large_spark, *events)), pattern
    )
    assert ("RLIKE" not in get_executed_plan(filtered_df)) == is_plain
    assert [
        row.tourney_name for row in filtered_df.orderBy("row_id").collect()
    ] == expected_names
