"""Tests for job output files and the command-line interface."""

import csv

import pyarrow.parquet as pq
import pytest

from courtform import cli
from courtform.models.boosting import BoostingParams
from courtform.operators.tournament_datasets import MEASURES
from courtform.plans.catalog import all_jobs
from courtform.plans.datasets.jobs import tournament_dataset
from courtform.plans.exploration.jobs import exploration_report
from courtform.plans.feed.preparation import prepare_tournament_dataset
from courtform.plans.inputs import StagedDataDir
from courtform.plans.quality.jobs import clean_matches, drop_sparse_columns
from courtform.plans.rankings.jobs import weeks_at_number_one
from courtform.plans.training.jobs import train_match_model
from tests import samples
from tests.checks import (
    assert_same_rows,
    read_input_rows,
    collect_rows,
    run_reference_sql,
)


def _read_csv_rows(csv_dir) -> list[dict]:
    return [
        row
        for part in csv_dir.glob("*.csv")
        for row in csv.DictReader(part.read_text("utf-8").splitlines())
    ]


def test_exploration_writes_nine_reports_with_sorted_leaderboards(
    spark, data_dir, tmp_path
):
    exploration_report(spark, data_dir, str(tmp_path))
    reports = {
        report_dir.name: pq.read_table(report_dir) for report_dir in tmp_path.iterdir()
    }
    assert len(reports) == 9
    for name, report in reports.items():
        assert_same_rows(report, run_reference_sql(all_jobs()[name], data_dir))
    sort_cols = {
        "weeks_at_number_one": "weeks",
        "longest_number_one_streaks": "longest_streak",
        "title_counts": "titles",
    }
    for name, sort_col in sort_cols.items():
        assert reports[name][sort_col].to_pylist() == sorted(
            reports[name][sort_col].to_pylist(), reverse=True
        )


def test_invalid_date_fails_cleaning_even_in_filtered_out_row(spark, tmp_path):
    matches = samples.with_row_ids(
        [samples.match(), samples.match(tourney_date=19890230)]
    )
    with pytest.raises(Exception, match="Invalid date"):
        clean_matches(
            spark,
            samples.write_tables(tmp_path, tour_matches=matches),
            str(tmp_path / "output"),
        )
    assert not (tmp_path / "output").exists()


def test_feature_jobs_return_same_rows_from_staged_clean_table(
    spark, awkward_dir, tmp_path
):
    clean_table = clean_matches(spark, awkward_dir, str(tmp_path)).toArrow()
    null_counts = {
        row["column_name"]: row["null_count"]
        for row in collect_rows(pq.read_table(tmp_path / "clean_matches_nulls"))
    }
    assert null_counts == {
        name: clean_table[name].null_count for name in clean_table.column_names
    }

    staged_dir = StagedDataDir("unused", clean_matches=str(tmp_path / "clean_matches"))
    for job in map(all_jobs().get, ("match_dataset", "player_snapshots")):
        assert_same_rows(job(spark, staged_dir), run_reference_sql(job, awkward_dir))
    prepare_tournament_dataset(spark, None, str(tmp_path))
    assert_same_rows(
        pq.read_table(tmp_path / "tournament_dataset"),
        run_reference_sql(tournament_dataset, awkward_dir),
    )
    with pytest.raises(FileNotFoundError, match="completely written"):
        tournament_dataset(
            spark, StagedDataDir(awkward_dir, clean_matches=str(tmp_path))
        )


def test_dense_table_has_all_clean_rows_and_only_retained_columns(
    spark, awkward_dir, tmp_path
):
    report_df = drop_sparse_columns(spark, awkward_dir, str(tmp_path))
    retained_cols = {
        row["column_name"] for row in collect_rows(report_df) if row["kept"]
    }
    dense_table = pq.read_table(tmp_path / "dense_matches")
    assert "winner_seed" not in retained_cols
    assert (set(dense_table.column_names), len(dense_table)) == (
        {"row_id", *retained_cols},
        len(run_reference_sql(clean_matches, awkward_dir)),
    )


def test_tournament_export_rounds_measures_and_reports_null_counts(
    spark, awkward_dir, tmp_path
):
    dataset = tournament_dataset(spark, awkward_dir, str(tmp_path)).toArrow()
    exported_rows = _read_csv_rows(tmp_path / "tournament_dataset_csv")
    for name in MEASURES:
        rounded = [
            round(value * 100) / 100 for value in dataset[name].drop_null().to_pylist()
        ]
        assert sorted(float(row[name]) for row in exported_rows if row[name]) == sorted(
            rounded
        )
    profile = pq.read_table(tmp_path / "tournament_dataset_nulls")
    null_counts = {
        row["column_name"]: row["null_count"] for row in collect_rows(profile)
    }
    assert null_counts == {
        name: dataset[name].null_count for name in dataset.column_names
    }


def test_cli_lists_all_jobs(capsys):
    cli.main(["list"])
    assert {
        line.split()[0] for line in capsys.readouterr().out.splitlines()
    } >= all_jobs().keys()


def test_cli_runs_job_and_writes_output_tables(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "run",
            "tournament_info",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--result",
            "csv",
        ]
    )
    tournament_rows = _read_csv_rows(tmp_path / "results/tournament_info")
    ambiguous_ids = {
        row["tourney_id"] for row in tournament_rows if row["id_is_unique"] == "false"
    }
    assert ambiguous_ids == set(
        pq.read_table(tmp_path / "ambiguous_tournament_ids")["tourney_id"].to_pylist()
    )


def test_cli_imports_csv_files_as_input_tables(spark, tmp_path, caplog):
    source_dir = tmp_path / "files"
    data_path = str(tmp_path / "data")
    source_dir.mkdir()
    header = "tourney_id,tourney_date,match_num,winner_id,winner_name,loser_id,w_1stIn"
    (source_dir / "atp_matches_1995.csv").write_text(
        f"{header}\nT,19950102,1,7,Ana,8,40\n"
    )
    (source_dir / "atp_rankings_90s.csv").write_text(
        "ranking_date,rank,player\n19950102,1,7\n19950109,1,7\n"
    )
    cli.main(["import", "--files", str(source_dir), "--data", data_path])
    assert "spell w_1stin in another case" in caplog.text
    cli.main(
        ["import", "--files", str(source_dir), "--data", data_path, "--ignore-case"]
    )

    (match,) = read_input_rows(data_path, "tour_matches")
    assert (match["tourney_date"], match["w_1stin"]) == (19950102, 40)
    assert [
        (row["player_name"], row["weeks"])
        for row in collect_rows(weeks_at_number_one(spark, data_path))
    ] == [("Ana", 2)]


def test_model_trains_on_dataset_prepared_from_csv_files(spark, tmp_path):
    source_dir = tmp_path / "files"
    staging_path = str(tmp_path / "stages")
    source_dir.mkdir()
    lines = [
        "tourney_id,tourney_level,tourney_date,match_num,winner_id,loser_id,winner_rank,loser_rank"
    ]
    lines += [f"T,A,19950102,{i},{i % 7},{i % 5},1,90" for i in range(200)]
    (source_dir / "atp_matches_1995.csv").write_text("\n".join(lines))
    cli.main(["prepare", "--files", str(source_dir), "--output", staging_path])

    stump_params = BoostingParams(trees=1, depth=1, input_share=1.0)
    staged_dir = StagedDataDir("unused", match_dataset=f"{staging_path}/match_dataset")
    scored_rows = collect_rows(
        train_match_model(spark, staged_dir, params=stump_params)
    )
    assert len(scored_rows) == 200
    assert all(row["prediction"] == row["winner"] for row in scored_rows)
