"""The command line: list the jobs, run one, or start from a folder of CSV files."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from courtform.models.boosting import FULL_PARAMS_WITH_FLAGS
from courtform.plans.catalog import all_jobs, jobs_by_subject
from courtform.plans.feed.importing import import_files
from courtform.plans.feed.preparation import (
    prepare_match_dataset,
    prepare_tournament_dataset,
)
from courtform.plans.inputs import StagedDataDir
from courtform.plans.training.from_files import publish_from_files
from courtform.session import create_session
from courtform.storage.tables import export_csv, read_csv, read_table, write_table


def _print_jobs(_: argparse.Namespace) -> None:
    for subject, jobs in jobs_by_subject().items():
        print(subject)
        for name, job in jobs.items():
            print(f"  {name:28} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    output_kwargs = (
        {"output_dir": options.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    inputs = StagedDataDir(
        options.data, options.clean, options.dataset, options.history
    )
    result = job(create_session(options.master), inputs, **output_kwargs)

    result_path = f"{options.output}/results/{options.job}"
    if options.output and options.result == "parquet":
        result = write_table(result, result_path)
    elif options.output and options.result == "csv":
        export_csv(result, result_path)
        result = read_csv(result.sparkSession, result_path, result.schema)
    result.show(options.show)


def _run_import(options: argparse.Namespace) -> None:
    counts = import_files(
        create_session(options.master), options.files, options.data, options.ignore_case
    )
    counts.orderBy(counts.quarantined.desc(), "folder", "file_name").show(
        options.show, truncate=False
    )


def _run_prepare(options: argparse.Namespace) -> None:
    spark = create_session(options.master)
    if options.level == "tournament":
        summary = prepare_tournament_dataset(
            spark, options.files, options.output
        ).orderBy("stage", "column_name")
    else:
        counts = prepare_match_dataset(
            spark, options.files, options.output, options.ignore_case
        )
        summary = counts.orderBy("tourney_year", "stage")
    summary.show(options.show)


def _run_publish(options: argparse.Namespace) -> None:
    spark = create_session(options.master)
    params = replace(FULL_PARAMS_WITH_FLAGS, trees=options.trees)
    publish_from_files(
        spark, options.files, options.output, params, options.ignore_case
    )
    read_table(spark, f"{options.output}/training_metrics").show(options.show)


def _build_parser() -> argparse.ArgumentParser:
    spark_parent = argparse.ArgumentParser(add_help=False)
    spark_parent.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    spark_parent.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    csv_parent = argparse.ArgumentParser(add_help=False, parents=[spark_parent])
    csv_parent.add_argument(
        "--files", required=True, help="the folder that holds the feed's CSV files"
    )
    csv_parent.add_argument(
        "--ignore-case", action="store_true", help="accept header names in any case"
    )

    parser = argparse.ArgumentParser(prog="courtform", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(command=_print_jobs)

    run_cmd = commands.add_parser(
        "run", parents=[spark_parent], help="run one job over a folder of input tables"
    )
    run_cmd.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_cmd.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    run_cmd.add_argument(
        "--output",
        help="the folder for the job's tables and models, and for its result",
    )
    run_cmd.add_argument(
        "--result",
        choices=["parquet", "csv", "none"],
        default="parquet",
        help="how to save the returned table under OUTPUT/results; none suits jobs that save it themselves",
    )
    run_cmd.add_argument("--clean", help="a saved table of clean matches to start from")
    run_cmd.add_argument(
        "--history",
        help="the saved player history of those matches, for the match-level table",
    )
    run_cmd.add_argument("--dataset", help="a saved match-level table to start from")
    run_cmd.set_defaults(command=_run_job)

    import_cmd = commands.add_parser(
        "import", parents=[csv_parent], help="turn CSV files into input tables"
    )
    import_cmd.add_argument(
        "--data", required=True, help="the folder to write the input tables to"
    )
    import_cmd.set_defaults(command=_run_import)

    prepare_cmd = commands.add_parser(
        "prepare", parents=[csv_parent], help="build the training table from CSV files"
    )
    prepare_cmd.add_argument(
        "--output",
        required=True,
        help="the folder for the stages; a stopped run resumes here",
    )
    prepare_cmd.add_argument(
        "--level",
        choices=["match", "tournament"],
        default="match",
        help="which table to build",
    )
    prepare_cmd.set_defaults(command=_run_prepare)

    publish_cmd = commands.add_parser(
        "publish",
        parents=[csv_parent],
        help="go from CSV files to a new champion model",
    )
    publish_cmd.add_argument(
        "--output",
        required=True,
        help="the folder for the stages, the model and its reports",
    )
    publish_cmd.add_argument(
        "--trees",
        type=int,
        default=FULL_PARAMS_WITH_FLAGS.trees,
        help="how many trees to boost",
    )
    publish_cmd.set_defaults(command=_run_publish)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("courtform").setLevel(logging.INFO)
    options.command(options)
