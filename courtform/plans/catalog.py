"""Discover jobs by name and load their equivalent SQL queries."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

from courtform import plans

Job = Callable[..., DataFrame]


def jobs_by_subject() -> dict[str, dict[str, Job]]:
    """Return all jobs keyed by name and grouped by package."""
    subjects = {}
    for package in pkgutil.iter_modules(plans.__path__):
        if package.ispkg:
            module = import_module(f"{plans.__name__}.{package.name}.jobs")
            subjects[package.name] = {
                name: job
                for name, job in vars(module).items()
                if inspect.isfunction(job)
                and job.__module__ == module.__name__
                and not name.startswith("_")
            }
    return subjects


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name."""
    return {
        name: job for jobs in jobs_by_subject().values() for name, job in jobs.items()
    }


def equivalent_sql(job: Job) -> str | None:
    """Return a self-contained DuckDB query that reproduces the job's result from the input tables, if one exists.

    The query combines the definitions in ``shared.sql`` with ``<job name>.sql`` from the job's package.
    """
    job_sql_file = (
        resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    )
    if not job_sql_file.is_file():
        return None
    shared_sql_file = resources.files(plans) / "shared.sql"
    return f"{shared_sql_file.read_text('utf-8')}SELECT * FROM (\n{job_sql_file.read_text('utf-8')})"
