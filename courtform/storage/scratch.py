"""Intermediate tables in the cluster's shared checkpoint folder.

They survive executor loss, so a node failure only requires retrying its running tasks.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from courtform.storage.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_lock = threading.Lock()
_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def resolve_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder from ``spark.checkpoint.dir``, setting it on the SparkContext for MLlib if needed.

    The setting is optional only in local mode, where all tasks share the same disk.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(
            Folder(spark, f"file://{tempfile.gettempdir()}").create_temporary(
                "courtform"
            )
        )
        return sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def _application_folder(spark: SparkSession) -> str:
    with _lock:
        root = resolve_checkpoint_root(spark)
        cache_key = (spark.sparkContext.applicationId, root)
        if cache_key not in _application_folders:
            _application_folders[cache_key] = Folder(spark, root).create_temporary(
                "courtform"
            )
        return _application_folders[cache_key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created within the block."""
    parent = Folder(spark, _application_folder(spark))
    name = f"scope-{uuid.uuid4().hex}"
    token = _scope_folder.set(f"{parent.path}/{name}")
    try:
        yield
    finally:
        _scope_folder.reset(token)
        parent.remove(name)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, or a scratch path for jobs whose tables need not be kept."""
    return str(output_dir) if output_dir else scratch_path(spark, "output")


def _written(
    rows: DataFrame, new_path: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(new_path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(new_path)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly write the DataFrame to scratch space and read it back.

    This truncates the lineage like ``checkpoint()``. Parquet also allows column pruning and gives
    Spark accurate size statistics when it decides whether to broadcast.
    With ``partition_by``, that column comes last, and filters on it use partition pruning.
    """
    return _written(rows, scratch_path(rows.sparkSession, "table"), partition_by)


class IterationCheckpoint:
    """Materializes the state of an iterative algorithm at every step, retaining only the latest checkpoint."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, scratch_path(spark, "state"))
        self._steps = 0

    def save(self, rows: DataFrame) -> DataFrame:
        """Write the next checkpoint and delete the previous one, whose DataFrame must not be used again."""
        checkpoint_df = _written(rows, f"{self._folder.path}/{self._steps}")
        if self._steps:
            self._folder.remove(str(self._steps - 1))
        self._steps += 1
        return checkpoint_df
