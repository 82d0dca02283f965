"""Parquet tables with atomic, partition-level updates.

Overwriting a partition is unsafe if the job also reads it or fails midway. New rows are therefore written
to a new folder, and one commit log entry then records which folders make up each table. Commits are atomic
for readers, and an interrupted job can simply be rerun. Nothing is deleted unless the job supplies a
``RetentionPolicy``, and then only data that it wrote itself. ``unused_folders`` lists all other unreferenced data.
"""

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from courtform.session import configure, run_concurrently
from courtform.storage.files import Folder, CommitLog

BUCKETS_SETTING = "spark.courtform.store.buckets"

_PARTITION = "part"
# A partition that has accumulated this many folders is compacted into one.
_MAX_FOLDERS = 32


@dataclass(frozen=True)
class TableChange:
    """Rows to append to a table after truncating the partitions listed in ``replacing``.

    ``partition`` is a low-cardinality integer expression, such as a season or a hash bucket. Rows are
    rebalanced by it unless ``in_place`` is set, which skips the shuffle and writes one file per task and partition.
    """

    rows: DataFrame
    partition: Column
    replacing: Collection[int] = ()
    in_place: bool = False


class RetentionPolicy:
    """Deletes partitions written by the current job once unreferenced for more than ``keep_versions`` commits.

    Readers of older versions will fail. Data from previous runs is never deleted.
    """

    def __init__(self, keep_versions: int = 2):
        self._keep_versions = keep_versions
        self._last_used: dict[tuple[str, str], int] = {}

    def after_commit(
        self,
        root: Folder,
        version: int,
        written: Collection[str],
        referenced: Collection[str],
    ) -> None:
        """Track the folders that a commit wrote and references, and delete this job's expired folders."""
        tracked = {name for path, name in self._last_used if path == root.path} | set(
            written
        )
        for name in tracked:
            if name in referenced:
                self._last_used[root.path, name] = version
            elif version - self._last_used[root.path, name] > self._keep_versions:
                root.remove(name)
                del self._last_used[root.path, name]


def collect_partition_ids(df: DataFrame, partition: Column) -> list[int]:
    """Return the sorted, distinct values of the partition expression."""
    return sorted(
        partition_id for (partition_id,) in df.select(partition).distinct().collect()
    )


def _default_buckets(spark: SparkSession) -> int:
    """Return the configured bucket count, or derive one from default parallelism and shuffle partitions."""
    default_count = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")) // 16,
    )
    return int(spark.conf.get(BUCKETS_SETTING, str(default_count)))


class TableStore:
    """Named tables in one folder that are committed together. Supports one writer at a time.

    The number of ``buckets`` is fixed by the first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        retention: RetentionPolicy | None = None,
    ):
        self.spark = configure(spark)
        self.path = str(path)
        self._retention = retention
        self._journal = CommitLog(spark, f"{path}/journal")
        self._empty = {
            "buckets": buckets or _default_buckets(spark),
            "batch_id": -1,
            "tables": {},
        }

    @property
    def _state(self) -> dict:
        return self._journal.latest or self._empty

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._journal.length

    @property
    def buckets(self) -> int:
        """The number of hash buckets used by ``bucket``."""
        return self._state["buckets"]

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch has already been committed."""
        return batch_id <= self._state["batch_id"]

    def bucket(self, *keys: str | Column) -> Column:
        """Return a partition expression that hashes keys evenly across the store's buckets."""
        return pmod(xxhash64(*keys), lit(self.buckets)).cast("int")

    def partitions(self, table: str) -> list[int]:
        """Return the IDs of the table's non-empty partitions."""
        return sorted(map(int, self._state["tables"][table]["partitions"]))

    def read(self, table: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table's current snapshot, optionally restricted to the given partitions."""
        entry = self._state["tables"][table]
        partition_ids = (
            entry["partitions"] if partitions is None else map(str, partitions)
        )
        paths = [
            f"{self.path}/{table}/{folder}/{_PARTITION}={partition_id}"
            for partition_id in partition_ids
            for folder in entry["partitions"].get(partition_id, ())
        ]
        return self.spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            *paths
        )

    def commit(
        self, changes: Mapping[str, TableChange], batch_id: int | None = None
    ) -> None:
        """Commit changes to multiple tables atomically, optionally marking a micro-batch as processed."""
        entries = run_concurrently(
            self.spark, lambda table: self._write(table, changes[table]), changes
        )
        state = {
            **self._state,
            "tables": {**self._state["tables"], **dict(zip(changes, entries))},
        }
        prev_referenced = self._used_folders()
        self._journal.append(
            state if batch_id is None else {**state, "batch_id": batch_id}
        )
        if self._retention:
            referenced = self._used_folders()
            self._retention.after_commit(
                Folder(self.spark, self.path),
                self.version,
                referenced - prev_referenced,
                referenced,
            )

    def _used_folders(self) -> set[str]:
        return {
            f"{table}/{folder}/{_PARTITION}={partition_id}"
            for table, entry in self._state["tables"].items()
            for partition_id, folders in entry["partitions"].items()
            for folder in folders
        }

    def unused_folders(self) -> list[str]:
        """List unreferenced folders: replaced partitions and data orphaned by interrupted jobs.

        If none of a folder's partitions is referenced, the folder itself is listed instead.
        """
        referenced, unreferenced = self._used_folders(), []
        for table in self._state["tables"]:
            for folder in (
                f"{table}/{name}"
                for name in Folder(self.spark, f"{self.path}/{table}").names()
            ):
                partition_paths = {
                    f"{folder}/{name}"
                    for name in Folder(self.spark, f"{self.path}/{folder}").names()
                }
                unreferenced += (
                    sorted(partition_paths - referenced)
                    if partition_paths & referenced
                    else [folder]
                )
        return [f"{self.path}/{name}" for name in unreferenced]

    def _write(self, table: str, change: TableChange) -> dict:
        """Write the changed rows to a new folder and return the table's next commit log entry."""
        old_partitions = self._state["tables"].get(table, {}).get("partitions", {})
        df, replaced = change.rows, set(map(str, change.replacing))
        if (
            to_compact := {
                partition_id
                for partition_id, folders in old_partitions.items()
                if len(folders) >= _MAX_FOLDERS
            }
            - replaced
        ):
            df, replaced = (
                df.unionByName(self.read(table, to_compact)),
                replaced | to_compact,
            )

        folder = uuid.uuid4().hex
        path = f"{self.path}/{table}/{folder}"
        df = df.withColumn(_PARTITION, change.partition)
        if not change.in_place:
            df = df.hint("rebalance", _PARTITION)
        df.write.parquet(path, partitionBy=_PARTITION)

        new_partitions = {
            partition_id: list(folders)
            for partition_id, folders in old_partitions.items()
            if partition_id not in replaced
        }
        for name in Folder(self.spark, path).names():
            new_partitions.setdefault(name.removeprefix(f"{_PARTITION}="), []).append(
                folder
            )
        return {"schema": change.rows.schema.jsonValue(), "partitions": new_partitions}
