"""SparkSession configuration and concurrent job execution."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Required to split skewed join partitions and to allow duplicate keys in JSON objects.
REQUIRED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}
PREFERRED_SETTINGS = {
    # The tables compress about 10x, so even a few megabytes are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    # The JVM does not JIT-compile larger methods, such as the one generated to prepare all model features.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Avoid re-sorting buckets that were written sorted.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Streaming state may not fit in memory, and each micro-batch should checkpoint only its changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark reports only average shuffle block sizes, which would hide join skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Iterative jobs and micro-batches reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every expression makes wide DataFrames slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("courtform")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a session, plus any preferred settings that are not already set."""
    conf = spark.conf
    defaults = {
        key: value
        for key, value in PREFERRED_SETTINGS.items()
        if conf.get(key, None) is None
    }
    for key, value in {**defaults, **REQUIRED_SETTINGS}.items():
        conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the same SparkContext and config, plus ``overrides``. The original is unaffected."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that independent Spark jobs share the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
