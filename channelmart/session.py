"""Spark session configuration and the shared scratch space used to truncate lineage."""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource

from channelmart.sources.folders import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_STARTUP_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One streaming micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_RUNTIME_CONFIG = {
    # Optimize skewed joins even if the downstream operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Accept JSON records with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Arbitrarily late posts are accepted, so streaming state must be able to exceed the heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise an availableNow query on a Python source stops after replaying an unfinished batch.
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true",
}

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the UTC time zone. Omit ``master`` when using spark-submit."""
    builder = SparkSession.builder.appName("channelmart").config(
        map=_STARTUP_CONFIG | (settings or {})
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's runtime settings without overriding those the caller has set."""
    cores = spark.sparkContext.defaultParallelism
    # The lake has a folder per day and channel; by default Spark lists each in its own task.
    parallelism_config = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(32, 4 * cores)
    }
    if _is_local(spark):
        parallelism_config["spark.sql.shuffle.partitions"] = cores
    for key, value in (_RUNTIME_CONFIG | parallelism_config).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the shuffle partition count, for expensive stages that AQE should not coalesce."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under ``spark.checkpoint.dir`` that is deleted when the application ends."""
    scratch_root = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        scratch_root = tempfile.gettempdir()
    folder = TemporaryFolder(spark, scratch_root, f"channelmart-{purpose}")
    if (scope := _SCRATCH_SCOPE.get()) is not None:
        scope.callback(folder.discard)
    return folder.uri


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit, so they do not accumulate."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing it to shared scratch space and reading it back.

    The result survives executor loss. Parquet also gives downstream steps column pruning and
    size statistics that Spark uses to choose broadcast joins.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def register_data_source(spark: SparkSession, source: type[DataSource]) -> str:
    """Register a Python data source for this session and thread, and return its format name."""
    # Spark resolves the name in the thread's active session, not the reader's or writer's session.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    registration_key = f"spark.channelmart.registered.{source.name()}"
    if spark.conf.get(registration_key, None) is None:
        spark.dataSource.register(source)
        spark.conf.set(registration_key, True)
    return source.name()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
