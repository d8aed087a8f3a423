"""Spark session setup, configuration and shared scratch storage for jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_GROUP_ROWS = "spark.fenscope.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000
TASK_ROWS = "spark.fenscope.taskRows"
DEFAULT_TASK_ROWS = 1_000_000
TABLE_BUCKETS = "spark.fenscope.tableBuckets"
FORCE_OPTIMIZE_SKEWED_JOIN = "spark.sql.adaptive.forceOptimizeSkewedJoin"

_SCRATCH_SCOPE = "fenscope.scratchScope"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master and resource sizing come from ``settings`` or spark-submit."""
    conf = SparkConf().setAll(
        [
            ("spark.sql.session.timeZone", "UTC"),
            ("spark.sql.adaptive.enabled", "true"),
            ("spark.sql.adaptive.skewJoin.enabled", "true"),
            (FORCE_OPTIMIZE_SKEWED_JOIN, "true"),
            ("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m"),
            # The JVM does not JIT-compile methods above this size, which the sheet's wide schema can generate.
            ("spark.sql.codegen.hugeMethodLimit", "8000"),
            ("spark.cleaner.referenceTracking.cleanCheckpoints", "true"),
            ("spark.python.sql.dataFrameDebugging.enabled", "false"),
            # Reports run many short stages, where codegen and rendering query plans dominate the runtime.
            ("spark.sql.codegen.cache.maxEntries", "2000"),
            ("spark.sql.artifact.isolation.enabled", "false"),
            ("spark.sql.ui.explainMode", "simple"),
            ("spark.ui.enabled", "false"),
            *(settings or {}).items(),
        ]
    )
    return SparkSession.builder.appName("fenscope").config(conf=conf).getOrCreate()


def set_default(spark: SparkSession, key: str, value: str) -> None:
    """Set a Spark config value unless it is already set on the session."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def get_table_buckets(spark: SparkSession) -> int:
    """Return the number of hash buckets (directories) for tables that support key lookups."""
    return int(
        spark.conf.get(TABLE_BUCKETS, None) or min(get_shuffle_partitions(spark), 256)
    )


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key in a single task; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, defaulting to one per core."""
    if configured := spark.conf.get(SHUFFLE_PARTITIONS, None):
        return int(configured)
    n_cores = spark.sparkContext.defaultParallelism
    # Executors may still be starting on a cluster, so use Spark's default as a lower bound.
    return (
        n_cores
        if _is_local(spark)
        else max(n_cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


def tasks_for(spark: SparkSession, n_rows: int) -> int:
    """Return the task count needed to sort or aggregate ``n_rows`` in memory, at least one per shuffle partition."""
    return max(
        get_shuffle_partitions(spark),
        -(-n_rows // int(spark.conf.get(TASK_ROWS, str(DEFAULT_TASK_ROWS)))),
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_folder_path(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified directory URI with a trailing slash, to prefix-match paths reported by Spark."""
    fs, path = resolve_hadoop_path(spark, directory)
    return fs.makeQualified(path).toString().rstrip("/") + "/"


def path_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists. Supports any file system that Spark can read."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then uses the scratch area of its default
    file system.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir
        and current_dir.startswith(qualify_folder_path(spark, configured_dir))
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        tmp_dir = spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
        sc.setCheckpointDir(qualify_folder_path(spark, f"{tmp_dir}/fenscope"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique directory path in shared storage, for output with no explicit destination."""
    parent_dir = spark.sparkContext.getLocalProperty(
        _SCRATCH_SCOPE
    ) or get_shared_folder(spark)
    return f"{parent_dir}/output-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a temporary directory for the block's scratch tables and delete it on exit.

    Output that must outlive the block has to use a path allocated before entering it. A scope applies to the
    current thread and to actions it submits through ``run_concurrently``. Scopes can be nested.
    """
    sc = spark.sparkContext
    scratch_dir = new_scratch_folder(spark)
    outer_scope, (fs, path) = sc.getLocalProperty(_SCRATCH_SCOPE), resolve_hadoop_path(
        spark, scratch_dir
    )
    fs.mkdirs(path)
    sc.setLocalProperty(_SCRATCH_SCOPE, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE, outer_scope)
        fs.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, which unlike ``checkpoint`` provides column pruning and size statistics.

    Required for iterative self-joins. A checkpoint inherits its plan's size estimate and each self-join
    squares it, until query planning is dominated by multiplying numbers with millions of digits.
    """
    scratch_dir = new_scratch_folder(df.sparkSession)
    df.write.parquet(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions in a thread pool so that small jobs do not underutilize the cluster."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
