"""Spark runtime helpers for shared scratch storage, checkpointing and bounded collects."""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_staged_paths: ContextVar[list[str]] = ContextVar("staged")

_LOCALITY_WAIT = "spark.locality.wait"
_CACHE_WAIT = "spark.locality.wait.process"
_cache_waiters: list[SparkSession] = []
_cache_wait_lock = threading.Lock()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark would use for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path for readers that do not know Spark's default file system."""
    if ":/" in path:
        return path.rstrip("/")
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().removeprefix("file:")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wireloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/wireloom/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back.

    Unlike a checkpoint, the result has size statistics and supports column pruning and predicate
    pushdown.
    """
    path = new_workspace(df.sparkSession, "stage")
    df.write.partitionBy(*partition_by).parquet(path)
    _staged_paths.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the directories created by ``stage`` in this context and delete them on exit."""
    created_paths: list[str] = []
    token = _staged_paths.set(created_paths)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for path in created_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. Lost partitions are recomputed."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def beside_cached_rows(spark: SparkSession, wait: str = "120s") -> Iterator[None]:
    """Temporarily set the process locality wait so tasks run where their partitions are cached.

    By default Spark schedules a task elsewhere after three seconds, which serialises and transfers
    all of its cached objects. User-configured locality settings take precedence over ``wait``.
    Contexts may safely overlap across threads.
    """
    conf = spark._jsc.sc().conf()
    with _cache_wait_lock:
        should_override = bool(_cache_waiters) or not any(
            map(conf.contains, (_LOCALITY_WAIT, _CACHE_WAIT))
        )
        if should_override:
            _cache_waiters.append(spark)
            conf.set(_CACHE_WAIT, wait)
    try:
        yield
    finally:
        with _cache_wait_lock:
            if should_override:
                _cache_waiters.remove(spark)
                if not _cache_waiters:
                    conf.remove(_CACHE_WAIT)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value and restore it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def max_partition_bytes(spark: SparkSession, size: int) -> AbstractContextManager[None]:
    """Temporarily cap file input splits at ``size`` bytes."""
    current_limit = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return setting(
        spark, "spark.sql.files.maxPartitionBytes", str(min(size, current_limit))
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether ``df`` has so few partitions that at least half the cores would be idle."""
    return 2 * df.rdd.getNumPartitions() <= get_parallelism(df.sparkSession)


def repartition_if_needed(df: DataFrame, *key: str) -> DataFrame:
    """Repartition an underpartitioned scan so that expensive per-row work uses all cores."""
    return (
        df.repartition(get_parallelism(df.sparkSession), *key)
        if is_underpartitioned(df)
        else df
    )


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary to split the method generated for chained projections.

    The JVM does not JIT-compile methods over 8,000 bytes, so they run several times slower.
    Coalescing to more partitions than ``df`` has leaves its data and partition count unchanged.
    """
    return df.coalesce(2**31 - 1)


def collect_scalar(df: DataFrame, agg_expr: str) -> Any:
    """Evaluate a SQL aggregate over all rows and return its value."""
    return df.selectExpr(agg_expr).collect()[0][0]


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}.")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int = 8
) -> list[Any]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def once(func: Callable[[], Any]) -> Callable[[], Any]:
    """Memoize ``func`` across threads: the first caller runs it while the others block."""
    lock, cached_func = threading.Lock(), cache(func)

    def wrapper() -> Any:
        with lock:
            return cached_func()

    return wrapper


def register_pickle_by_value(module_name: str) -> None:
    """Register a module for pickling by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
