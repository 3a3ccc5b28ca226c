"""Scratch storage in the cluster's shared checkpoint directory for reused intermediate results.

Intermediate results are written as Parquet instead of being cached. This way they survive executor
loss, downstream steps benefit from column pruning, and Spark has accurate size statistics.
The library only ever deletes the current run's own scratch tables and failed writes.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import Context, ContextVar, copy_context
from functools import cache
from typing import Any

from pyarrow import fs
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

# For rows that are small on disk: only a per-file row limit keeps a task from reading millions.
SMALL_FILE_OPTIONS = {"compression": "zstd", "maxRecordsPerFile": 100_000}

# A sort task needs about 20x the on-disk size of its input in memory.
BYTES_PER_SORT = 16 << 20

_SMALL_BYTES_PER_CORE = 8 << 20
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


class _ProcessState:
    """Process-local state. Code serialized to the executors gets a fresh instance there."""

    def __init__(self) -> None:
        self.choosing_folder = threading.Lock()
        self.scope: ContextVar[list[tuple[Any, Any]]] = ContextVar(
            "scratch tables of the scope"
        )

    def __reduce__(self) -> tuple[type, tuple]:
        return type(self), ()


_state = _ProcessState()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without one."""
    with _state.choosing_folder:
        sc = spark.sparkContext
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if folder:
            return folder.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reliefgrid-"))
        return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/reliefgrid/{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that Spark and every task resolve it the same way."""
    # Hadoop would parse the text before a colon in a bare file name as a URI scheme.
    is_absolute = re.match(r"/|[\w+.-]+:/", path)
    file_system, hadoop_path = resolve_hadoop_path(
        spark, path if is_absolute else f"./{path}"
    )
    return file_system.makeQualified(hadoop_path).toString()


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path that a task needs for a ``qualify_path`` result.

    All characters in the path are treated literally.
    """
    scheme, authority, path = re.fullmatch(r"(?s)([^:]+):(//[^/]*)?(.*)", uri).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    scheme = "s3" if scheme == "s3a" else scheme
    file_system, root = fs.FileSystem.from_uri(f"{scheme}:{authority or '//'}/")
    return file_system, root.rstrip("/") + path


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    file_system, target_path = resolve_hadoop_path(spark, target)
    can_move = not file_system.exists(target_path) and file_system.mkdirs(
        target_path.getParent()
    )
    if not (
        can_move
        and file_system.rename(resolve_hadoop_path(spark, source)[1], target_path)
    ):
        raise OSError(f"Could not move {source} to {target}")


@contextmanager
def written_aside(spark: SparkSession, folder: str, target: str) -> Iterator[str]:
    """Yield a staging path in ``folder``, and move it to ``target`` only if the block succeeds."""
    staging_path = f"{folder}/_unfinished-{uuid.uuid4().hex}"
    try:
        yield staging_path
    except BaseException:
        file_system, hadoop_path = resolve_hadoop_path(spark, staging_path)
        file_system.delete(hadoop_path, True)
        raise
    move(spark, staging_path, target)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of library-created entries in ``folder``, or ``[]`` if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch the listing as a single string to avoid one JVM call per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return re.findall(rf"/{re.escape(hadoop_path.getName())}/([^/,}}]+)[,}}]", listing)


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a new scratch directory.

    It is deleted when the enclosing ``scratch_scope`` ends, or on application exit if there is none.
    """
    folder = new_checkpoint_path(spark, "scratch")
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if (scope := _state.scope.get(None)) is None:
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
    else:
        scope.append((file_system, hadoop_path))
    return folder


def materialize(
    df: DataFrame,
    read_session: SparkSession | None = None,
    options: Mapping | None = None,
) -> DataFrame:
    """Write ``df`` to Parquet in a new scratch directory and read it back."""
    spark = read_session or df.sparkSession
    path = f"{new_scratch_dir(spark)}/table"
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_aggregates(
    df: DataFrame,
    read_session: SparkSession | None = None,
    options: Mapping | None = None,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute global aggregates in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        materialize(df.observe(observation, *metrics), read_session, options),
        observation.get,
    )


def materialize_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize ``df`` as a bucketed table that can be grouped by ``key`` without a shuffle.

    Bucketing requires a catalog entry. The entry is dropped immediately; the data files remain.
    """
    spark = df.sparkSession
    table_name = f"reliefgrid_scratch_{uuid.uuid4().hex}"
    path = qualify_path(spark, f"{new_scratch_dir(spark)}/table")
    writer = df.write.format("parquet").bucketBy(num_buckets, key)
    with splits_of_at_most(spark, BYTES_PER_SORT):
        writer.saveAsTable(table_name, path=path, compression="zstd")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def with_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Return an RDD-backed DataFrame with the same rows and partitions, so jobs share its shuffle.

    Each job on a DataFrame reruns the shuffle, whereas jobs on the same RDD reuse its output.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they don't accumulate during long runs."""
    scratch_dirs: list[tuple[Any, Any]] = []
    token = _state.scope.set(scratch_dirs)
    try:
        yield
    finally:
        _state.scope.reset(token)
        for file_system, hadoop_path in scratch_dirs:
            file_system.delete(hadoop_path, True)


def lazy_persistent(factory: Callable[[], Any]) -> Callable[[], Any]:
    """Defer ``factory`` until first use and cache its result, outliving any ``scratch_scope``."""
    return cache(lambda: Context().run(factory))


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame that has too few files to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    is_small = (
        size < num_cores * _SMALL_BYTES_PER_CORE and len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores) if is_small else df


@contextmanager
def splits_of_at_most(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily cap each task's input split at about ``size`` bytes."""
    previous = spark.conf.get(_MAX_PARTITION_BYTES_KEY, None)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if previous is not None and parse_bytes(previous) <= size:
        yield
        return
    spark.conf.set(_MAX_PARTITION_BYTES_KEY, size)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_MAX_PARTITION_BYTES_KEY)
        else:
            spark.conf.set(_MAX_PARTITION_BYTES_KEY, previous)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> tuple[Any, ...]:
    """Run independent steps concurrently, so that short jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return tuple(future.result() for future in futures)
