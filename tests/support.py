"""Helpers for running queries and comparing their results as multisets of rows."""

import csv
import math
import threading
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

# Exercise the large-data code paths on small inputs: no broadcasts, salted keys and many tasks.
CLUSTER_LIKE_CONF = {
    "spark.reliefgrid.broadcastLimitBytes": "-1",
    "spark.reliefgrid.rowsPerSalt": "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def configured(spark: SparkSession, config: dict[str, str]) -> Iterator[None]:
    for key, value in config.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in config:
            spark.conf.unset(key)


def get_executed_plan(df: DataFrame) -> str:
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the query plan of every Parquet write, including writes to scratch tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer: DataFrameWriter, path: str) -> None:
        df = writer._df
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        plans.append(explain(df._jdf.queryExecution(), "formatted"))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", write_and_record):
        yield plans


def find_table_scans(plans: list[str], path: str) -> list[str]:
    """Return the scan nodes for the table at ``path`` in plans captured by ``written_plans``."""
    return [node for plan in plans for node in plan.split("\n\n") if f"{path}]" in node]


@contextmanager
def shuffled_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Capture the size in bytes of each shuffle file written inside the ``with`` block."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(folder) for folder in block_manager.localDirsString()]
    sizes = []
    seen = set()
    original_write = DataFrameWriter.parquet

    def record_new_files() -> None:
        for path in {
            path for root in local_dirs for path in root.glob("*/shuffle_*.data")
        } - seen:
            seen.add(path)
            with suppress(FileNotFoundError):
                sizes.append(path.stat().st_size)

    def write_and_record(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        record_new_files()

    record_new_files()
    sizes.clear()
    with mock.patch.object(DataFrameWriter, "parquet", write_and_record):
        yield sizes
    record_new_files()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert row equality, counting duplicates, ignoring order and allowing a float tolerance."""
    actual, expected = (
        collect_rows(r) if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    if actual and expected:
        assert sorted(actual[0]) == sorted(expected[0])
    unmatched_by_key = defaultdict(list)
    for row in expected:
        unmatched_by_key[_non_float_key(row)].append(row)
    unexpected = []
    for row in actual:
        candidates = unmatched_by_key[_non_float_key(row)]
        match = next(
            (candidate for candidate in candidates if _floats_close(row, candidate)),
            None,
        )
        if match is None:
            unexpected.append(row)
        else:
            candidates.remove(match)
    missing = [row for candidates in unmatched_by_key.values() for row in candidates]
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, like {sorted(unexpected, key=_sort_key)[:2]}\n"
        f"{len(missing)} missing rows, like {sorted(missing, key=_sort_key)[:2]}"
    )


def run_duckdb_sql(sql: str, folder: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, values)) for values in result.fetchall()]


def _sort_key(row: dict) -> str:
    return repr(sorted(row.items()))


def _non_float_key(row: dict) -> tuple:
    return tuple(
        float if isinstance(row[name], float) else row[name] for name in sorted(row)
    )


def _floats_close(row: dict, other: dict) -> bool:
    float_cols = (name for name, value in row.items() if isinstance(value, float))
    return all(
        math.isclose(row[name], other[name], rel_tol=1e-9, abs_tol=1e-9)
        for name in float_cols
    )


def run_concurrently(
    spark: SparkSession, queries: dict[str, Callable], folder: str
) -> dict[str, Future]:
    """Run queries to completion in a thread pool, since a single query leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda query: collect_rows(query(spark, folder)), query)
            for name, query in queries.items()
        }


@contextmanager
def losing_the_executor(spark, times: int = 10, seconds_apart: float = 1.5):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        for _ in range(times):
            if not stop_event.wait(seconds_apart):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


def evaluate_expression(spark: SparkSession, expression: Column, texts: list) -> list:
    """Evaluate an expression over the ``text`` column and return one result per input text."""
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return df.select(expression).toArrow().column(0).to_pylist()


def read_csv_rows(folder: str | Path) -> list[list[str]]:
    """Return the header and rows of all CSV part files in a folder, parsed with ``csv.reader``."""
    headers, rows = set(), []
    for part_path in Path(folder).glob("part-*"):
        with part_path.open(encoding="utf-8", newline="") as file:
            header, *data_rows = csv.reader(file)
        headers.add(tuple(header))
        rows += data_rows
    assert len(headers) == 1
    return [list(headers.pop()), *rows]
