"""Write a stream to a store with exactly-once semantics for each micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reliefgrid.sinks.store import Store, upserted
from reliefgrid.workspace import scratch_scope

INPUT_FILE_COLUMN = "input_file"


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, bytes_per_batch: int = 8 << 30
) -> DataFrame:
    """Stream a folder's Parquet files, including late arrivals, and add an ``input_file`` column.

    A backlog is processed in micro-batches of about ``bytes_per_batch``; no file is dropped.
    """
    reader = spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=bytes_per_batch
    )
    stream = reader.schema(schema).parquet(folder)
    return stream.withColumn(INPUT_FILE_COLUMN, F.col("_metadata.file_path"))


def start(
    stream: DataFrame,
    store: Store,
    commit_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream, or resume it from the checkpoint in the store's folder.

    Args:
        stream: New rows, or the updated rows of a streaming aggregation.
        store: The target store. Only one stream may write to a store at a time.
        commit_batch: Commits a micro-batch to the store under the given label. Spark may replay
            the last micro-batch after a restart, so the label serves as an idempotency key. It
            includes the checkpoint's query ID because batch IDs restart from 0 with a new
            checkpoint.
        interval: The trigger interval, such as '1 minute'. If omitted, the stream processes all
            available input and stops, which suits a scheduled job.
    """

    def commit_once(batch: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        label = f"stream-{query_id}-batch-{batch_id}"
        store.resume()
        if store.is_done(label):
            # Spark only commits streaming state when the batch output is consumed.
            batch.write.format("noop").mode("append").save()
        else:
            with scratch_scope():
                commit_batch(batch, label)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.path}/_checkpoint")
        .trigger(**trigger)
        .foreachBatch(commit_once)
        .start()
    )


def start_upsert_stream(
    stream: DataFrame,
    store: Store,
    table: str,
    schema: str,
    keys: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table, rewriting only the buckets that change."""

    def upsert_batch(batch: DataFrame, label: str) -> None:
        updates, buckets = store.touched(batch, keys)
        existing = store.read(table, schema, buckets)
        store.commit(label, overwrite={table: upserted(existing, updates, keys)})

    return start(stream, store, upsert_batch, interval)
