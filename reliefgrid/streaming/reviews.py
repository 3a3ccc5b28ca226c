"""Maintain the latest verdict for each record as validators submit reviews concurrently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reliefgrid.plans.reviews import latest_review_agg
from reliefgrid.sinks.store import BUCKET, Store, upserted
from reliefgrid.streaming import runner

_KEY_COLUMNS = ["record_hash"]
_HASH_COUNT_SCHEMA = f"record_hash string, lake_rows bigint, {BUCKET} int"
_STATUS_SCHEMA = (
    "record_hash string, reviews bigint, verdict string, reviewer string, "
    f"reviewed_at timestamp_ntz, lake_rows bigint, {BUCKET} int"
)


def read_review_status(store: Store) -> DataFrame:
    """Read the table maintained by ``start_review_stream``."""
    return store.read("review_status", _STATUS_SCHEMA).drop(BUCKET)


def start_review_stream(
    reviews: DataFrame, lake: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest verdict per reviewed record hash, handling late and duplicate reviews.

    The first run counts the lake's rows by hash. After that, each micro-batch reads and writes
    only the buckets of the hashes that it changes.
    """
    store.resume()
    if not store.is_done("lake-sizes"):
        hash_counts = lake.groupBy(*_KEY_COLUMNS).agg(F.count("*").alias("lake_rows"))
        store.commit(
            "lake-sizes",
            overwrite={"lake_sizes": store.bucketed(hash_counts, _KEY_COLUMNS)},
        )

    def upsert_batch(batch: DataFrame, label: str) -> None:
        updates, buckets = store.touched(batch, _KEY_COLUMNS)
        row_counts = store.read("lake_sizes", _HASH_COUNT_SCHEMA, buckets).drop(BUCKET)
        enriched = updates.join(row_counts, _KEY_COLUMNS, "left").withColumn(
            "lake_rows", F.zeroifnull("lake_rows")
        )
        existing = store.read("review_status", _STATUS_SCHEMA, buckets)
        store.commit(
            label,
            overwrite={"review_status": upserted(existing, enriched, _KEY_COLUMNS)},
        )

    latest_review = latest_review_agg(
        "verdict", "reviewer", "reviewed_at", counts=F.col("verdict").isNotNull()
    )
    statuses = (
        reviews.dropDuplicates(["review_id"])
        .groupBy("record_hash")
        .agg(F.count("*").alias("reviews"), latest_review.alias("latest"))
        .select("record_hash", "reviews", "latest.*")
    )
    return runner.start(statuses, store, upsert_batch, interval)
