"""Process report uploads as they arrive. They may be months late, so there is no watermark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reliefgrid.functions.measures import is_flagged
from reliefgrid.functions.numbers import sum_or_zero
from reliefgrid.operators.lookup import Lookup
from reliefgrid.operators.uploads import prepare_records
from reliefgrid.sinks.lake import Lake
from reliefgrid.sinks.store import BUCKET, Store
from reliefgrid.streaming import runner
from reliefgrid.streaming.runner import INPUT_FILE_COLUMN

_INTAKE_SCHEMA = (
    "intake_day date, prov_code string, records bigint, flagged bigint, individuals double, "
    f"total_cost double, {BUCKET} int"
)


def start_upload_stream(
    uploads: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Upsert report batch rows from ``read_parquet_stream`` into the lake.

    A late-arriving older upload never overwrites a newer one. Input file names are committed with
    their rows, so a stream with a new checkpoint skips files that were already ingested.
    """

    def upsert_batch(batch: DataFrame, label: str) -> None:
        processed_files = Lookup.build(
            lake.store.read("input_files", f"{INPUT_FILE_COLUMN} string"),
            INPUT_FILE_COLUMN,
        )
        all_files = processed_files.table.union(
            batch.select(INPUT_FILE_COLUMN)
        ).distinct()
        records = prepare_records(processed_files.join(batch, "anti"))
        lake.upsert_unless_outdated(records, label, notes={"input_files": all_files})

    return runner.start(uploads, lake.store, upsert_batch, interval)


def read_daily_intake(store: Store) -> DataFrame:
    """Read the table maintained by ``start_intake_stream``."""
    return store.read("daily_intake", _INTAKE_SCHEMA).drop(BUCKET)


def start_intake_stream(
    uploads: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Aggregate submitted and flagged row counts, individuals and cost by day and province."""
    day = F.col("submitted_at").cast("date")
    keys = ["intake_day", "prov_code"]
    daily_metrics = (
        uploads.withColumn("intake_day", day)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_flagged(F.col("validation_status"))).alias("flagged"),
            sum_or_zero("individuals").alias("individuals"),
            sum_or_zero("total_cost").alias("total_cost"),
        )
    )
    return runner.start_upsert_stream(
        daily_metrics, store, "daily_intake", _INTAKE_SCHEMA, keys, interval
    )
