"""Read a deployment's Parquet tables from a single folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reliefgrid import schemas

# Schemas of machine-generated tables. Manually maintained tables are inferred, then validated.
_DECLARED_SCHEMAS = {
    "sheet_rows": schemas.SHEET_ROW_SCHEMA,
    "workbook_files": schemas.WORKBOOK_FILE_SCHEMA,
    "drive_files": schemas.DRIVE_FILE_SCHEMA,
    "run_requests": schemas.REQUEST_SCHEMA,
    "cell_edits": schemas.CELL_EDIT_SCHEMA,
    "report_batches": schemas.REPORT_BATCH_SCHEMA,
    "lake_records": schemas.LAKE_SCHEMA,
    "record_reviews": schemas.REVIEW_SCHEMA,
}


@dataclass(frozen=True)
class Tables:
    """``tables["sheet_rows"]`` reads ``<folder>/sheet_rows.parquet``, a file or a folder."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        return self.spark.read.load(path, "parquet", _DECLARED_SCHEMAS.get(name))
