"""Read and validate activity mappings that users upload as CSV files or workbooks."""

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reliefgrid.functions.text import empty_to_null
from reliefgrid.schemas import FIVE_W, OPCEN, ReportFormat
from reliefgrid.settings import InvalidInputError
from reliefgrid.sources import csv_text, xlsx
from reliefgrid.sources.files import (
    get_content_column,
    read_file_content,
    add_file_identifiers,
    list_files,
)
from reliefgrid.workspace import materialize

log = logging.getLogger(__name__)

# Accepted upload headers for each mapping field, in order of precedence.
MAPPING_HEADER_ALIASES = {
    "raw_item_name": ("RawItemName",),
    "sector": ("Sector",),
    "sub_sector": ("Sub - Sector", "Sub Sector", "Sub-Sector"),
    "activity": ("Activity",),
    "materials": ("Assistance? Materials/service",),
    "unit": ("Unit",),
    "quantity": ("Quantity",),
    "people_per_beneficiary": ("People_Per_Beneficiary",),
    "unit_cost": ("COST",),
    "primary_beneficiary": ("Primary Beneficiary Served",),
    "duplicate_flag": ("Duplicate_Mapping_Flag",),
}

# Data rows are numbered from 1. Row 0 summarizes the file and has null headings if it is unreadable.
_DECODED_SCHEMA = pa.schema(
    [
        ("mapping_id", pa.int64()),
        ("map_ord", pa.int64()),
        ("headings", pa.list_(pa.string())),
        ("cells", pa.list_(pa.string())),
        ("mapping_rows", pa.int64()),
    ]
)


def validate_mapping(mapping: DataFrame, report_format: ReportFormat) -> DataFrame:
    """Validate a mapping's required columns for a report and add missing optional ones as null."""
    required = ("map_ord", *report_format.mapping_fields)
    if missing := [name for name in required if name not in mapping.columns]:
        raise InvalidInputError(
            f"The {report_format.name} report needs the mapping columns {missing}."
        )
    missing_optional = [
        name for name in MAPPING_HEADER_ALIASES if name not in mapping.columns
    ]
    full_mapping = mapping.withColumns(dict.fromkeys(missing_optional, F.lit(None)))
    return full_mapping.select(
        "map_ord", *[F.col(name).cast("string") for name in MAPPING_HEADER_ALIASES]
    )


def get_usable_column_name(report_format: ReportFormat) -> str:
    """Return the ``MappingUploads.verdicts`` column that flags uploads valid for a report format."""
    return f"usable_{report_format.name.lower()}"


class MappingUploads:
    """Mapping uploads (``mapping_id``, ``file_name``, ``file_bytes`` or ``path``), decoded once."""

    def __init__(self, files: DataFrame):
        self._files = files
        uploads = files.select("mapping_id", "file_name", get_content_column(files))
        self._decoded = materialize(
            uploads.mapInArrow(_decode_uploads, from_arrow_schema(_DECODED_SCHEMA))
        )

    def rows(self) -> DataFrame:
        """Return all readable uploads' rows in the default mapping schema, with ``mapping_id``."""

        def get_cell_by_header(aliases: tuple[str, ...]) -> Column:
            positions = [
                F.nullif(F.array_position("headings", name), F.lit(0))
                for name in aliases
            ]
            return empty_to_null(
                F.get("cells", (F.coalesce(*positions) - 1).cast("int"))
            )

        fields = [
            get_cell_by_header(aliases).alias(name)
            for name, aliases in MAPPING_HEADER_ALIASES.items()
        ]
        return self._decoded.where(F.col("map_ord") > 0).select(
            "mapping_id", "map_ord", *fields
        )

    def verdicts(self) -> DataFrame:
        """Return validation results per upload: readability, missing headers and usable formats."""

        def missing_headers(report_format: ReportFormat) -> Column:
            required = F.lit(
                [
                    MAPPING_HEADER_ALIASES[name][0]
                    for name in report_format.mapping_fields
                ]
            )
            return F.coalesce(F.array_except(required, "headings"), required)

        return self._decoded.where(F.col("map_ord") == 0).select(
            "mapping_id",
            F.col("headings").isNotNull().alias("readable"),
            "mapping_rows",
            F.array_join(missing_headers(FIVE_W), "|").alias("missing_headings"),
            *[
                (F.size(missing_headers(fmt)) == 0).alias(get_usable_column_name(fmt))
                for fmt in (FIVE_W, OPCEN)
            ],
        )

    def rejected(self, report_format: ReportFormat) -> DataFrame:
        """Return the validation results of uploads that are invalid for a report format."""
        return self.verdicts().where(~F.col(get_usable_column_name(report_format)))

    def newest_usable(self, report_format: ReportFormat) -> int | None:
        """Return the ``mapping_id`` of the latest upload, by ``uploaded_at``, valid for a report."""
        usable = self.verdicts().where(get_usable_column_name(report_format))
        timestamped = usable.join(
            self._files.select("mapping_id", "uploaded_at"), "mapping_id"
        )
        latest_id = timestamped.agg(
            F.max_by("mapping_id", F.struct("uploaded_at", "mapping_id"))
        ).first()[0]
        if latest_id is None:
            log.warning("No uploaded mapping suits the %s report.", report_format.name)
        return latest_id

    def mapping(self, mapping_id: int | None) -> DataFrame:
        """Return one upload as a mapping table, or an empty table if ``mapping_id`` is ``None``."""
        return (
            self.rows()
            .where(F.col("mapping_id") == F.lit(mapping_id))
            .drop("mapping_id")
        )


def read_mapping(
    spark: SparkSession, path: str, report_format: ReportFormat = FIVE_W
) -> DataFrame:
    """Read a single .csv or .xlsx mapping file and validate it for a report format."""
    file_df = add_file_identifiers(list_files(spark, path)).withColumnRenamed(
        "source_id", "mapping_id"
    )
    uploads = MappingUploads(file_df)
    results = uploads.verdicts().take(2)
    if len(results) != 1 or not results[0].readable:
        raise InvalidInputError(f"{path} is not one readable CSV file or workbook.")
    if not results[0][get_usable_column_name(report_format)]:
        raise InvalidInputError(
            f"{path} lacks the headings {results[0].missing_headings}."
        )
    log.info("The mapping has %d rows.", results[0].mapping_rows)
    return uploads.mapping(results[0].mapping_id)


def _decode_uploads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for upload in (upload for batch in batches for upload in batch.to_pylist()):
        rows = _read_upload(upload)
        headers = None if rows is None else rows.pop(1, [])
        data_rows = [cells for _, cells in sorted((rows or {}).items())]
        metadata = {"mapping_id": upload["mapping_id"], "headings": headers}
        records = [
            metadata | {"map_ord": n, "cells": cells}
            for n, cells in enumerate(data_rows, 1)
        ]
        summary = metadata | {"map_ord": 0, "mapping_rows": len(data_rows)}
        yield pa.RecordBatch.from_pylist([summary, *records], _DECODED_SCHEMA)


def _read_upload(upload: dict) -> dict[int, list] | None:
    reader = (
        csv_text.read_rows if upload["file_name"].endswith(".csv") else xlsx.read_tab
    )
    try:
        return reader(read_file_content(upload))
    except (OSError, xlsx.CorruptWorkbookError):
        return None
