"""List uploaded files on executors and read each file in the task that decodes it.

Spark's built-in file source skips empty files and names starting with ``_`` or ``.``, treats
brackets as glob patterns and fails on colons. Upload names are user-controlled, so this module
treats every path literally. Files can be on a shared mount or any file system that Arrow supports.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefgrid.settings import Settings
from reliefgrid.workspace import resolve_arrow_path, qualify_path

ANY_EXTENSION = ("",)

_PATHS_PER_BATCH = 10_000


def get_workbook_extensions(settings: Settings) -> tuple[str, ...]:
    """Return the file extensions accepted as reports, which are matched case-insensitively."""
    return (".xls", ".xlsx", ".xlsm", *[".csv"] * settings.accept_csv)


def list_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    endings: tuple[str, ...] = ANY_EXTENSION,
) -> DataFrame:
    """List the ``path`` of each file in the given folders that matches ``endings``, non-recursively.

    Non-directory paths are passed through, so a missing file is reported when it is read.
    """
    qualified_paths = [
        qualify_path(spark, path)
        for path in ([paths] if isinstance(paths, str) else paths)
    ]
    paths_df = spark.createDataFrame(
        pa.table({"place": pa.array(qualified_paths, pa.string())})
    )
    return _expand_paths(paths_df, endings)


def watch_folder(
    spark: SparkSession, folder: str, endings: tuple[str, ...]
) -> DataFrame:
    """Return a stream in which each micro-batch is a full folder listing, as in ``list_files``."""
    reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return _expand_paths(
        reader.load().select(F.lit(qualify_path(spark, folder)).alias("place")), endings
    )


def add_file_identifiers(
    files: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Add identifier columns for each ``path``.

    By default, ``file_name`` is the base name and ``source_id`` is a hash of the path. An upload
    service stores files under generated names to avoid collisions. If its ``catalog`` is given,
    it supplies the identifier columns for each ``stored_name`` that it lists.
    """
    id_columns = {"source_id": F.xxhash64("path"), "file_name": F.col("stored_name")}
    stored_files = files.select(
        "path", F.substring_index("path", "/", -1).alias("stored_name")
    )
    if catalog is not None:
        stored_files = stored_files.join(
            catalog.withColumn("is_listed", F.lit(True)), "stored_name", "left"
        )
        for name in id_columns.keys() & catalog.columns:
            id_columns[name] = F.when(F.col("is_listed"), F.col(name)).otherwise(
                id_columns[name]
            )
    return stored_files.withColumns(id_columns).drop("stored_name", "is_listed")


def get_content_column(files: DataFrame) -> str:
    """Return the name of the content column: ``file_bytes`` if present, otherwise ``path``."""
    return "file_bytes" if "file_bytes" in files.columns else "path"


def read_file_content(file: dict) -> bytes | None:
    """Return a row's ``file_bytes`` or read its ``path``. Raises ``OSError`` if the read fails."""
    if "file_bytes" in file:
        return file["file_bytes"]
    file_system, path = resolve_arrow_path(file["path"])
    with file_system.open_input_file(path) as source:
        return source.read()


def _expand_paths(paths_df: DataFrame, endings: tuple[str, ...]) -> DataFrame:
    return paths_df.mapInArrow(partial(_expand_path_batches, endings), "path string")


def _expand_path_batches(
    endings: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["place"].to_pylist()):
        (file_system, path), file_paths = resolve_arrow_path(uri), [uri]
        if file_system.get_file_info(path).type == fs.FileType.Directory:
            file_paths = [
                f"{uri.rstrip('/')}/{entry.base_name}"
                for entry in file_system.get_file_info(fs.FileSelector(path))
                if entry.type != fs.FileType.Directory
                and entry.base_name.lower().endswith(endings)
            ]
        yield from pa.table({"path": pa.array(file_paths, pa.string())}).to_batches(
            _PATHS_PER_BATCH
        )
