"""Traverse the drive's folder hierarchy to find nested content that a folder link doesn't cover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefgrid.operators.lookup import Lookup
from reliefgrid.sources.links import FOLDER_TYPE, WORKBOOK_TYPES
from reliefgrid.workspace import materialize_with_aggregates


def compute_transitive_closure(edges: DataFrame) -> DataFrame:
    """Return the shortest distance (``steps``) from each ``top`` to each descendant (``below``).

    Each iteration joins the longest known paths to all known paths, doubling the depth covered.
    Self-pairs are excluded, and cycles terminate because they produce no new paths.
    """
    is_not_self_loop = F.col("top") != F.col("below")
    paths = edges.filter(is_not_self_loop).distinct().withColumn("steps", F.lit(1))
    depth = 1
    while True:
        paths, metrics = materialize_with_aggregates(paths, longest=F.max("steps"))
        if (metrics["longest"] or 0) < depth:
            return paths
        frontier = paths.filter(F.col("steps") == depth).select(
            "top", F.col("below").alias("via")
        )
        extensions = paths.select(
            F.col("top").alias("via"), "below", F.col("steps") + depth
        )
        paths = (
            paths.union(
                frontier.join(extensions, "via").drop("via").filter(is_not_self_loop)
            )
            .groupBy("top", "below")
            .agg(F.min("steps").alias("steps"))
        )
        depth *= 2


def count_nested_workbooks(listing: DataFrame) -> DataFrame:
    """Count the direct workbooks, nested workbooks, subfolders and levels of each untrashed folder.

    Files are pre-aggregated per folder, so only folders take part in the traversal.
    """
    entries = listing.filter(~F.col("trashed"))
    is_folder = F.col("mime_type") == FOLDER_TYPE
    folders = entries.filter(is_folder).select("source_id", "drive_key", "parent_key")
    child_counts = entries.groupBy(F.col("parent_key").alias("below")).agg(
        F.count("*").alias("entries"),
        F.count_if(is_folder).alias("folders"),
        F.count_if(F.col("mime_type").isin(*WORKBOOK_TYPES)).alias("workbooks"),
    )
    paths = compute_transitive_closure(
        folders.select("parent_key", "drive_key").toDF("top", "below")
    ).union(folders.select("drive_key", "drive_key", F.lit(0)).distinct())
    # In a cycle, a folder appears among its own descendants and must be excluded from the counts.
    self_count = F.col("below").eqNullSafe(F.col("parent_key")).cast("int")
    steps = F.col("steps")
    workbooks = F.col("workbooks")
    aggregations = {
        "direct_workbooks": F.sum(F.when(steps == 0, workbooks)),
        "nested_workbooks": F.sum(F.when(steps > 0, workbooks)),
        "subfolders": F.sum(F.col("folders") - self_count),
        "levels": F.max(F.when(F.col("entries") > self_count, steps + 1)),
    }
    return (
        Lookup.build(folders.withColumnRenamed("drive_key", "top"), "top")
        .join(paths, "inner")
        .join(child_counts, "below", "left")
        .groupBy("source_id")
        .agg(*[F.zeroifnull(expr).alias(name) for name, expr in aggregations.items()])
    )
