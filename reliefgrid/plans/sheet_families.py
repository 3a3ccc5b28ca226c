"""Detect duplicate and near-duplicate sheets based only on their content.

Two sheets are connected if they share at least two lines and at least half of the smaller sheet's
lines. Only the connected components (families) are needed, not every edge, so copies of a sheet
are never compared pairwise:

1. Sheets with identical sets of shared lines are connected to the one with the lowest ID. Each
   line also picks one of its sheets as an *anchor*, and a sheet is connected to any anchor that
   contains enough of its lines. This groups duplicates without pairwise comparison.
2. Sheets with the same fingerprint, size and group would produce the same remaining edges, so only
   one *representative* is kept.
3. A representative is only compared with groups that contain one of its rarest lines (the prefix
   filter of Chaudhuri et al., 2006) and that contain enough of its lines across all their sheets.
4. Only within those groups is it joined to individual sheets, using a skew join to split up
   frequent lines. The pruning introduces no false negatives.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliefgrid.operators.components import with_component_id
from reliefgrid.operators.lookup import Lookup, two_sided_skew_join
from reliefgrid.workspace import materialize


def cluster_similar_sheets(
    grid: DataFrame, min_cells: int = 5, min_shared_lines: int = 2
) -> DataFrame:
    """Return each sheet's ``distinct_lines``, family ID (lowest ``source_id``) and family size."""
    lines = materialize(_hash_distinct_lines(grid, min_cells))
    line_frequencies = (
        lines.groupBy("line")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    lines_with_frequency = Lookup.build(line_frequencies, "line").join(lines)
    sheet_stats = Lookup.build(
        _compute_sheet_stats(lines_with_frequency, min_shared_lines), "source_id"
    )
    shared_lines = sheet_stats.join(
        lines_with_frequency.filter(F.col("holders").isNotNull()), "inner"
    )

    initial_edges = _find_exact_duplicate_edges(sheet_stats.table).union(
        _find_anchor_edges(shared_lines)
    )
    grouped = with_component_id(sheet_stats.table, "source_id", initial_edges)
    grouped = grouped.withColumnRenamed("component", "group")
    representatives = (
        grouped.groupBy("group", "distinct_lines", "fingerprint")
        .agg(F.min("source_id").alias("source_id"))
        .select("source_id", "group")
    )
    representative_lines = materialize(
        Lookup.build(representatives, "source_id").join(shared_lines, "inner")
    )
    members = with_component_id(
        grouped, "group", _find_cross_group_edges(representative_lines)
    )

    family_sizes = members.groupBy("component").agg(F.count("*").alias("family_size"))
    return (
        Lookup.build(family_sizes, "component")
        .join(members, "inner")
        .select(
            "source_id",
            "distinct_lines",
            F.col("component").alias("family_id"),
            "family_size",
        )
    )


def _hash_distinct_lines(grid: DataFrame, min_cells: int) -> DataFrame:
    """Hash the non-empty cells of each row below the header and deduplicate within each sheet."""
    non_empty_cells = F.array_compact(F.array_remove("cells", ""))
    return (
        grid.filter(
            (F.col("row_no") > F.col("header_row"))
            & (F.size(non_empty_cells) >= min_cells)
        )
        .select(
            "source_id", F.unhex(F.sha2(F.to_json(non_empty_cells), 256)).alias("line")
        )
        .distinct()
    )


def _compute_sheet_stats(
    lines_with_frequency: DataFrame, min_shared_lines: int
) -> DataFrame:
    """Compute the per-sheet statistics used by the similarity search.

    ``needed`` is the minimum overlap that connects the sheet to one at least as large.
    ``rare_up_to`` is the prefix filter threshold on line frequency (``holders``): fewer than
    ``needed`` of the sheet's lines exceed it, so any sufficient overlap includes a line at or
    below it. ``typicality`` is high when the sheet's lines appear in many other sheets, and
    ``fingerprint`` is a 128-bit hash of the set of lines it shares with any other sheet.
    """
    sheet_window = Window.partitionBy("source_id")
    min_overlap = F.greatest(
        F.ceil(F.col("distinct_lines") / 2), F.lit(min_shared_lines)
    )
    hash_parts = ("low", "high")
    partial_hashes = [
        F.bit_xor(F.xxhash64(F.lit(part), "line")).alias(part) for part in hash_parts
    ]
    shared_line_hashes = [
        F.bit_xor(F.when(F.col("holders") > 1, F.col(part))) for part in hash_parts
    ]
    return (
        lines_with_frequency.groupBy(
            "source_id", F.coalesce("holders", F.lit(1)).alias("holders")
        )
        .agg(F.count("*").alias("count"), *partial_hashes)
        .withColumn("distinct_lines", F.sum("count").over(sheet_window))
        .withColumn(
            "as_common", F.sum("count").over(sheet_window.orderBy(F.desc("holders")))
        )
        .groupBy("source_id", "distinct_lines", min_overlap.alias("needed"))
        .agg(
            F.max(F.when(F.col("as_common") >= min_overlap, F.col("holders"))).alias(
                "rare_up_to"
            ),
            F.sum(F.pow("holders", 2) * F.col("count")).alias("typicality"),
            F.array(*shared_line_hashes).alias("fingerprint"),
        )
    )


def _find_exact_duplicate_edges(sheet_stats: DataFrame) -> DataFrame:
    eligible_sheets = sheet_stats.filter(F.col("rare_up_to") > 1)
    canonical_ids = eligible_sheets.groupBy("fingerprint").agg(
        F.min("source_id").alias("twin")
    )
    return (
        Lookup.build(canonical_ids, "fingerprint")
        .join(eligible_sheets)
        .select("source_id", "twin")
    )


def _find_anchor_edges(shared_lines: DataFrame) -> DataFrame:
    most_typical_sheet = F.max_by("source_id", F.struct("typicality", "source_id"))
    anchors = Lookup.build(
        shared_lines.groupBy("line").agg(most_typical_sheet.alias("anchor")), "line"
    )
    return (
        anchors.join(shared_lines, "inner")
        .groupBy("source_id", "anchor", "needed")
        .count()
        .filter(F.col("count") >= F.col("needed"))
        .select("source_id", "anchor")
    )


def _find_cross_group_edges(shared_lines: DataFrame) -> DataFrame:
    """Return pairs of groups where a sheet in one sufficiently overlaps a sheet in the other."""
    inverted_index = shared_lines.select(
        "line",
        F.col("source_id").alias("other"),
        F.col("group").alias("other_group"),
        F.col("distinct_lines").alias("other_lines"),
    )
    group_lines = materialize(inverted_index.select("line", "other_group").distinct())
    prefix_lines = shared_lines.filter(F.col("holders") <= F.col("rare_up_to"))
    prefix_matches = prefix_lines.join(group_lines, "line").filter(
        F.col("group") != F.col("other_group")
    )
    candidate_groups = (
        Lookup.build(
            prefix_matches.select("source_id", "other_group").distinct(), "source_id"
        )
        .join(shared_lines, "inner")
        .join(group_lines, ["line", "other_group"])
        .groupBy("source_id", "other_group", "needed")
        .count()
        .filter(F.col("count") >= F.col("needed"))
        .select("source_id", "other_group")
    )
    probes = Lookup.build(candidate_groups, "source_id").join(prefix_lines, "inner")
    candidate_pairs = (
        two_sided_skew_join(probes, inverted_index, ["line", "other_group"])
        .filter(F.col("distinct_lines") <= F.col("other_lines"))
        .select("source_id", "other")
        .distinct()
    )
    return (
        Lookup.build(candidate_pairs, "source_id")
        .join(shared_lines, "inner")
        .join(inverted_index, ["other", "line"])
        .groupBy("source_id", "other", "group", "other_group", "needed")
        .count()
        .filter(F.col("count") >= F.col("needed"))
        .select("group", "other_group")
    )
