"""Expressions for normalizing and matching a sheet's header row, given as an array of cells."""

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from reliefgrid.functions.reuse import built_once, evaluate_once
from reliefgrid.functions.similarity import lcs_length
from reliefgrid.functions.text import normalize_whitespace
from reliefgrid.settings import Settings

# Column roles.
STATIC = "static"
ACTIVITY = "activity"
DROPPED = "dropped"


def normalize_headers(cells: Column) -> Column:
    """Name blank headers 'Unnamed: n', suffix duplicates '.1', '.2', and normalize whitespace."""

    def fill_blank(cell: Column, index: Column) -> Column:
        return F.when(cell != "", cell).otherwise(F.concat(F.lit("Unnamed: "), index))

    def suffix_duplicates(names: Column) -> Column:
        def normalize_name(name: Column, index: Column) -> Column:
            prior_count = index - F.size(F.array_remove(F.slice(names, 1, index), name))
            suffix = F.when(F.array_position(names, name) <= index, prior_count)
            return normalize_whitespace(F.concat_ws(".", name, suffix))

        return F.transform(names, normalize_name)

    return evaluate_once(F.transform(cells, fill_blank), suffix_duplicates)


def _max_edit_distance(name: str, settings: Settings) -> int:
    """Return the maximum number of insertions and deletions for a header to match ``name``."""
    return math.floor(2 * len(name) * (100 / settings.header_cutoff - 1) + 1e-9)


def _split_into_segments(name: str, settings: Settings) -> list[str]:
    """Split a name into max edit distance + 1 segments, so any match contains one unchanged."""
    count = _max_edit_distance(name, settings) + 1
    return [
        name[i * len(name) // count : (i + 1) * len(name) // count]
        for i in range(count)
    ]


def _may_match(text: Column, name: str, settings: Settings) -> Column:
    return reduce(or_, map(text.contains, _split_into_segments(name.lower(), settings)))


def static_match_upper_bound(cells: Column, settings: Settings) -> Column:
    """Return a cheap upper bound on the number of static columns matched by a row's cells."""

    def count_possible_matches(text: Column) -> Column:
        names = settings.static_columns.values()
        return sum(_may_match(text, name, settings).cast("int") for name in names)

    return evaluate_once(
        F.lower(normalize_whitespace(F.array_join(cells, "|"))), count_possible_matches
    )


def match_static_column(header: Column, settings: Settings) -> Column:
    """Fuzzy-match a normalized, lowercase header to a static column.

    Return a struct with the score and name, or null if no column reaches the cutoff. Nearly all
    headers skip the full comparison, because they either match a name exactly or contain no
    segment of any name.
    """
    names = list(settings.static_columns.values())
    segment_pattern = "|".join(
        re.escape(segment)
        for name in names
        for segment in _split_into_segments(name.lower(), settings)
    )
    candidates = [
        F.struct(
            F.lit(name).alias("name"),
            F.lit(name.lower()).alias("lowered"),
            F.lit(_max_edit_distance(name.lower(), settings)).alias("edits"),
        )
        for name in names
    ]

    def build_match(score: Column, order: Column, name: Column) -> Column:
        return F.struct(score.alias("score"), order.alias("order"), name.alias("name"))

    def is_within_edit_distance(candidate: Column) -> Column:
        # Safe prefilter: Levenshtein distance never exceeds the indel distance used by the score.
        return (
            F.call_function(
                "levenshtein", header, candidate["lowered"], candidate["edits"]
            )
            >= 0
        )

    def score_candidate(candidate: Column, index: Column) -> Column:
        common_length = lcs_length(header, candidate["lowered"])
        ratio = (
            200 * common_length / (F.length(header) + F.length(candidate["lowered"]))
        )
        return build_match(ratio, -index, candidate["name"])

    exact_position = F.array_position(
        F.lit([name.lower() for name in names]), header
    ).cast("int")
    exact_match = build_match(
        F.lit(100.0), F.lit(0), F.get(F.lit(names), exact_position - 1)
    )
    scores = F.transform(
        F.filter(F.array(*candidates), is_within_edit_distance), score_candidate
    )
    best_match = F.array_max(
        F.filter(scores, lambda match: match["score"] >= settings.header_cutoff)
    )
    return F.when(exact_position > 0, exact_match).when(
        header.rlike(segment_pattern), best_match
    )


@built_once
def describe_columns(header_cells: str, settings: Settings) -> Column:
    """Return a struct of col_no, header, static_name and role for each cell in a header row.

    If several headers match the same static column, the highest-scoring one (leftmost on ties) is
    'static' and the rest are 'dropped'. A header that matches no static column is an 'activity'.
    """

    def match_header(header: Column, index: Column) -> Column:
        match = evaluate_once(
            F.lower(header), lambda lowered: match_static_column(lowered, settings)
        )
        return F.struct(
            (index + 1).alias("col_no"), header.alias("header"), match.alias("match")
        )

    def assign_roles(columns: Column) -> Column:
        def describe(column: Column) -> Column:
            name = column["match"]["name"]
            score = column["match"]["score"]

            def is_preferred(other: Column) -> Column:
                score_diff = other["match"]["score"] - score
                is_left = other["col_no"] < column["col_no"]
                has_same_name = other["match"]["name"].eqNullSafe(name)
                return has_same_name & (
                    (score_diff > 0) | ((score_diff == 0) & is_left)
                )

            role = F.when(name.isNull(), ACTIVITY).when(
                F.exists(columns, is_preferred), DROPPED
            )
            return F.struct(
                column["col_no"].alias("col_no"),
                column["header"].alias("header"),
                name.alias("static_name"),
                role.otherwise(STATIC).alias("role"),
            )

        return F.transform(columns, describe)

    return evaluate_once(
        F.transform(normalize_headers(F.col(header_cells)), match_header), assign_roles
    )


def cell_address(col_no: Column, row_no: Column) -> Column:
    """Return a cell's address in A1 notation, such as 'J12' or 'AA3'."""
    letters = []
    min_col_no = 1
    for position in range(6):
        digit = F.floor((col_no - min_col_no) / 26**position) % 26
        letters.insert(0, F.when(col_no >= min_col_no, F.char(digit + ord("A"))))
        min_col_no += 26 ** (position + 1)
    return F.concat_ws("", *letters, row_no)
