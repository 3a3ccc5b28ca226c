"""Test scorers against reference implementations and the similarity join against brute force."""

import random
import string
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reliefgrid.functions import scorers
from reliefgrid.functions.similarity import (
    GestaltRatio,
    SubsequenceRatio,
    WeightedRatio,
    lcs_length,
)
from reliefgrid.operators.matching import ActivityMatcher
from reliefgrid.operators.similarity_join import NameIndex
from tests.brute_force import values
from tests.support import assert_same_rows

NAMES = st.text("abcé  ", max_size=25).map(str.strip)


@settings(max_examples=500, deadline=None, database=None)
@given(NAMES, NAMES)
def test_scorers_match_reference_implementations(a, b):
    assert scorers.subsequence_ratio(a, b) == values.ratio(a, b)
    assert scorers.gestalt_ratio(a, b) == values.gestalt(a, b)
    assert scorers.weighted_ratio(a, b) == values.weighted(a, b)


def test_known_scores():
    assert (
        scorers.gestalt_ratio("tide", "diet"),
        scorers.gestalt_ratio("diet", "tide"),
    ) == (0.25, 0.5)
    assert scorers.gestalt_ratio("ab" * 200 + "x", "y" + "ab" * 200) == 400 / 401
    assert scorers.weighted_ratio("davao", "davao del sur") == 90
    assert scorers.weighted_ratio("sur del davao", "davao del sur") == 95
    assert scorers.weighted_ratio("o", "davao del sur") == 60


def generate_similar_names(seed: int, alphabet: str) -> list[str]:
    """Generate names of varying length, many differing only by a few edits or by word order."""
    rng, names = random.Random(seed), [""]
    for length in (1, 1, 2, 3, 4, 5, 7, 9, 10, 11, 14, 18, 20, 27, 36, 40, 41, 60):
        variants = ["".join(rng.choices(alphabet, k=length))]
        for _ in range(9):
            name = rng.choice(variants)
            pos = rng.randrange(len(name) + 1)
            edited = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randrange(2) :]
            )
            variants.append(
                rng.choice([edited] * 4 + [name[pos:], " ".join(name.split()[::-1])])
            )
        names += variants
    return sorted({name.strip() for name in names})


@pytest.mark.parametrize(
    "measure, score",
    [
        *[(SubsequenceRatio(cutoff), values.ratio) for cutoff in (70, 90, 100)],
        *[(GestaltRatio(cutoff), values.gestalt) for cutoff in (0.6, 0.8, 0.9)],
        *[(WeightedRatio(cutoff), values.weighted) for cutoff in (55, 70, 80, 90, 100)],
    ],
    ids=lambda value: getattr(value, "__name__", str(value)),
)
def test_similarity_join_returns_exactly_the_pairs_meeting_cutoff(
    spark, measure, score
):
    rarest_keys = type(measure) is SubsequenceRatio
    names = sorted(
        {
            *generate_similar_names(1, "ab "),
            *generate_similar_names(2, "aeioulmnrst1ж𐐨  "),
        }
    )
    names_df = spark.createDataFrame([(name,) for name in names], "probe string")
    actual_df = NameIndex(
        names_df.toDF("candidate"), measure, rarest_keys=rarest_keys
    ).matches(names_df)
    pairs = [
        {"probe": a, "candidate": b, "score": score(a, b)}
        for a, b in product(names, names)
    ]
    assert_same_rows(
        actual_df, [pair for pair in pairs if pair["score"] >= measure.cutoff]
    )


def test_candidate_pairs_grow_linearly_for_non_matching_names_with_common_prefix(spark):
    rng, pair_counts = random.Random(4), []
    for size in (400, 800):
        suffixes = [
            "".join(rng.choices(string.ascii_lowercase, k=16)) for _ in range(size)
        ]
        names = [
            (f"barangay multi-purpose evacuation center {suffix}",)
            for suffix in suffixes
        ]
        names_df = spark.createDataFrame(names, "probe string")
        index = NameIndex(
            names_df.toDF("candidate"), SubsequenceRatio(90), rarest_keys=True
        )
        pair_counts.append(index.pairs(names_df).count())
    assert 400 <= pair_counts[0] < 500 and pair_counts[1] < 2.3 * pair_counts[0]


def test_lcs_length_matches_reference_implementation(spark):
    pairs = list(product(generate_similar_names(3, "abc🌊 ")[::3], repeat=2))
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    lengths = pairs_df.select(lcs_length(F.col("a"), F.col("b"))).collect()
    assert [row[0] for row in lengths] == [
        values.common_subsequence(a, b) for a, b in pairs
    ]


def test_activity_matcher_uses_inclusive_cutoff_and_breaks_ties_by_row_order(spark):
    mapping_names = [
        "Food Packs",
        "food packs ",
        "Jerry Cans",
        "Hot Meals",
        "Shelter Kit B",
        "Shelter Kit A",
        None,
    ]
    mapping_df = spark.createDataFrame(
        list(enumerate(mapping_names)), "map_ord long, raw_item_name string"
    )
    expected = {
        "FOOD PACKS": "Food Packs",
        "Food Packs.1": "Food Packs",
        "Jerry Cant": "Jerry Cans",
        "Hot Meels": None,
        "Shelter Kit C": "Shelter Kit B",
        "Food Packs " * 2000: None,
    }
    names_df = spark.createDataFrame(
        [(name,) for name in expected], "raw_item_name string"
    )
    matched_df = ActivityMatcher(mapping_df.repartition(5)).match(names_df)
    assert (
        dict(matched_df.select("raw_item_name", "matched_name").collect()) == expected
    )
