"""Tests for the perfect hash and for boilerplate removal against a Counter-based reference."""

from collections import Counter

import numpy as np
import pytest

from reliefgrid.llm.line_dedup import LineIndex
from reliefgrid.llm.perfect_hash import PerfectHash
from tests.llm.corpus import documents, make_corpus_df, make_edge_case_rows, prose


@pytest.mark.parametrize("size", [1, 2, 64, 50_000])
def test_hash_is_minimal_perfect_and_compact(size):
    keys = np.random.default_rng(size).integers(1 << 64, size=size, dtype=np.uint64)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert (
        perfect_hash.bits.nbytes + perfect_hash.set_before.nbytes < 100 + size * 6 / 8
    )
    assert perfect_hash.slots(keys + np.uint64(1)).max() < size


@pytest.mark.parametrize("at_least, min_documents", [(1, 2), (2, 3), (10, 10)])
def test_line_removal_matches_brute_force(spark, at_least, min_documents):
    shared_lines = [f"Shared line {n} É" for n in range(1, 300)]
    rows = [
        (n, "\n".join([prose(n), "", *shared_lines[n:], " \t"])) for n in range(299)
    ]
    rows += [
        (300, " SHARED line 9 É\r\nshared line 8 é"),
        (301, "mine\n" * 20),
        *make_edge_case_rows(),
    ]
    docs = make_corpus_df(spark, rows)
    index = LineIndex.build(docs, at_least=at_least, lines_per_shard=10)
    result = index.split_off(docs, min_documents).collect()

    def normalize(line):
        return line.encode().strip().lower()

    doc_counts = Counter(
        k
        for _, text in rows
        for k in set(map(normalize, (text or "").split("\n")))
        if k
    )
    assert len(result) == len(rows) and index.shards > 16
    for row in result:
        lines = (row.text or "").split("\n")
        retained_lines = [
            line for line in lines if doc_counts[normalize(line)] < min_documents
        ]
        assert (row.n_lines, row.n_dropped) == (
            len(lines),
            len(lines) - len(retained_lines),
        )
        assert row.kept_text == "\n".join(retained_lines)


def test_removal_preserves_other_columns_without_join_or_shuffle(spark):
    docs = make_corpus_df(spark, [(1, "menu\nfirst"), (2, "Menu"), (3, None)])
    clean_df = LineIndex.build(docs).remove(docs, 2)
    assert (
        clean_df.collect()
        == make_corpus_df(spark, [(1, "first"), (2, ""), (3, None)]).collect()
    )
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_threshold_below_index_minimum_is_rejected(spark):
    docs = documents(spark, ["a"])
    with pytest.raises(ValueError, match="fewer than 5"):
        LineIndex.build(docs, at_least=5).remove(docs, 4)


def test_empty_input(spark):
    docs = make_corpus_df(spark, [])
    assert LineIndex.build(docs).split_off(docs).collect() == []
