"""Tests for benchmark contamination detection against a brute-force n-gram search."""

import random
import re

import pytest

from reliefgrid.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_corpus_df,
    make_edge_case_rows,
    prose,
)

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, passage in items:
        item_words = tokenize_words(passage)
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words) - width + 1) if item_words else ():
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 300])
def test_single_and_multi_pass_results_match_brute_force(spark, automaton_bytes):
    rng = random.Random(3)

    def make_random_text(n_words):
        return "".join(
            rng.choice(["a ", "B, ", "é-", "É\n", "7 "]) for _ in range(n_words)
        )

    items = [(n, make_random_text(rng.randint(3, 9))) for n in range(5, 13)]
    items += [
        items[0],
        (5, make_random_text(6)),
        (20, None),
        (21, "?!"),
        (None, "x"),
        (22, prose(-3)),
    ]
    rows = [
        (n, make_random_text(rng.randint(0, 200))) for n in range(60)
    ] + make_edge_case_rows()
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    result = find_contamination(
        make_corpus_df(spark, rows),
        benchmark,
        window=4,
        automaton_bytes=automaton_bytes,
    ).collect()
    assert len(result) == len(rows) and sum(row.n_hit > 0 for row in result) > 30
    for row in result:
        assert (row.n_words, row.n_hit, row.item_ids) == brute_force_contamination(
            row.text, items, 4
        )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark = spark.createDataFrame(
        [("q1", "Où est le café?", "Near the mill")],
        "name string, question string, answer string",
    )
    text = "😀 Asked: Où  EST,\nle café!! -- and then... NEAR the (mill), café near the millpond"
    docs = documents(spark, [text, "où est", "le café"])
    result = find_contamination(
        docs, benchmark, item_id="name", item_texts=["question", "answer"]
    )
    result = collect_by_id(result)
    span_texts = [text[span.start : span.end] for span in result[0].spans]
    assert span_texts == ["Où  EST,\nle café", "NEAR the (mill"] and result[
        0
    ].item_ids == ["q1"]
    assert result[1].spans == result[2].spans == []


def test_only_contaminated_rows_are_dropped(spark):
    item = prose(1, 30)
    nine_words = " ".join(item.split()[3:12])
    docs = make_corpus_df(
        spark, [(1, f"{prose(2)} {item.upper()}"), (2, nine_words), (3, None)]
    )
    clean_df = drop_contaminated(docs, spark.createDataFrame([(1, item)], ITEM_SCHEMA))
    assert sorted(clean_df.collect()) == sorted(docs.filter("doc_id > 1").collect())


def test_empty_inputs(spark):
    empty_benchmark = spark.createDataFrame([], ITEM_SCHEMA)
    (row,) = find_contamination(
        documents(spark, ["some words"]), empty_benchmark
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids) == (2, 0, [])
    assert (
        find_contamination(make_corpus_df(spark, []), empty_benchmark).collect() == []
    )
