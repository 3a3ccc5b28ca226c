"""Score toxicity severity with cumulative-link ordinal regression (McCullagh, 1980).

A linear model over sparse text features gives each document a latent score, and ordered
thresholds map that score to a grade: ``P(grade > k) = sigmoid(w . x - threshold[k])``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefgrid.llm.arrays import (
    to_list_array,
    combine_hashes,
    find,
    hash_strings,
    lengths_to_offsets,
)
from reliefgrid.llm.probminhash import build_shingles
from reliefgrid.llm.tasks import (
    cache_per_worker,
    make_text_udf,
    text_of,
    with_struct_fields,
)
from reliefgrid.llm.training import (
    SPARSE_ROW_SCHEMA,
    SparseRows,
    collect_examples,
    sample_labelled_docs,
    sigmoid,
)
from reliefgrid.llm.words import Words
from reliefgrid.workspace import materialize_with_aggregates

_STEM_LENGTH = 4
_SHINGLE_WORDS = 5
_MIN_ODDS_RATIO = 3
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.2
_L1_PENALTY = 0.3
_L2_PENALTY = 0.01
_RESULT_SCHEMA = (
    "expected_severity double, toxic_probability double, grade int, toxic boolean"
)


@dataclass(frozen=True)
class OrdinalRegression:
    """Ordinal model with shared weights and increasing thresholds between adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def latent(self, rows: SparseRows) -> np.ndarray:
        """Return the latent score ``w . x`` of each row."""
        return rows.row_sums(self.weights[rows.indices] * rows.values)

    def exceedance(self, rows: SparseRows) -> np.ndarray:
        """Return ``P(grade > k)`` for each row and threshold ``k``."""
        return sigmoid(self.latent(rows)[:, None] - self.thresholds)

    @classmethod
    def fit(
        cls, rows: SparseRows, grades: np.ndarray, width: int
    ) -> "OrdinalRegression":
        """Maximize the likelihood with an elastic-net penalty, using projected Adam.

        Weights are constrained to be non-negative, so benign text cannot offset toxic terms.
        Thresholds are parameterized as the first threshold and log gaps, which keeps them ordered.
        """
        if not len(rows):
            return cls(np.zeros(width), np.array([np.inf]))
        params = np.zeros(width + max(grades.max(), 1))
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        for step in range(1, _TRAINING_STEPS + 1):
            gradient = cls._at(params, width)._gradient(rows, grades)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            step_size = (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * np.sqrt(1 - 0.95**step)
                / (1 - 0.9**step)
            )
            params -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            params[:width] = np.maximum(params[:width], 0)
        return cls._at(params, width)

    @classmethod
    def _at(cls, params: np.ndarray, width: int) -> "OrdinalRegression":
        return cls(
            params[:width], np.cumsum([params[width], *np.exp(params[width + 1 :])])
        )

    def _gradient(self, rows: SparseRows, grades: np.ndarray) -> np.ndarray:
        """Return the penalized loss gradient w.r.t. the weights, first threshold and log gaps."""
        latent = self.latent(rows)
        cutpoints = np.array([-np.inf, *self.thresholds, np.inf])
        p_above = sigmoid(latent - cutpoints[grades + 1])
        p_below = sigmoid(cutpoints[grades] - latent)
        gap_term = (np.exp(-np.diff(cutpoints)) / -np.expm1(-np.diff(cutpoints)))[
            grades
        ]
        entry_grads = (p_above - p_below)[rows.owners] * rows.values
        weight_grad = np.bincount(rows.indices, entry_grads, len(self.weights))
        cutpoint_grad = np.bincount(grades, p_below + gap_term, len(cutpoints))
        cutpoint_grad -= np.bincount(grades + 1, p_above + gap_term, len(cutpoints))
        gap_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * [
            1,
            *np.diff(self.thresholds),
        ]
        return np.concatenate(
            [weight_grad + _L1_PENALTY + _L2_PENALTY * self.weights, gap_grad]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the predictive words and stems, and the regression fitted on them."""

    terms: np.ndarray
    regression: OrdinalRegression
    text: str

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        grade: str = "grade",
        text: str = "text",
        id_column: str = "doc_id",
        split_flags_into: int = 1,
        max_rows: int = 40_000,
        max_terms: int = 50_000,
        max_entries: int = 6_000_000,
        min_evidence: float = 8.0,
    ) -> "ToxicityModel":
        """Train on ``labels`` with ordinal grades 0 (clean), 1, 2 and so on.

        The model is fitted on a deterministic sample of at most ``max_rows`` labelled documents
        with at most ``max_entries`` feature values in total. Its features are up to ``max_terms``
        words and stems associated with grades above 0, with a log-likelihood ratio of at least
        ``min_evidence``. Exact duplicates and most near-duplicates count as one example per grade.

        If the labels are binary, ``split_flags_into`` derives that many grades by ranking the
        flagged documents on their use of those terms and binning them by quantile.

        Null ids and null or negative grades are ignored. Duplicate ids count once, with their
        highest grade. With no labels, the model scores every document as clean.
        """
        grade_col = F.col(grade).cast("int")
        input_cols = [text_of(text).alias("text")]
        raw_sample_df = sample_labelled_docs(
            docs,
            labels,
            F.when(grade_col >= 0, grade_col),
            input_cols,
            id_column,
            max_rows,
        )
        sample_df, stats = materialize_with_aggregates(
            _deduplicate_sample(raw_sample_df),
            flagged=F.avg((F.col("label") > 0).cast("int")),
        )
        terms = _select_predictive_terms(
            sample_df, stats["flagged"] or 0.0, min_evidence, max_terms
        )
        features_udf = make_text_udf(
            lambda texts: _extract_features(texts, terms).to_arrow(), SPARSE_ROW_SCHEMA
        )
        rows, grades = collect_examples(sample_df, features_udf("text"), max_entries)
        if grades.max(initial=0) == 1:
            grades = _grade_by_quantile(
                rows.row_sums(rows.values), grades, split_flags_into
            )
        return cls(terms, OrdinalRegression.fit(rows, grades, len(terms)), text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``expected_severity``, ``toxic_probability``, the median ``grade`` and ``toxic``.

        A document is toxic if ``P(grade > 0)`` exceeds 0.5. Full texts are scored row by row
        without a shuffle, so duplicate rows and null ids are preserved. A null or empty text gets
        the lowest possible severity. Existing columns with these names are overwritten.
        """
        get_model = cache_per_worker(docs.sparkSession, lambda: self)

        def predict_severity(texts: pa.Array) -> dict[str, np.ndarray]:
            p_above = get_model().regression.exceedance(
                _extract_features(texts, get_model().terms)
            )
            grades = (p_above > 0.5).sum(axis=1, dtype=np.int32)
            return {
                "expected_severity": p_above.sum(axis=1),
                "toxic_probability": p_above[:, 0],
                "grade": grades,
                "toxic": grades > 0,
            }

        return with_struct_fields(
            docs, make_text_udf(predict_severity, _RESULT_SCHEMA)(self.text)
        )


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Keep the example with the lowest ``draw`` for each grade and minimum shingle hash.

    Duplicates are not independent evidence. Keeping them would make every rare word in a heavily
    duplicated toxic text look predictive of toxicity.
    """

    def min_shingle_hash(texts: pa.Array) -> pa.Array:
        min_hashes = np.array(
            [shingles.hashes[0] for shingles in build_shingles(texts, _SHINGLE_WORDS)]
        )
        return pa.array(min_hashes.view(np.int64))

    return (
        sample_df.withColumn(
            "family", make_text_udf(min_shingle_hash, "bigint")("text")
        )
        .groupBy("family", "label")
        .agg(F.min("draw").alias("draw"), F.min_by("text", "draw").alias("text"))
        .drop("family")
    )


def _term_hashes(words: Words) -> np.ndarray:
    """Return a 2 x n array with the hash of each vocabulary entry and the hash of its stem."""
    stems = pc.utf8_slice_codeunits(words.vocabulary, 0, _STEM_LENGTH)
    return np.stack(
        [hash_strings(words.vocabulary), combine_hashes(hash_strings(stems), 1)]
    )


def _count_terms(
    words: Words, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count distinct (text, term) pairs. ``term_ids`` maps vocabulary entries to terms, or -1."""
    word_term_ids = term_ids.take(words.codes, axis=1)
    pairs, counts = np.unique(
        (words.owners << 32 | word_term_ids)[word_term_ids >= 0], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _extract_features(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    words = Words.of_letters(texts)
    term_ids = find(terms, _term_hashes(words).ravel()).reshape(2, -1)
    rows, indices, counts = _count_terms(words, term_ids)
    return SparseRows.of_entries(rows, indices, 1 + np.log(counts), len(texts))


def _distinct_terms(texts: pa.Array) -> pa.Array:
    words = Words.of_letters(texts)
    hashes, term_ids = np.unique(_term_hashes(words), return_inverse=True)
    rows, indices, _ = _count_terms(words, term_ids.reshape(2, -1))
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    return to_list_array(hashes[indices].view(np.int64), offsets)


def _select_predictive_terms(
    sample_df: DataFrame, flagged_rate: float, min_evidence: float, max_terms: int
) -> np.ndarray:
    """Select terms associated with grades above 0, by odds ratio and log-likelihood ratio."""

    def llr_component(count: Column, base_rate: float) -> Column:
        return F.coalesce(
            count * F.log(F.try_divide(count, F.col("all") * base_rate)), F.lit(0.0)
        )

    terms = make_text_udf(_distinct_terms, "array<bigint>")("text")
    flagged_count = F.col("flagged")
    clean_count = F.col("all") - F.col("flagged")
    llr = llr_component(flagged_count, flagged_rate) + llr_component(
        clean_count, 1 - flagged_rate
    )
    has_high_odds_ratio = (
        flagged_count * (1 - flagged_rate)
        > _MIN_ODDS_RATIO * clean_count * flagged_rate
    )
    top_terms_df = (
        sample_df.select("label", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("all"), F.count_if(F.col("label") > 0).alias("flagged"))
        .filter(has_high_odds_ratio & (llr >= min_evidence))
        .orderBy(llr.desc(), "term")
        .limit(max_terms)
    )
    return np.sort(top_terms_df.toArrow()["term"].to_numpy().view(np.uint64))


def _grade_by_quantile(
    scores: np.ndarray, flags: np.ndarray, num_grades: int
) -> np.ndarray:
    """Grade flagged rows by quantiles of ``scores``. Ties share a grade; grades are contiguous."""
    bin_edges = np.quantile(scores[flags > 0], np.arange(1, num_grades) / num_grades)
    grades = flags.copy()
    grades[flags > 0] += np.unique_inverse(
        np.searchsorted(bin_edges, scores[flags > 0])
    )[1]
    return grades
