"""Weighted shingles, their probability Jaccard similarity, and ProbMinHash (Ertl, 2020)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reliefgrid.llm.arrays import (
    GOLDEN_GAMMA,
    combine_hashes,
    hash_strings,
    mix64,
    lengths_to_offsets,
)
from reliefgrid.llm.words import Words

_MAX_ARRIVALS_PER_STEP = 64


@dataclass(frozen=True)
class Shingles:
    """A text's distinct shingle hashes in ascending order, weighted by occurrence count."""

    hashes: np.ndarray
    weights: np.ndarray


def build_shingles(texts: pa.Array, width: int) -> list[Shingles]:
    """Hash each text's lower-cased ``width``-word n-grams. A shorter or empty text is one shingle."""
    words = Words.between_spaces(texts)
    hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    padded = np.insert(hashes, np.repeat(words.offsets[1:], width), 0)
    ngram_hashes = padded
    for shift in range(1, width):
        ngram_hashes = combine_hashes(ngram_hashes[:-1], padded[shift:])
    bounds = pairwise((words.offsets + width * np.arange(len(texts) + 1)).tolist())
    return [
        Shingles(
            *np.unique(
                ngram_hashes[start : max(end - 2 * width, start) + 1],
                return_counts=True,
            )
        )
        for start, end in bounds
    ]


def compute_signatures(shingle_sets: list[Shingles], num_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``num_registers`` shingle hashes for each text.

    Two signatures match in each register with probability equal to the texts' similarity.

    Every shingle seeds a Poisson process with its weight as the rate. Each arrival is assigned to
    a random register, which keeps the shingle that arrived earliest. A shingle's process stops
    once its time exceeds that of every register, so a text costs about
    ``shingles + num_registers * log(num_registers)`` arrivals.
    """
    hashes = np.concatenate([shingles.hashes for shingles in shingle_sets])
    weights = np.concatenate([shingles.weights for shingles in shingle_sets])
    row_ids = np.repeat(
        np.arange(len(shingle_sets)),
        [len(shingles.hashes) for shingles in shingle_sets],
    )
    min_times = np.full(len(shingle_sets) * num_registers, np.inf)
    signatures = np.zeros(len(shingle_sets) * num_registers, np.uint64)
    last_times, num_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        num_arrivals = min(num_drawn // 2 + 1, _MAX_ARRIVALS_PER_STEP)
        steps = np.arange(num_drawn + 1, num_drawn + num_arrivals + 1, dtype=np.uint64)[
            :, None
        ]
        random_bits = mix64(hashes + steps * GOLDEN_GAMMA)
        intervals = -np.log(((random_bits >> 20) + 0.5) / (1 << 44)) / weights
        times = (
            last_times + np.cumsum(intervals, axis=0)
            if num_arrivals > 1
            else last_times + intervals
        )
        registers = row_ids * num_registers + (
            (random_bits & 0xFFFFF) * num_registers >> 20
        ).astype(np.int64)
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        earliest_idx = np.flatnonzero(min_times[registers] == times)
        signatures[registers.ravel()[earliest_idx]] = hashes[earliest_idx % len(hashes)]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, num_registers).max(axis=1)[row_ids]
        )
        hashes = hashes[active]
        weights = weights[active]
        row_ids = row_ids[active]
        last_times = times[-1][active]
        num_drawn = num_drawn + num_arrivals
    return signatures.reshape(-1, num_registers)


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Compute the exact similarity: ``1 / sum_j max(x_j/x_i, y_j/y_i)`` summed over shared ``i``.

    Without repeated shingles this equals the plain Jaccard similarity. Sorting the shared shingles
    by ``x / y`` turns the inner sums into cumulative sums (Moulton and Jiang, 2018).
    """
    positions = np.searchsorted(right.hashes, left.hashes)
    is_shared = right.hashes.take(positions, mode="clip") == left.hashes
    x = left.weights[is_shared]
    y = right.weights[positions[is_shared]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    left_sums = left.weights.sum() - np.cumsum(x)
    right_sums = right.weights.sum() - y.sum() + np.cumsum(y)
    return float((1 / (left_sums / x + right_sums / y)).sum())


def similarity_upper_bounds(
    shingle_sets: list[Shingles], query_rows: np.ndarray
) -> Iterator[np.ndarray]:
    """For each text in ``query_rows``, yield an upper bound on its similarity to every text.

    If the shared shingles make up fractions ``a`` and ``b`` of the two texts' total weights, the
    similarity is at most ``1 / (1/a + 1/b - 1)``. The bound is exact without repeated shingles.
    """
    unique_hashes, codes = np.unique_inverse(
        np.concatenate([shingles.hashes for shingles in shingle_sets])
    )
    norm_weights = np.concatenate(
        [shingles.weights / shingles.weights.sum() for shingles in shingle_sets]
    )
    offsets = lengths_to_offsets([len(shingles.hashes) for shingles in shingle_sets])
    query_weights = np.zeros(len(unique_hashes))
    for row in query_rows:
        query_slice = slice(offsets[row], offsets[row + 1])
        query_weights[codes[query_slice]] = norm_weights[query_slice]
        matched_weights = query_weights[codes]
        query_weights[codes[query_slice]] = 0
        a, b = (
            np.add.reduceat(terms, offsets[:-1])
            for terms in (matched_weights, norm_weights * (matched_weights > 0))
        )
        yield np.divide(
            a * b, a + b - a * b, out=np.zeros(len(shingle_sets)), where=a > 0
        )
