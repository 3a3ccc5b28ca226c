"""Similarity measures and their blocking keys for exact similarity joins.

Two names that reach a measure's cutoff always share at least ``keys_needed`` keys. An equi-join
on the keys therefore finds every match without generating or scoring most non-matching pairs.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reliefgrid.functions import scorers
from reliefgrid.functions.reuse import evaluate_once
from reliefgrid.functions.text import split_chars, char_ngrams

# Tolerance that prevents floating-point error from pruning a pair that meets a bound exactly.
_EPSILON = 1e-6

_MAX_GROUPS = 9
_MAX_SEGMENT_WIDTH = 8
_COUNTER_BITS = ("first", "second", "third", "fourth")
_MAX_ZONES = 8


def _apply_scorer(
    scorer: Callable[[str, str], float], probe: Column, candidate: Column
) -> Column:
    @F.arrow_udf("double")
    def similarity(probes: pa.Array, candidates: pa.Array) -> pa.Array:
        return pa.array(
            map(scorer, probes.to_pylist(), candidates.to_pylist()), pa.float64()
        )

    # Mark as nondeterministic, or Spark runs the UDF for both the cutoff filter and the projection.
    return similarity.asNondeterministic()(probe, candidate)


def lcs_length(a: Column, b: Column) -> Column:
    """Return the longest common subsequence (LCS) length of two short strings, without a UDF.

    Element k of the accumulator is the length of the shortest prefix of ``b`` that has a common
    subsequence of length k with the characters of ``a`` processed so far.
    """

    def update_prefix_ends(ends: Column, char: Column) -> Column:
        def find_next_match(offset: Column) -> Column:
            return F.nullif(F.position(char, b, offset + 1), F.lit(0))

        extended = F.concat(F.array(F.lit(0)), F.transform(ends, find_next_match))
        return F.array_compact(
            F.zip_with(ends, extended, lambda old, new: F.least(old, new))
        )

    initial = F.array(F.lit(0)).cast("array<int>")
    return (
        F.size(
            F.aggregate(F.array_remove(split_chars(a), ""), initial, update_prefix_ends)
        )
        - 1
    )


@dataclass(frozen=True)
class SimilarityMeasure(ABC):
    """Base class for name similarity measures. ``cutoff`` is the minimum score for a match."""

    cutoff: float

    @abstractmethod
    def probe_keys(self, name: Column) -> Column:
        """Return the blocking keys for a name on the probe side of the join."""

    @abstractmethod
    def candidate_keys(self, name: Column) -> Column:
        """Return the blocking keys for a name on the candidate side of the join."""

    def keys_to_index(self, name: Column) -> Column:
        """Return how many ``candidate_keys`` must be indexed. Any subset of that size suffices."""
        return F.lit(2**31 - 1)

    def may_match(self, probe: Column, candidate: Column) -> Column:
        """Apply a final prefilter that is cheaper than scoring and has no false negatives."""
        return F.lit(True)

    @abstractmethod
    def profile(self, name: Column) -> Column:
        """Return the features used by ``keys_needed``, precomputed once per name."""

    @abstractmethod
    def keys_needed(self, probe: Column, candidate: Column) -> Column:
        """Return the minimum key overlap for a match, or null if the two profiles cannot match."""

    @abstractmethod
    def score(self, probe: Column, candidate: Column) -> Column:
        """Return the similarity score of two names."""


class SubsequenceRatio(SimilarityMeasure):
    """LCS similarity from 0 to 100: 200 * LCS length / combined length.

    A match is at most d insertions and deletions away, so by the pigeonhole principle one of any
    d + 1 disjoint parts of the candidate is unchanged. Short names are split by partitioning the
    alphabet: each part is the subsequence of characters in one group. Every part draws on the whole
    name, so a common suffix like 'High School' doesn't put all schools in the same block. Long
    names need more parts than the alphabet provides and are split into contiguous segments (the
    partition filter of Li et al., 2011). Each segment is keyed by its zone (position bucket). There
    are a third more segments than required, so frequent ones can be left out of the index.
    """

    @property
    def _share(self) -> float:
        """Minimum fraction of both names' characters that a matching pair has in common."""
        return self.cutoff / 100 - _EPSILON

    @property
    def _edits_per_character(self) -> float:
        return 2 * (1 - self._share) / self._share

    @property
    def _piece_width(self) -> int:
        """Segment width that gives every long name more segments than required."""
        return min(
            max(math.floor(0.75 / self._edits_per_character), 1), _MAX_SEGMENT_WIDTH
        )

    @property
    def _zones(self) -> int:
        """Number of zones per name, chosen so that a match shifts a segment by at most one zone."""
        return min(
            max(math.floor((2 - self._share) / (2 - 2 * self._share)), 1), _MAX_ZONES
        )

    def _zoned(
        self, name: Column, segment: Column, start: Column, shift: int = 0
    ) -> Column:
        return F.concat_ws(
            "@", F.floor(start * self._zones / F.length(name)) + shift, segment
        )

    def _parts(self, length: Column) -> Column:
        return (F.floor(length * self._edits_per_character) + 1).cast("int")

    @staticmethod
    def _by_letter_group(name: Column, num_groups: Column) -> Column:
        def build_key(chars: Column, group_id: Column) -> Column:
            group_chars = F.filter(
                chars, lambda char: F.ascii(char) % num_groups == group_id
            )
            return F.concat_ws("", num_groups, group_id, group_chars)

        group_ids = F.sequence(F.lit(0), num_groups - 1)
        return evaluate_once(
            split_chars(name),
            lambda chars: F.transform(group_ids, partial(build_key, chars)),
        )

    def candidate_keys(self, name: Column) -> Column:
        num_parts = self._parts(F.length(name))
        width = self._piece_width
        segments = F.regexp_extract_all(name, F.lit(f"(?s).{{{width}}}"), 0)
        segment_keys = F.transform(
            segments, lambda segment, i: self._zoned(name, segment, i * width)
        )
        return F.when(num_parts > _MAX_GROUPS, segment_keys).otherwise(
            self._by_letter_group(name, num_parts)
        )

    def keys_to_index(self, name: Column) -> Column:
        return self._parts(F.length(name))

    def probe_keys(self, name: Column) -> Column:
        def build_zone_keys(segment: Column, start: Column) -> Column:
            shifts = (-1, 0, 1) if self._zones > 1 else (0,)
            return F.array(
                *[self._zoned(name, segment, start, shift) for shift in shifts]
            )

        max_ratio = (2 - self._share) / self._share
        min_parts = self._parts(F.length(name) / max_ratio)
        max_parts = self._parts(F.length(name) * max_ratio)
        group_counts = F.filter(
            F.lit([*range(1, _MAX_GROUPS + 1)]),
            lambda n: n.between(min_parts, max_parts),
        )
        group_keys = F.flatten(
            F.transform(group_counts, lambda n: self._by_letter_group(name, n))
        )
        segments = char_ngrams(name, self._piece_width)
        segment_keys = F.array_distinct(
            F.flatten(F.transform(segments, build_zone_keys))
        )
        return F.concat(
            group_keys,
            F.when(max_parts > _MAX_GROUPS, segment_keys).otherwise(F.array()),
        )

    def profile(self, name: Column) -> Column:
        """Return the name's length and its character counts, encoded as Johnson counters.

        Each increment flips exactly one bit. The counters wrap around instead of saturating, so
        characters that two names share cannot mask their differences.
        """

        def build_profile(length: Column, *bitmasks: Column) -> Column:
            fields = [bits.alias(field) for bits, field in zip(bitmasks, _COUNTER_BITS)]
            return F.struct(length.alias("length"), *fields)

        def increment(acc: Column, char: Column) -> Column:
            bit = F.call_function(
                "shiftleft", F.lit(1).cast("bigint"), F.ascii(char) % 64
            )
            old = [acc[field] for field in _COUNTER_BITS]
            shifted = [F.bitwise_not(old[-1]), *old[:-1]]
            flips = [
                bits.bitwiseXOR(new).bitwiseAND(bit) for bits, new in zip(old, shifted)
            ]
            return build_profile(
                acc["length"],
                *[bits.bitwiseXOR(flip) for bits, flip in zip(old, flips)],
            )

        zeros = [F.lit(0).cast("bigint")] * len(_COUNTER_BITS)
        return F.aggregate(
            split_chars(name), build_profile(F.length(name), *zeros), increment
        )

    def may_match(self, probe: Column, candidate: Column) -> Column:
        # Safe prefilter: Levenshtein distance never exceeds the indel distance used by the score.
        max_edits = (F.length(probe) + F.length(candidate)) * (1 - self._share)
        return (
            F.call_function("levenshtein", probe, candidate, max_edits.cast("int")) >= 0
        )

    def keys_needed(self, probe: Column, candidate: Column) -> Column:
        # Each insertion or deletion changes the length by one and flips at most one counter bit.
        diff_masks = [
            probe[field].bitwiseXOR(candidate[field]) for field in _COUNTER_BITS
        ]
        min_edits = F.greatest(
            F.abs(probe["length"] - candidate["length"]),
            sum(map(F.bit_count, diff_masks)),
        )
        max_edits = (probe["length"] + candidate["length"]) * (1 - self._share)
        return F.when(min_edits <= max_edits, 1)

    def score(self, probe: Column, candidate: Column) -> Column:
        return _apply_scorer(scorers.subsequence_ratio, probe, candidate)


class GestaltRatio(SubsequenceRatio):
    """Ratcliff-Obershelp similarity from 0 to 1, used for activity names.

    The subsequence ratio is an upper bound, so the same blocking keys find every match.
    """

    @property
    def _share(self) -> float:
        return self.cutoff - _EPSILON

    def score(self, probe: Column, candidate: Column) -> Column:
        return _apply_scorer(
            partial(scorers.gestalt_ratio, cutoff=self.cutoff), probe, candidate
        )


class WeightedRatio(SimilarityMeasure):
    """Best of full-string, token and partial similarity from 0 to 100, used for place names.

    The blocking keys are the character bigrams of the space-padded name, which are invariant to
    word order. An edit destroys at most one bigram of a common subsequence, so a match must share a
    minimum number of bigrams (the count filter of Gravano et al., 2001). Names too short for that
    minimum to be positive fall back to joining on unigrams.
    """

    def _pairs_needed(self, length: Column) -> Column:
        full_cutoff = self.cutoff / 100 - _EPSILON
        if 3 * full_cutoff <= 2:
            return F.lit(0.0)
        partial_cutoff = min(full_cutoff / scorers.PARTIAL_WEIGHT, 1.0)
        return F.least(
            length * (3 * full_cutoff - 2) + 1,
            length * ((3 * partial_cutoff - 2) / (2 - partial_cutoff)) - 1,
        )

    def _keys(self, name: Column, offered: str, sought: str) -> Column:
        def build_unigram_keys(prefix: str) -> Column:
            return F.array_distinct(
                F.transform(split_chars(name), lambda c: F.concat(F.lit(prefix), c))
            )

        bigrams = char_ngrams(F.concat(F.lit(" "), name, F.lit(" ")), 2)
        can_use_bigrams = self._pairs_needed(self.profile(name)["word_length"]) > 0
        fallback = F.when(can_use_bigrams, F.array()).otherwise(
            build_unigram_keys(sought)
        )
        return F.when(
            name != "", F.concat(bigrams, build_unigram_keys(offered), fallback)
        )

    def probe_keys(self, name: Column) -> Column:
        return self._keys(name, offered="<", sought=">")

    def candidate_keys(self, name: Column) -> Column:
        return self._keys(name, offered=">", sought="<")

    def profile(self, name: Column) -> Column:
        words = F.array_distinct(F.split(name, " +"))
        return F.struct(
            F.length(name).alias("length"),
            F.length(F.array_join(words, " ")).alias("word_length"),
            words.alias("words"),
        )

    def keys_needed(self, probe: Column, candidate: Column) -> Column:
        min_bigrams = self._pairs_needed(
            F.least(probe["word_length"], candidate["word_length"])
        )
        has_common_word = F.arrays_overlap(probe["words"], candidate["words"])
        min_overlap = F.when(has_common_word, 1.0).otherwise(min_bigrams)
        if self.cutoff <= 100 * scorers.SHORT_PARTIAL_WEIGHT:
            return min_overlap
        lengths = (probe["length"], candidate["length"])
        return F.when(
            F.greatest(*lengths)
            <= scorers.SHORT_PARTIAL_LENGTH_RATIO * F.least(*lengths),
            min_overlap,
        )

    def score(self, probe: Column, candidate: Column) -> Column:
        return _apply_scorer(scorers.weighted_ratio, probe, candidate)
