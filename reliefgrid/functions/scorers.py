"""Pairwise string similarity scorers. The similarity join selects the candidate pairs to score."""

from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from itertools import combinations

# Weights for the token, partial and short partial components of ``weighted_ratio``.
TOKEN_WEIGHT = 0.95
PARTIAL_WEIGHT = 0.9
SHORT_PARTIAL_WEIGHT = 0.6

# Length ratios at which partial matching starts, and above which the short partial weight applies.
PARTIAL_MIN_LENGTH_RATIO = 1.5
SHORT_PARTIAL_LENGTH_RATIO = 8


def _lcs_lengths(a: str, others: Iterable[str]) -> Iterator[int]:
    """Yield the longest common subsequence (LCS) length of ``a`` and each string in ``others``.

    Uses the bit-parallel algorithm (Hyyrö, 2004).
    """
    char_masks: dict[str, int] = {}
    for index, char in enumerate(a):
        char_masks[char] = char_masks.get(char, 0) | 1 << index
    full_mask = (1 << len(a)) - 1
    for other in others:
        unmatched = full_mask
        for char in other:
            if char in char_masks:
                matches = unmatched & char_masks[char]
                unmatched = (unmatched + matches | unmatched - matches) & full_mask
        yield len(a) - unmatched.bit_count()


def subsequence_ratio(a: str, b: str) -> float:
    """Return the LCS similarity from 0 to 100: 200 * LCS length / combined length."""
    return 100.0 if a == b else 200 * next(_lcs_lengths(a, [b])) / (len(a) + len(b))


def gestalt_ratio(a: str, b: str, cutoff: float = 0.0) -> float:
    """Return the Ratcliff-Obershelp similarity from 0 to 1. Pairs below ``cutoff`` may score 0.

    The matching blocks form a common subsequence, so the much cheaper ``subsequence_ratio`` gives
    an upper bound that allows an early exit.
    """
    if subsequence_ratio(a, b) + 1e-9 < 100 * cutoff:
        return 0.0
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def _partial_ratio(a: str, b: str) -> float:
    """Return the best ratio between the shorter string and a sliding window over the longer one.

    Truncated windows at both ends are included.
    """
    if a in b or b in a:
        return 100.0
    ratios = []
    for shorter, longer in ((a, b), (b, a)):
        if (size := len(shorter)) <= len(longer):
            windows = [
                longer[max(end - size, 0) : end] for end in range(1, len(longer) + size)
            ]
            lengths = _lcs_lengths(shorter, windows)
            ratios += [
                200 * n / (size + len(window)) for n, window in zip(lengths, windows)
            ]
    return max(ratios)


def weighted_ratio(a: str, b: str) -> float:
    """Return a similarity from 0 to 100 that tolerates reordered tokens and substring matches."""
    tokens_a = sorted(a.split())
    tokens_b = sorted(b.split())
    if not tokens_a or not tokens_b:
        return 0.0
    shared_tokens = set(tokens_a) & set(tokens_b)
    token_sort_pair = (" ".join(tokens_a), " ".join(tokens_b))
    scores = [subsequence_ratio(a, b)]
    length_ratio = max(len(a), len(b)) / min(len(a), len(b))
    if length_ratio < PARTIAL_MIN_LENGTH_RATIO:
        token_diffs = (
            set(),
            set(tokens_a) - shared_tokens,
            set(tokens_b) - shared_tokens,
        )
        token_set_strings = [
            " ".join(sorted(shared_tokens) + sorted(diff)) for diff in token_diffs
        ]
        pairs = {token_sort_pair, *combinations(filter(None, token_set_strings), 2)} - {
            (a, b)
        }
        scores += [TOKEN_WEIGHT * subsequence_ratio(*pair) for pair in pairs]
    else:
        weight = (
            SHORT_PARTIAL_WEIGHT
            if length_ratio > SHORT_PARTIAL_LENGTH_RATIO
            else PARTIAL_WEIGHT
        )
        scores.append(weight * _partial_ratio(a, b))
        if shared_tokens or token_sort_pair != (a, b):
            token_score = 100 if shared_tokens else _partial_ratio(*token_sort_pair)
            scores.append(TOKEN_WEIGHT * weight * token_score)
    return round(max(scores), 6)
