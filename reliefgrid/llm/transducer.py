"""A minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, 2000)."""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from reliefgrid.llm.arrays import (
    to_list_array,
    find,
    lengths_to_offsets,
    take_segments,
    utf8_bytes,
)

# Label of the final arc of every word. This byte never occurs in valid UTF-8.
_END_MARKER = 0xFF


@dataclass(frozen=True)
class Transducer:
    """A transducer stored as flat arrays that can be used directly from a memory map.

    ``arcs`` holds ``256 * state + byte`` in ascending order. Arc ``i`` leads to ``targets[i]`` and
    emits ``outputs[output_offsets[i]:output_offsets[i + 1]]``. The last state is the start state.
    """

    arcs: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, entries: Mapping[str, Sequence[int]]) -> "Transducer":
        """Build the minimal transducer for a mapping of short words to token ids.

        Each id is emitted as soon as the input prefix determines it. States with identical arcs
        are then merged, so words share suffixes as well as prefixes.
        """
        sorted_entries = sorted(
            (word.encode() + bytes([_END_MARKER]), tuple(ids))
            for word, ids in entries.items()
        )
        words = [word for word, _ in sorted_entries]
        outputs = [ids for _, ids in sorted_entries]
        states: dict[tuple, int] = {(): 0}

        def build_state(start: int, stop: int, depth: int, num_emitted: int) -> int:
            arcs = []
            while start < stop:
                byte = words[start][depth]
                group_end = bisect_right(
                    words, byte, start + 1, stop, key=itemgetter(depth)
                )
                prefix = (
                    commonprefix(outputs[start:group_end])
                    if group_end - start > 1
                    else outputs[start]
                )
                target = (
                    0
                    if byte == _END_MARKER
                    else build_state(start, group_end, depth + 1, len(prefix))
                )
                arcs.append((byte, target, prefix[num_emitted:]))
                start = group_end
            return states.setdefault(tuple(arcs), len(states))

        build_state(0, len(words), 0, 0)
        arcs = [arc for state in states for arc in state]
        sources = np.repeat(np.arange(len(states)), [len(state) for state in states])
        return cls(
            (256 * sources + [byte for byte, _, _ in arcs]).astype(np.uint32),
            np.array([target for _, target, _ in arcs], np.uint32),
            lengths_to_offsets([len(ids) for _, _, ids in arcs]).astype(np.int32),
            np.array([token for _, _, ids in arcs for token in ids], np.int32),
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return the indices and token ids of the matched words, using a vectorized traversal."""
        data, offsets = utf8_bytes(words)
        data = np.insert(data, offsets[1:], _END_MARKER)
        word_idx = np.arange(len(words))
        cursors = offsets[:-1] + word_idx
        states = np.full(
            len(words), self.arcs[-1] >> 8 if len(self.arcs) else 0, np.uint32
        )
        is_match = np.zeros(len(words), bool)
        emissions = [np.empty((2, 0), np.int64)]
        while len(word_idx):
            arcs = find(self.arcs, states << 8 | data[cursors])
            word_idx, cursors, arcs = (
                array[arcs >= 0] for array in (word_idx, cursors, arcs)
            )
            has_output = self.output_offsets[arcs] < self.output_offsets[arcs + 1]
            emissions.append(np.stack([word_idx[has_output], arcs[has_output]]))
            has_next = data[cursors] != _END_MARKER
            is_match[word_idx[~has_next]] = True
            word_idx, cursors = word_idx[has_next], cursors[has_next] + 1
            states = self.targets[arcs[has_next]]
        word_idx, arcs = np.hstack(emissions)
        word_idx, arcs = word_idx[is_match[word_idx]], arcs[is_match[word_idx]]
        output_idx, token_offsets = take_segments(
            self.output_offsets, arcs[np.argsort(word_idx, kind="stable")]
        )
        word_arc_offsets = lengths_to_offsets(
            np.bincount(word_idx, minlength=len(words))[is_match]
        )
        return np.flatnonzero(is_match), to_list_array(
            self.outputs[output_idx], token_offsets[word_arc_offsets]
        )
