"""NumPy helpers for ragged arrays: variable-length segments stored as flat values and offsets."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, next_values: np.ndarray | int) -> np.ndarray:
    """Update each sequence hash with the next element of its sequence."""
    return mix64(hashes * GOLDEN_GAMMA + next_values)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' UTF-8 bytes, and their offsets into that view."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets without copying the bytes."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def take_segments(
    offsets: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the value indices of the selected segments and their offsets within the selection."""
    lengths = offsets[segment_ids + 1] - offsets[segment_ids]
    new_offsets = lengths_to_offsets(lengths)
    return (
        np.repeat(offsets[segment_ids] - new_offsets[:-1], lengths)
        + np.arange(new_offsets[-1]),
        new_offsets,
    )


def concat_segments(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists in each segment into a single list."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def merge_by_position(parts: Sequence[tuple[np.ndarray, pa.Array]]) -> pa.Array:
    """Merge ``(positions, results)`` pairs into one array ordered by row position."""
    positions = np.concatenate([positions for positions, _ in parts])
    results = pa.concat_arrays([results for _, results in parts])
    return results.take(np.argsort(positions, kind="stable"))


def find(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(query_keys), -1)
    positions = np.searchsorted(sorted_keys, query_keys)
    return np.where(
        sorted_keys.take(positions, mode="clip") == query_keys, positions, -1
    )
