"""NumPy views of Arrow columns, and word hashing that avoids creating Python strings."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_SLICE_BYTES = 2 * 2**20
# Chunk size at which the values and their temporary arrays fit in the CPU cache.
_CACHED_VALUES = 2**14


@cache
def reuse_freed_memory() -> None:
    """Avoid most page faults when this process allocates temporary arrays of a few megabytes.

    glibc retains free memory up to twice the size of the largest freed allocation under 32 MB,
    and returns the rest to the OS. This has no effect with other allocators.
    """
    np.empty(31 * 2**20, np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    bits = values.astype(np.uint64) + _HASH_MULTIPLIER
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    return bits ^ (bits >> np.uint64(31))


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one element to it."""
    return mix64(hashes * _HASH_MULTIPLIER + next_values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """Return the position of each element within its segment, counting from ``starts``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each contiguous segment, or 0 for an empty segment."""
    sums = np.zeros(len(lengths), values.dtype)
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0]
    )
    return sums


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which all ``columns`` are constant."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def index_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``known``, or -1 if it is missing."""
    return pc.index_in(values, value_set=pa.array(known)).fill_null(-1).to_numpy()


class HashIndex:
    """A faster ``index_in`` for distinct 64-bit hashes whose low bits rarely collide."""

    _CROWDED = -2

    def __init__(self, known: np.ndarray):
        self._places = np.full(2 ** (4 * len(known)).bit_length(), -1, np.int32)
        buckets = self._bucket(known)
        indices = np.arange(len(known), dtype=np.int32)
        self._places[buckets] = indices
        self._places[buckets[self._places[buckets] != indices]] = self._CROWDED
        self._crowded = np.flatnonzero(self._places[buckets] == self._CROWDED)
        self._known = np.append(np.zeros(-self._CROWDED, np.uint64), known)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash among the known hashes, or -1 if it is missing."""
        indices = np.empty(len(hashes), np.int64)
        has_collision = np.empty(len(hashes), bool)
        for start in range(0, len(hashes), _CACHED_VALUES):
            chunk = slice(start, start + _CACHED_VALUES)
            indices[chunk] = entries = self._places.take(self._bucket(hashes[chunk]))
            has_collision[chunk] = entries == self._CROWDED
            is_mismatch = (
                self._known.take(indices[chunk] - self._CROWDED) != hashes[chunk]
            )
            indices[chunk] |= -is_mismatch.view(np.int8)
        collisions = np.flatnonzero(has_collision)
        fallback_indices = index_in(
            hashes[collisions], self._known[self._crowded - self._CROWDED]
        )
        indices[collisions] = np.append(self._crowded, -1)[fallback_indices]
        return indices

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._places) - 1)


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative 64-bit integers and return them with their original indices.

    Sorting values with their indices packed into the low bits is several times faster than
    ``argsort``, which is only used as a fallback for the rare hashes that differ in just those bits.
    """
    index_bits = len(values).bit_length()
    free_bits = 64 - int(values.max(initial=1)).bit_length()
    index_mask = np.uint64(2**index_bits - 1)
    tagged = values.view(np.uint64) << np.uint64(free_bits)
    tagged &= ~index_mask
    tagged |= np.arange(len(values), dtype=np.uint64)
    tagged.sort()
    order = (tagged & index_mask).view(np.int64)
    if free_bits >= index_bits:
        tagged >>= np.uint64(free_bits)
        return tagged.view(values.dtype), order
    values = values.take(order)
    if (values[1:] < values[:-1]).any():
        fallback_order = np.argsort(values, kind="stable")
        return values[fallback_order], order[fallback_order]
    return values, order


def unique_with_inverse_and_counts(
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute ``np.unique`` with inverse and counts for values that ``sort_with_indices`` accepts."""
    values, order = sort_with_indices(values)
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    starts = np.flatnonzero(is_start)
    inverse = np.empty_like(order)
    is_start[:1] = False
    inverse[order] = np.cumsum(is_start)
    return values[starts], inverse, np.diff(starts, append=len(values))


def packed(values: np.ndarray, cuts: np.ndarray | None = None) -> pa.BinaryArray:
    """Pack values into a binary column, split into rows at the offsets ``cuts`` (default: one row).

    Spark copies a binary value in bulk, whereas it converts a list element by element.
    """
    cuts = np.array([0, len(values)]) if cuts is None else cuts
    offsets = pa.array(cuts * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, offsets, data])


def unpack_values(column: ArrowColumn, dtype: type | np.dtype) -> np.ndarray:
    """Return the concatenated values of a ``packed`` column, skipping null rows."""
    parts = []
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if len(chunk := chunk.drop_null()):
            _, offsets, data = chunk.buffers()
            start, end = np.frombuffer(offsets, np.int32)[
                [chunk.offset, chunk.offset + len(chunk)]
            ]
            parts.append(np.frombuffer(data or b"", np.uint8)[start:end].view(dtype))
    return parts[0] if len(parts) == 1 else np.concatenate([np.empty(0, dtype), *parts])


def packed_offsets(column: ArrowColumn, item_bytes: int) -> np.ndarray:
    """Return the row offsets of a ``packed`` column in elements, including the final end offset."""
    return (
        lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
        // item_bytes
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Convert contiguous segments to an Arrow list column, viewing uint64 as int64 for Spark."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), signed
    )


def flatten_lists(column: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def list_lengths(column: ArrowColumn) -> np.ndarray:
    return pc.list_value_length(column).fill_null(0).to_numpy()


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size exceeds ``limit`` by at most one row."""
    starts, _ = find_equal_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def text_slices(texts: ArrowColumn) -> Iterator[slice]:
    """Split texts into slices of about 2 MB to bound temporary arrays regardless of batch size."""
    return iter_bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), _SLICE_BYTES
    )


def get_text_buffers(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    combined = (
        filled.combine_chunks() if isinstance(filled, pa.ChunkedArray) else filled
    )
    _, offsets, data = combined.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        combined.offset : combined.offset + len(combined) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class WordSpans:
    """Maximal runs of the bytes flagged in ``word_bytes``; ``counts`` is the word count per text."""

    def __init__(self, texts: ArrowColumn, word_bytes: np.ndarray):
        data, offsets = get_text_buffers(texts)
        in_word = np.frombuffer(data.tobytes().translate(word_bytes.tobytes()), bool)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        self.starts = np.flatnonzero(in_word & is_boundary[:-1])
        self.lengths = np.flatnonzero(in_word & is_boundary[1:]) + 1 - self.starts
        self.counts = np.diff(np.searchsorted(self.starts, offsets))
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self._eight_bytes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self._hash(self.starts, self.lengths)

    def prefix_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ``length``-byte prefix hashes of words longer than ``length``."""
        indices = np.flatnonzero(self.lengths > length)
        return indices, ~self._hash(self.starts[indices], np.full(len(indices), length))

    def _hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        hashes = self._hash_eight(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, extra_chunks)
        offsets = 8 * segment_positions(extra_chunks, 1)
        chunk_hashes = self._hash_eight(
            starts[word_ids] + offsets, lengths[word_ids] - offsets
        )
        hashes[long_words] += segment_sums(chunk_hashes, extra_chunks)
        return hashes

    def _hash_eight(self, starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        chunks = self._eight_bytes[starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return extend_hashes(bytes_left.astype(np.uint64), chunks)


def hash_lowercase_words(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text word counts, lowercasing A-Z and splitting on ASCII whitespace."""
    word_bytes = np.array([not bytes([byte]).isspace() for byte in range(256)])
    spans = WordSpans(pc.ascii_lower(texts), word_bytes)
    return spans.hashes(), spans.counts
