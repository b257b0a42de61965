"""Byte-pair encoding (BPE) that merges the highest-scoring pair of adjacent symbols first.

Two characters that are never adjacent in any piece cannot be merged, so texts are split between
them into independent *segments*, mostly single words. Segments are deduplicated within a batch and
encoded once. Short segments are vectorised, one per matrix row; long ones use a priority queue.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from phrasemill.llm import arrays
from phrasemill.llm.piece_model import BYTE, NORMAL, PieceModel

SPACE_MARKER = "▁"
_NUM_CODE_POINTS = 0x110000
_NO_MERGE_RANK = np.iinfo(np.int32).max
_ROW_WIDTHS = (4, 8, 12, 16, 32)

Inspector = Callable[[pa.Array, pa.ListArray], None]


class Encoder:
    """BPE encoder with byte fallback.

    A symbol is a piece id or, for an out-of-vocabulary character, its code point offset by the
    vocabulary size.
    """

    def __init__(self, model: PieceModel):
        self._size = len(model.pieces)
        self._prefix = SPACE_MARKER * model.adds_prefix
        self._gap = self._size + _NUM_CODE_POINTS
        piece_ids = {
            piece: i for i, piece in enumerate(model.pieces) if model.types[i] == NORMAL
        }
        byte_ids = {
            piece: i for i, piece in enumerate(model.pieces) if model.types[i] == BYTE
        }
        self._byte_ids = np.array(
            [byte_ids[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )
        char_symbols = {
            char: self._size + ord(char) for piece in piece_ids for char in piece
        }
        symbols = char_symbols | piece_ids
        self._symbol_of = np.arange(self._size, self._gap, dtype=np.int32)
        self._symbol_of[list(map(ord, char_symbols))] = [
            symbols[char] for char in char_symbols
        ]

        ranks = np.unique(-np.array(model.scores), return_inverse=True)[1].tolist()
        self._merges = {
            (symbols[piece[:split]], symbols[piece[split:]]): (
                ranks[merged_id],
                merged_id,
            )
            for piece, merged_id in piece_ids.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self._pairs = self._pair_index(self._merges)
        self._outcomes = np.array(
            [*self._merges.values(), (_NO_MERGE_RANK, self._gap)], np.int32
        )
        self._neighbours = self._pair_index(
            {
                (symbols[left], symbols[right])
                for piece in piece_ids
                for left, right in pairwise(piece)
            }
        )

    def encode(
        self, texts: list[str], inspect: Inspector | None = None
    ) -> pa.ListArray:
        """Return each text's token ids, passing distinct segments and their ids to ``inspect``."""
        escaped = [
            self._prefix + text.replace(" ", SPACE_MARKER) if text else ""
            for text in texts
        ]
        text_starts = arrays.lengths_to_offsets(
            np.array([len(text) for text in escaped])
        )
        joined = "".join(escaped)
        symbols = self._symbols(joined)
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._neighbours.get_indexer(self._pair_keys(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[text_starts] = True
        segment_starts = np.flatnonzero(is_boundary)

        dict_encoded = pc.dictionary_encode(_split_at_offsets(joined, segment_starts))
        segments = dict_encoded.dictionary
        lengths = pc.utf8_length(dict_encoded.dictionary).to_numpy()
        segment_text = arrays.get_text_buffers(segments)[0].tobytes().decode()
        ids = self._spell_unknown(*self._merge(self._symbols(segment_text), lengths))
        if inspect:
            inspect(segments, ids)
        tokens = ids.take(dict_encoded.indices)
        text_offsets = tokens.offsets.take(np.searchsorted(segment_starts, text_starts))
        return pa.ListArray.from_arrays(text_offsets, tokens.values)

    def _symbols(self, text: str) -> np.ndarray:
        return self._symbol_of[np.frombuffer(text.encode("utf-32-le"), "<u4")]

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * np.int64(self._gap + 1) + right

    def _pair_index(self, pairs) -> pd.Index:
        return pd.Index(
            self._pair_keys(*np.array(list(pairs), np.int64).reshape(-1, 2).T)
        )

    def _pair_numbers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in ``_outcomes``, or -1 (the sentinel row) if unmergeable."""
        return self._pairs.get_indexer(self._pair_keys(left, right).ravel()).reshape(
            left.shape
        )

    def _merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each concatenated segment and return the new symbols and lengths."""
        symbols = symbols.copy()
        starts = arrays.lengths_to_offsets(lengths)
        for prev_width, width in pairwise((1, *_ROW_WIDTHS)):
            bucket = np.flatnonzero((prev_width < lengths) & (lengths <= width))
            cells = arrays.segment_ids(lengths[bucket]), arrays.segment_positions(
                lengths[bucket], 1
            )
            positions = arrays.segment_positions(lengths[bucket], starts[bucket])
            rows = np.full((len(bucket), width + 2), self._gap, np.int32)
            rows[cells] = symbols[positions]
            symbols[positions] = self._merge_rows(rows)[cells]
        for segment in np.flatnonzero(lengths > _ROW_WIDTHS[-1]):
            positions = slice(starts[segment], starts[segment + 1])
            symbols[positions] = self._merge_long(symbols[positions].tolist())
        is_symbol = symbols != self._gap
        return symbols[is_symbol], arrays.segment_sums(
            is_symbol.astype(np.int64), lengths
        )

    def _merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Merge one padded segment per row. Each step merges every row's best, leftmost pair."""
        result, original_indices = np.full_like(rows, self._gap), np.arange(len(rows))
        candidates = self._pair_numbers(rows[:, :-1], rows[:, 1:])
        ranks, merged_ids = self._outcomes.T
        while len(rows):
            best_pos = ranks[candidates].argmin(axis=1)
            best_pair = candidates[np.arange(len(rows)), best_pos]
            is_done = best_pair < 0
            result[original_indices[is_done], : rows.shape[1]] = rows[is_done]
            rows, candidates, original_indices, best_pos, best_pair = (
                arr[~is_done]
                for arr in (rows, candidates, original_indices, best_pos, best_pair)
            )
            before_merge = np.arange(candidates.shape[1]) < best_pos[:, None]
            rows = np.where(before_merge, rows[:, :-1], rows[:, 1:])
            candidates = np.where(
                before_merge[:, :-1], candidates[:, :-1], candidates[:, 1:]
            )
            row_idx = np.arange(len(rows))
            rows[row_idx, best_pos] = merged_ids[best_pair]
            for left in (best_pos - 1, best_pos):
                candidates[row_idx, left] = self._pair_numbers(
                    rows[row_idx, left], rows[row_idx, left + 1]
                )
        return result

    def _merge_long(self, segment: list[int]) -> list[int]:
        """Merge one segment in O(n log n) time using a heap.

        Each merged symbol is stored at the start of its span, followed by padding.
        """
        symbols = [self._gap, *segment, self._gap]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        heap = []

        def lookup_merge(left: int) -> tuple[int, int] | None:
            return self._merges.get((symbols[left], symbols[next_pos[left]]))

        def push_candidate(left: int) -> None:
            if merge := lookup_merge(left):
                heapq.heappush(heap, (merge[0], left))

        for left in range(1, len(segment)):
            push_candidate(left)
        while heap:
            rank, left = heapq.heappop(heap)
            if (merge := lookup_merge(left)) and merge[0] == rank:
                right = next_pos[left]
                symbols[left], symbols[right] = merge[1], self._gap
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols[1:-1]

    def _spell_unknown(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return token id lists, falling back to UTF-8 bytes for out-of-vocabulary characters."""
        is_unknown = symbols >= self._size
        code_points = (symbols[is_unknown] - self._size).astype("<u4")
        token_counts = np.ones(len(symbols), np.int64)
        token_counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(symbols, token_counts)
        ids[np.repeat(is_unknown, token_counts)] = self._byte_ids[utf8_bytes]
        return arrays.to_list_array(ids, arrays.segment_sums(token_counts, lengths))


def _split_at_offsets(text: str, starts: np.ndarray) -> pa.Array:
    """Split ``text`` between consecutive ``starts``, given as code point offsets."""
    data = text.encode()
    is_char_start = np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
    offsets = pa.py_buffer(np.flatnonzero(is_char_start)[starts])
    return pa.LargeStringArray.from_buffers(
        len(starts) - 1, offsets, pa.py_buffer(data)
    )
