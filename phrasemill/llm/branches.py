"""Suffix tree contexts outside the trunk, stored in a distributed table regardless of their number.

A *branch* is a subtree rooted at a context outside the trunk whose parent, the *stem*, is in the
trunk. It includes all longer contexts that have the root as a suffix. No branch is frequent, so a
single task can count, prune and apply a whole branch. The table has one row per shard, holding its
contexts and the words that followed them. A *cell* is one (context, next word) pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from phrasemill.llm import arrays
from phrasemill.llm.blocks import assign_shards
from phrasemill.llm.contexts import (
    BOUNDARY_HASH,
    EVENTS_SCHEMA,
    ContextTree,
    Events,
    TokenBlock,
    extend_context_keys,
    estimate_discount,
)

PATHS_SCHEMA = "codes binary, rare binary"
CANDIDATES_SCHEMA = (
    "block int, level int, keys binary, parents binary, variety binary, above binary, "
    f"seen binary, {EVENTS_SCHEMA}"
)
BRANCHES_SCHEMA = f"shard int, stems array<int>, keys binary, variety binary, seen binary, {PATHS_SCHEMA}"
# Up to this many common words are dictionary-encoded in two bytes. The value itself is an escape
# code meaning that the word's hash is stored in ``rare``.
MAX_SHORT_CODES = 2**16 - 1


@dataclass(frozen=True)
class ShardRouter:
    """Routes each token whose state is one of the trunk's ``stems`` to the shard of its branch.

    A token's *path* is the preceding ``trunk.max_depth`` words followed by the token's own word.
    """

    trunk: ContextTree
    stems: np.ndarray
    common_words: np.ndarray
    shards: int

    def paths(
        self,
        tokens: TokenBlock,
        states: np.ndarray,
        branch_keys: np.ndarray,
        shard_range: range,
    ) -> tuple[np.ndarray, dict[str, pa.Array]]:
        """Return the token positions routed to ``shard_range``, and one row of paths per shard."""
        shard = assign_shards(branch_keys, self.shards)
        width = self.trunk.max_depth + 1
        positions = np.flatnonzero(
            self.stems.take(states)
            & (shard >= shard_range.start)
            & (shard < shard_range.stop)
        )
        shard = (shard[positions] - shard_range.start).astype(
            np.min_scalar_type(len(shard_range))
        )
        positions = positions[np.argsort(shard, kind="stable")]
        offsets = arrays.lengths_to_offsets(
            np.bincount(shard, minlength=len(shard_range))
        )
        words = np.append(np.full(width - 1, BOUNDARY_HASH), tokens.words)
        windows = np.ndarray(
            len(states), f"V{2 * width}", self.codes(words), strides=(2,)
        )
        codes = windows[positions].view(np.uint16)
        rare_indices = np.flatnonzero(codes == MAX_SHORT_CODES)
        shifts = positions - np.arange(0, len(codes), width)
        rare_hashes = words.take(rare_indices + shifts.take(rare_indices // width))
        return positions, {
            "codes": arrays.packed(codes, offsets * width),
            "rare": arrays.packed(
                rare_hashes, np.searchsorted(rare_indices, offsets * width)
            ),
        }

    def codes(self, words: np.ndarray) -> np.ndarray:
        return self._common.find(words).astype(np.uint16)

    def decode(self, rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Decode the ``codes`` column into an array of word hashes and one index into it per code."""
        codes = arrays.unpack_values(rows["codes"], np.uint16)
        hashes = np.append(
            self.common_words, arrays.unpack_values(rows["rare"], np.uint64)
        )
        indices = codes.astype(np.int32)
        rare_indices = np.flatnonzero(codes == MAX_SHORT_CODES)
        indices[rare_indices] = np.arange(
            len(self.common_words), len(hashes), dtype=np.int32
        )
        return hashes, indices

    @cached_property
    def _common(self) -> arrays.HashIndex:
        return arrays.HashIndex(self.common_words)


class _TokenPaths:
    """The decoded word histories of the tokens routed to a shard."""

    def __init__(self, rows: pa.Table, router: ShardRouter):
        self._hashes, self._places = router.decode(rows)
        self._width = router.trunk.max_depth + 1
        self.words = self._hashes.take(self._places[self._width - 1 :: self._width])

    def previous(self) -> np.ndarray:
        return self._hashes.take(self._places[self._width - 2 :: self._width])

    def before(self, positions: np.ndarray, distance: np.ndarray | int) -> np.ndarray:
        return self._hashes.take(
            self._places.take(positions * self._width + (self._width - 1 - distance))
        )


class _PathWalker:
    """Traverses paths level by level. ``at`` indexes the active paths; ``keys`` has their contexts."""

    def __init__(self, rows: pa.Table, router: ShardRouter):
        self._paths = _TokenPaths(rows, router)
        self._max_depth = router.trunk.max_depth
        self.stems, self.keys = router.trunk.states(self._paths)
        self.words, self.at = self._paths.words, np.arange(len(self.stems))
        first_depth = (router.trunk.depth + 1).astype(
            np.min_scalar_type(self._max_depth + 1)
        )
        self._depth = first_depth.take(self.stems)
        self._earliest = self._paths.before(self.at, self._depth)

    def descend(self, selected: np.ndarray) -> np.ndarray:
        """Advance the ``selected`` paths that have more history; return their indices in ``selected``."""
        has_history = (self._depth < self._max_depth) & (
            self._earliest != BOUNDARY_HASH
        )
        advanced = np.flatnonzero(has_history.take(selected))
        selected = selected.take(advanced)
        self.at, self._depth = self.at.take(selected), self._depth.take(selected) + 1
        self._earliest = self._paths.before(self.at, self._depth)
        self.keys = extend_context_keys(self.keys.take(selected), self._earliest)
        return advanced


class _BranchLevel(NamedTuple):
    """A shard's contexts at one branch level. ``variety`` is the number of cells per context.

    ``parents`` maps each context to its index in the previous level, and ``above`` does the same
    for each cell. At the first level they refer to the trunk's nodes and events respectively.
    """

    keys: np.ndarray
    parents: np.ndarray
    variety: np.ndarray
    above: np.ndarray
    seen: np.ndarray

    @classmethod
    def read(cls, row: pa.Table) -> _BranchLevel:
        int_fields = (
            arrays.unpack_values(row[name], np.int32) for name in cls._fields[1:]
        )
        return cls(arrays.unpack_values(row["keys"], np.uint64), *int_fields)

    def columns(self) -> dict[str, pa.Array]:
        values = self.keys, *(field.astype(np.int32) for field in self[1:])
        return dict(zip(self._fields, map(arrays.packed, values)))


class BranchTable:
    """Unpacked branch table rows: contexts, their next ``words``, and the counts in ``seen``."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, router: ShardRouter):
        self.keys = arrays.unpack_values(rows["keys"], np.uint64)
        self.variety = arrays.unpack_values(rows["variety"], np.int32)
        self.seen = arrays.unpack_values(rows["seen"], np.int32)
        self.words = np.take(*router.decode(rows))


class _CellIndex:
    """Looks up cells by a composite key: the context index in the high bits, then a word hash prefix.

    Each context's cells are stored sorted by word, so binary search works without building an index.
    """

    def __init__(self, variety: np.ndarray, words: np.ndarray):
        self._words = words
        self._bits = np.uint64(max(len(variety), 1).bit_length())
        self.ranks = self._ranks(arrays.segment_ids(variety), words)

    def find(self, nodes: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the cell index of each (node, word) pair, or -1 if it is missing."""
        query_keys, query_ids = arrays.sort_with_indices(self._ranks(nodes, words))
        cell_ids = np.full(len(words), -1)
        positions = np.searchsorted(self.ranks, query_keys)
        while len(positions):
            key_matches = (self.ranks.take(positions, mode="clip") == query_keys) & (
                positions < len(self.ranks)
            )
            word_matches = key_matches & (
                self._words.take(positions, mode="clip") == words.take(query_ids)
            )
            hits = np.flatnonzero(word_matches)
            collisions = np.flatnonzero(key_matches & ~word_matches)
            cell_ids[query_ids[hits]] = positions[hits]
            query_keys = query_keys[collisions]
            query_ids = query_ids[collisions]
            positions = positions[collisions] + 1
        return cell_ids

    def _ranks(self, nodes: np.ndarray, words: np.ndarray) -> np.ndarray:
        return (
            nodes.view(np.uint64) << (np.uint64(64) - self._bits) | words >> self._bits
        )


def _compute_visits_and_discounts(
    counts: np.ndarray, variety: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = arrays.lengths_to_offsets(variety)[:-1]
    visits, singletons, doubletons = (
        np.add.reduceat(values, starts, dtype=np.int32)
        for values in (counts, counts == 1, counts == 2)
    )
    return visits, estimate_discount(singletons, doubletons)


def count_branches(paths: pa.Table, router: ShardRouter, min_visits: int) -> pa.Table:
    """Count a shard's contexts with at least ``min_visits``, as one ``block`` with a row per level.

    Level -1 holds the trunk events that pair each first-level context's stem with its next words.
    """
    walker = _PathWalker(paths, router)
    trunk = router.trunk
    keys, positions, context_ids = _find_frequent_keys(walker.keys, min_visits)
    parent_ids = walker.stems.take(positions)
    slots, pairs = trunk.events(walker.words.take(positions), parent_ids)
    cells, cell_ids, _ = arrays.unique_with_inverse_and_counts(pairs)
    rows = [Events.of(slots, cells, len(trunk)).columns()]
    while len(positions):
        parents = np.empty(len(keys), np.int64)
        stride = len(cells)
        parents[context_ids] = parent_ids
        cells, cell_ids, counts = arrays.unique_with_inverse_and_counts(
            context_ids * stride + cell_ids
        )
        cell_contexts = cells // stride
        level = _BranchLevel(
            keys,
            parents,
            np.bincount(cell_contexts),
            cells - cell_contexts * stride,
            counts,
        )
        rows.append(level.columns())
        advanced = walker.descend(positions)
        parent_ids = context_ids
        keys, positions, context_ids = _find_frequent_keys(walker.keys, min_visits)
        advanced = advanced.take(positions)
        parent_ids = parent_ids.take(advanced)
        cell_ids = cell_ids.take(advanced)
    null_value = pa.nulls(1, pa.binary())
    names = [*_BranchLevel._fields, *rows[0]]
    return pa.table(
        {
            "block": np.full(len(rows), paths["shard"][0].as_py(), np.int32),
            "level": np.arange(-1, len(rows) - 1, dtype=np.int32),
            **{
                name: pa.chunked_array([row.get(name, null_value) for row in rows])
                for name in names
            },
        }
    )


def _find_frequent_keys(
    keys: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the keys that occur at least ``min_count`` times.

    Return the distinct frequent keys, the positions where they occur, and the key index at each one.
    """
    sorted_keys = np.sort(keys)
    shifted = sorted_keys[max(min_count, 1) - 1 :]
    repeated = shifted[shifted == sorted_keys[: len(shifted)]]
    frequent_keys = repeated[arrays.find_equal_runs(repeated)[0]]
    key_ids = arrays.HashIndex(frequent_keys).find(keys)
    positions = np.flatnonzero(key_ids >= 0)
    return frequent_keys, positions, key_ids.take(positions)


def prune_branches(
    candidates: pa.Table,
    stem_probs: np.ndarray,
    router: ShardRouter,
    min_divergence: float,
) -> pa.Table:
    """Build a shard's row from the contexts that diverge enough from their parents, and their suffixes.

    ``stem_probs`` holds the leave-one-out probability of each event in ``candidates``.
    """
    events_row, *rows = (
        candidates.slice(i, 1)
        for i in np.argsort(candidates["level"].to_numpy()).tolist()
    )
    # If there are no contexts, the events row is parsed as a single empty level.
    events = Events.read(events_row)
    levels = [_BranchLevel.read(row) for row in rows or [events_row]]
    probs, keep_masks = stem_probs, []
    for level in levels:
        parent_probs = probs.take(level.above)
        probs, divergence = _compute_leave_one_out(level, parent_probs)
        keep_masks.append(divergence >= min_divergence)
    for depth in range(len(levels) - 1, 0, -1):
        keep_masks[depth - 1][levels[depth].parents[keep_masks[depth]]] = True
    words = np.repeat(router.trunk.words_of(events.slots), events.per_slot)
    pruned_levels = []
    for level, mask in zip(levels, keep_masks):
        words = words.take(level.above)
        cells = np.flatnonzero(np.repeat(mask, level.variety))
        pruned_levels.append(
            (level.keys[mask], level.variety[mask], level.seen[cells], words[cells])
        )
    keys, variety, counts, words = map(np.concatenate, zip(*pruned_levels))
    _, cell_order = arrays.sort_with_indices(_CellIndex(variety, words).ranks)
    counts = counts.take(cell_order)
    words = words.take(cell_order)
    stems = np.unique(levels[0].parents[keep_masks[0]])
    codes = router.codes(words)
    return pa.table(
        {
            "shard": candidates["block"][:1],
            "stems": arrays.to_list_array(stems, [len(stems)]),
            "keys": arrays.packed(keys),
            "variety": arrays.packed(variety),
            "seen": arrays.packed(counts),
            "codes": arrays.packed(codes),
            "rare": arrays.packed(words[codes == MAX_SHORT_CODES]),
        }
    )


def _compute_leave_one_out(
    level: _BranchLevel, parent_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's leave-one-out probability and each context's mean log ratio to its parent."""
    visits, discount = _compute_visits_and_discounts(level.seen, level.variety)
    node_ids = arrays.segment_ids(level.variety)
    loo_counts = level.seen - 1
    discount = discount[node_ids]
    loo_visits = (visits - 1)[node_ids]
    variety = level.variety[node_ids] - (loo_counts == 0)
    mass = np.maximum(loo_counts - discount, 0) + discount * variety * parent_probs
    probs = np.where(loo_visits > 0, mass / np.maximum(loo_visits, 1), parent_probs)
    return (
        probs,
        np.bincount(node_ids, level.seen * np.log(probs / parent_probs)) / visits,
    )


def compute_interpolation_terms(
    paths: pa.Table, row: pa.Table, router: ShardRouter
) -> dict[str, pa.Array]:
    """Return each token's branch probability (``own``) and log10 backoff weight (``log_spared``).

    The backoff weight applies to the probability from the trunk.
    """
    nodes = BranchTable(row, router)
    walker = _PathWalker(paths, router)
    visits, discount = _compute_visits_and_discounts(nodes.seen, nodes.variety)
    backoff = discount * nodes.variety / visits
    counts = np.append(nodes.seen, np.int32(0))
    context_index = arrays.HashIndex(nodes.keys)
    log_backoff = np.log10(backoff)
    cell_index = _CellIndex(nodes.variety, nodes.words)
    probs = np.zeros(len(walker.words))
    total_log_backoff = np.zeros(len(walker.words))
    while len(walker.at):
        context_ids = context_index.find(walker.keys)
        matched = np.flatnonzero(context_ids >= 0)
        positions = walker.at[matched]
        node = context_ids[matched]
        cell_counts = counts[cell_index.find(node, walker.words[positions])]
        probs[positions] = (
            np.maximum(cell_counts - discount[node], 0) / visits[node]
            + backoff[node] * probs[positions]
        )
        total_log_backoff[positions] += log_backoff[node]
        walker.descend(matched)
    offsets = arrays.packed_offsets(paths["codes"], 2 * (router.trunk.max_depth + 1))
    return {
        "own": arrays.packed(probs.astype(np.float32), offsets),
        "log_spared": arrays.packed(total_log_backoff.astype(np.float32), offsets),
    }
