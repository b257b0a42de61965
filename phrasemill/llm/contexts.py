"""The nodes of a probabilistic suffix tree, and the arithmetic on them that runs inside tasks.

A node is a *context*: the words before a token, read backwards. Its parent is the context less its
earliest word, and node 0 is the empty one. The nodes here are the *trunk*: the few contexts that
are too common for one task. All others are in ``branches``. The words that follow the trunk are
many, and stay in a table with one row per shard of *slots*. A slot holds one word's counts after
all these contexts, or a part of them if the word is very common.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from phrasemill.llm import arrays
from phrasemill.llm.blocks import assign_shards

# Ends every text, and so also stands before the first word of the next.
BOUNDARY_HASH = np.uint64(2**63 + 1)
EVENTS_SCHEMA = "slots binary, per_slot binary, nodes binary"
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
# The working arrays for so much text stay in the processor's cache.
_HASH_BATCH_SIZE = 2**18


def extend_context_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The keys of contexts with one more word. The empty one has 0, so a word is its own key."""
    longer = keys >> np.uint64(32)
    longer ^= keys
    longer *= _HASH_MULTIPLIER
    longer += words
    return longer


class TokenHistories(Protocol):
    """The hashes of some tokens' ``words``, of the ``previous`` words, and of earlier ones."""

    words: np.ndarray

    def previous(self) -> np.ndarray: ...

    def before(self, at: np.ndarray, distance: np.ndarray | int) -> np.ndarray: ...


class TokenBlock:
    """The hashes of a block's ``words``, with a boundary after each text."""

    def __init__(self, texts: arrays.ArrowColumn):
        arrays.reuse_freed_memory()
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        words = []
        per_text = []
        for rows in arrays.iter_bounded_slices(sizes, _HASH_BATCH_SIZE):
            hashes, counts = arrays.hash_lowercase_words(texts[rows])
            words.append(np.insert(hashes, np.cumsum(counts), BOUNDARY_HASH))
            per_text.append(counts + 1)
        self.words = np.concatenate(words)
        self.per_text = np.concatenate(per_text)

    def previous(self) -> np.ndarray:
        return np.roll(self.words, 1)

    def before(self, at: np.ndarray, distance: np.ndarray | int) -> np.ndarray:
        return self.words.take(at - distance)


@dataclass(frozen=True)
class Events:
    """Pairs of a slot and a node: each of ``slots`` goes with the next ``per_slot`` ``nodes``."""

    slots: np.ndarray
    per_slot: np.ndarray
    nodes: np.ndarray

    @classmethod
    def of(cls, slots: np.ndarray, pairs: np.ndarray, width: int) -> Events:
        """From sorted ``pairs``, each ``its slot's place * width + its node``."""
        place = pairs // width
        per_slot = np.bincount(place, minlength=len(slots))
        return cls(
            slots, per_slot.astype(np.int32), (pairs - place * width).astype(np.int32)
        )

    @classmethod
    def read(cls, rows: pa.Table | pa.RecordBatch) -> Events:
        per_slot, nodes = (
            arrays.unpack_values(rows[name], np.int32) for name in ("per_slot", "nodes")
        )
        return cls(arrays.unpack_values(rows["slots"], np.uint64), per_slot, nodes)

    def cuts(self, slot_cuts: np.ndarray) -> np.ndarray:
        """The same cuts among the events."""
        return arrays.lengths_to_offsets(self.per_slot)[slot_cuts]

    def columns(self, shards: int = 1, **per_event: np.ndarray) -> dict[str, pa.Array]:
        """The columns of ``EVENTS`` and any further ones, with one row for each shard."""
        slot_cuts = np.searchsorted(
            assign_shards(self.slots, shards), np.arange(shards + 1)
        )
        cuts = self.cuts(slot_cuts)
        return {
            "slots": arrays.packed(self.slots, slot_cuts),
            "per_slot": arrays.packed(self.per_slot, slot_cuts),
            "nodes": arrays.packed(self.nodes, cuts),
            **{name: arrays.packed(values, cuts) for name, values in per_event.items()},
        }


class ContextTree:
    """A tree of context ``keys`` in order of ``depth``, and the slots of words after them.

    ``parts`` gives each one-word context the number of slots that its word is spread over. A node
    is ``extendable`` unless it has ``max_depth`` words or begins with the start of a text.
    """

    def __init__(
        self,
        keys: np.ndarray,
        parent_keys: np.ndarray,
        depth: np.ndarray,
        parts: np.ndarray,
        max_depth: int,
    ):
        self.keys = keys
        self.depth = depth
        self.max_depth = max_depth
        self._index = arrays.HashIndex(keys)
        self.parent = self._index.find(parent_keys)
        self.depths = range(1, int(depth.max()) + 1)
        self.extendable = (depth < max_depth) & (
            keys != extend_context_keys(parent_keys, BOUNDARY_HASH)
        )
        self.spread = np.flatnonzero((depth == 1) & (parts > 1))
        self._parts = np.where(depth == 1, parts.clip(1), 1).astype(np.uint32)
        nodes = np.repeat(self.spread, parts[self.spread])
        part = arrays.segment_positions(parts[self.spread]).astype(np.uint64)
        self._spread_slots = arrays.HashIndex(keys[nodes] + part * _HASH_MULTIPLIER)
        self._spread_nodes = np.append(nodes, 0)

    def __len__(self) -> int:
        return len(self.keys)

    def nearest(self, usable: np.ndarray) -> np.ndarray:
        """Each node's longest suffix among the ``usable`` nodes, or else the root."""
        nodes = np.arange(len(self))
        for _ in self.depths:
            nodes = np.where(usable[nodes], nodes, self.parent[nodes])
        return nodes

    def ancestors(self, depth: int) -> np.ndarray:
        """Each node's ancestor at ``depth``, or the node itself if it is no deeper."""
        return self.nearest(self.depth <= depth)

    def states(self, tokens: TokenHistories) -> tuple[np.ndarray, np.ndarray]:
        """For each token, the longest suffix of its history here, and the key of the next longer.

        That key has a meaning only where the state is ``extendable``.
        """
        keys = tokens.previous()
        states = self._own_nodes(keys)
        at = np.flatnonzero((self.extendable & (self.depth > 0)).take(states))
        for depth in self.depths:
            keys[at] = longer = extend_context_keys(
                keys.take(at), tokens.before(at, depth + 1)
            )
            found = self._index.find(longer)
            inside = np.flatnonzero(found >= 0)
            at, found = at[inside], found[inside]
            states[at] = found
            at = at[self.extendable[found]]
        return states, keys

    def events(
        self, words: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The sorted slots in use, and per token ``its slot's place * len(self) + its state``.

        A common word's slot depends on the word before it, which keeps a whole path in one slot.
        """
        parts = self._parts.take(self._own_nodes(words))
        slots = (
            self.ancestors(1).astype(np.uint32).take(states) % parts * _HASH_MULTIPLIER
        )
        slots += words
        distinct, pairs, _ = arrays.unique_with_inverse_and_counts(slots)
        pairs *= len(self)
        pairs += states
        return distinct, pairs

    def spread_node(self, slots: np.ndarray) -> np.ndarray:
        """The one-word context of each slot's word if the word has several slots, else 0."""
        return self._spread_nodes[self._spread_slots.find(slots)]

    def words_of(self, slots: np.ndarray) -> np.ndarray:
        spread = self.spread_node(slots)
        return np.where(spread > 0, self.keys[spread], slots)

    def _own_nodes(self, words: np.ndarray) -> np.ndarray:
        """The one-word context of each word, or else the root."""
        nodes = self._index.find(words)
        return np.maximum(nodes, 0, out=nodes)


class SuccessorCounts:
    """One shard's sorted ``events`` and their ``counts``, ready for lookups."""

    def __init__(self, row: pa.Table | pa.RecordBatch, contexts: ContextTree):
        self.events = Events.read(row)
        self.counts = arrays.unpack_values(row["counts"], np.int64)
        self.rows = arrays.segment_ids(self.events.per_slot)
        self._width = np.int64(len(contexts))
        self._cells = np.append(
            self.rows * self._width + self.events.nodes, np.iinfo(np.int64).max
        )
        self._counts = np.append(self.counts, 0)

    def place(self, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """The place in ``counts`` of each slot's row after a node, or -1."""
        wanted = rows * self._width + nodes
        at = np.searchsorted(self._cells, wanted)
        return np.where(self._cells[at] == wanted, at, -1)

    def count(self, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """How often the word of each row followed a node; 0 in row -1."""
        return self._counts[self.place(rows, nodes)]

    def total(self, rows: np.ndarray) -> np.ndarray:
        """The same for the root, which is the first node of every slot."""
        return self._counts[arrays.lengths_to_offsets(self.events.per_slot)][rows]


def estimate_discount(once: np.ndarray, twice: np.ndarray) -> np.ndarray:
    """The discount of contexts that so many words followed ``once`` and ``twice``."""
    return (once + 1) / (once + 2 * twice + 2)


@dataclass(frozen=True)
class AbsoluteDiscounting:
    """Interpolated absolute discounting (Ney, Essen and Kneser, 1994) over an add-one root.

    Each node has its ``visits``, the ``variety`` of words that followed it, and its ``discount``.
    """

    contexts: ContextTree
    visits: np.ndarray
    variety: np.ndarray
    discount: np.ndarray
    vocabulary: int

    def unigram(self, counts: np.ndarray, left_out: int = 0) -> np.ndarray:
        """The root's probability of words with these counts; unknown words share one place."""
        return (counts - left_out + 1) / (
            self.visits[0] - left_out + self.vocabulary + 1
        )

    def predict(
        self, followers: SuccessorCounts, events: Events, left_out: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each event's word in its state, and the word's count in the corpus.

        With ``left_out`` = 1, one occurrence of the event itself is first taken out of all counts.
        """
        rows = arrays.HashIndex(followers.events.slots).find(events.slots)
        spread = self.contexts.spread_node(events.slots)
        slot = arrays.segment_ids(events.per_slot)
        word_counts = np.where(spread > 0, self.visits[spread], followers.total(rows))
        chance = self.unigram(word_counts, left_out)[slot]
        at = np.flatnonzero(events.nodes > 0)
        for depth in self.contexts.depths:
            ancestors = self.contexts.ancestors(depth)
            applies = (self.contexts.depth >= depth) & (
                self.visits[ancestors] > left_out
            )
            at = at[applies.take(events.nodes[at])]
            nodes = ancestors.take(events.nodes[at])
            seen = followers.count(rows[slot[at]], nodes) - left_out
            variety = self.variety[nodes] - left_out * (seen == 0)
            discount = self.discount[nodes]
            mass = np.maximum(seen - discount, 0) + discount * variety * chance[at]
            chance[at] = mass / (self.visits[nodes] - left_out)
        return chance, word_counts[slot]
