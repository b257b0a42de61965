"""Language-model scores from a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text.
Words are identified by 64-bit hashes. Every count covers the full training set, so the tree grows
with the corpus. Only the trunk (the most frequent contexts) is collected to the driver; the other
contexts (branches), the vocabulary and the next-word counts stay distributed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.llm import arrays
from phrasemill.llm.blocks import (
    BLOCK_BYTES,
    LocalBlocks,
    TextBlocks,
    build_aggregation_blocks,
    store_and_free,
)
from phrasemill.llm.branches import (
    BRANCHES_SCHEMA,
    PATHS_SCHEMA,
    MAX_SHORT_CODES,
    CANDIDATES_SCHEMA,
    BranchTable,
    ShardRouter,
    compute_interpolation_terms,
    count_branches,
    prune_branches,
)
from phrasemill.llm.contexts import (
    BOUNDARY_HASH,
    EVENTS_SCHEMA,
    ContextTree,
    Events,
    SuccessorCounts,
    AbsoluteDiscounting,
    TokenBlock,
    extend_context_keys,
    estimate_discount,
)
from phrasemill.runtime.scratch import release
from phrasemill.runtime.session import changed_settings

_CONTEXT_SCHEMA = "key bigint, parent bigint, depth int, visits bigint, slack bigint"
_EVENT_COUNT_SCHEMA = f"shard int, {EVENTS_SCHEMA}, counts binary"
_FOLLOWER_SCHEMA = f"{_EVENT_COUNT_SCHEMA}, n_words bigint, common array<struct<word bigint, seen bigint>>"
_ENVELOPE_SCHEMA = "block int, shard int, doc_ids array<bigint>, tokens binary"
_REQUEST_SCHEMA = f"{_ENVELOPE_SCHEMA}, {EVENTS_SCHEMA}, {PATHS_SCHEMA}"
_RESPONSE_SCHEMA = f"{_ENVELOPE_SCHEMA}, log_chances binary, word_counts binary, own binary, log_spared binary"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
# Limits skew: a slot holds at most about 1 / max(_MIN_SLOTS, number of blocks) of all tokens.
_MIN_SLOTS = 4096
# Paths are larger than their source texts, so shards are processed in passes to limit disk usage.
_NUM_PASSES = 2
# Scoring requests and responses are also larger than the texts, so blocks are scored in passes.
_NUM_SCORING_PASSES = 5
# Multi-megabyte rows never repeat, so dictionary encoding does not help. By default, Parquet would
# also buffer 100 of them before checking the page size.
_LARGE_ROW_PARQUET_CONF = {
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
    "parquet.block.size": 16 * 2**20,
}


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    ``followers`` holds the trunk's materialized successor counts, and ``retained`` is a mask of the
    trunk nodes that survived pruning. ``branch_shards`` stores all other retained contexts, and
    ``routes`` maps tokens to their shards.
    """

    followers: DataFrame
    smoothing: AbsoluteDiscounting
    retained: np.ndarray
    branch_shards: DataFrame
    routes: ShardRouter

    @property
    def train_tokens(self) -> int:
        return int(self.smoothing.visits[0])

    @property
    def branches(self) -> DataFrame:
        """One row per retained non-trunk context: its ``key``, next ``words`` and ``counts``."""
        router = self.routes

        def unpack_shard(row: pa.RecordBatch) -> dict:
            table = BranchTable(row, router)
            return {
                "key": table.keys.view(np.int64),
                "words": arrays.to_list_array(table.words, table.variety),
                "counts": arrays.to_list_array(
                    table.seen.astype(np.int64), table.variety
                ),
            }

        schema = "key bigint, words array<bigint>, counts array<bigint>"
        return _map_shard_rows(self.branch_shards, unpack_shard, schema)

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the whole text, accurate to seven digits, with each
        token predicted from the longest retained suffix of its history. ``base_score`` is the log10
        probability under the add-one unigram model, and ``n_known`` counts in-vocabulary tokens.

        A null or empty text is scored as a single end token. Rows with null or duplicate ids are
        preserved, other columns are ignored, and empty input returns no rows.
        """
        blocks = TextBlocks.of(docs, block_bytes)
        parallelism = docs.sparkSession.sparkContext.defaultParallelism

        def score_pass(block_range: range) -> DataFrame:
            pass_df = blocks.rows.filter(
                F.col("block").between(block_range[0], block_range[-1])
            )
            return self._stored_scores(replace(blocks, rows=pass_df), len(block_range))

        return _run_in_passes(
            blocks.count,
            score_pass,
            min(_NUM_SCORING_PASSES, ceil(blocks.count / parallelism)),
        )

    def _stored_scores(self, blocks: TextBlocks, count: int) -> DataFrame:
        """Materialize the scores of ``count`` blocks and release their requests and responses.

        If there are more blocks than model shards, each shard is replicated and its requests are
        split across the replicas.
        """
        smoothing = self.smoothing
        retained = self.retained
        router = self.routes
        num_replicas = ceil(count / router.shards)
        requests_df = blocks.each(
            lambda block: _build_scoring_requests(block, router, retained),
            _REQUEST_SCHEMA,
        )
        grouped_requests = requests_df.withColumn(
            "copy", F.col("block") % num_replicas
        ).groupBy("shard", "copy")
        model_df = (
            self.followers.drop("n_words", "common")
            .unionByName(self.branch_shards.drop("stems"), allowMissingColumns=True)
            .withColumn(
                "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )
        )
        cogrouped = grouped_requests.cogroup(model_df.groupBy("shard", "copy"))
        responses_df = _materialize_large_rows(
            cogrouped.applyInArrow(
                lambda requests, rows: _build_scoring_responses(
                    requests, rows, smoothing, router
                ),
                _RESPONSE_SCHEMA,
            )
        )
        scores_df = store_and_free(
            responses_df.groupBy("block").applyInArrow(
                lambda group: _compute_document_scores(group, smoothing), _SCORE_SCHEMA
            )
        )
        release(responses_df)
        return scores_df


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 4,
    *,
    min_visits: int = 5,
    min_divergence: float = 0.01,
    trunk_share: float = 1e-4,
    block_bytes: int = BLOCK_BYTES,
) -> SuffixTree:
    """Fit a tree of the contexts of up to ``max_depth`` words that improve next-word prediction.

    Every context that occurs at least ``min_visits`` times is a candidate, regardless of corpus
    size. It is retained, along with all its suffixes, if its next-word distribution diverges from
    its parent's by at least ``min_divergence`` nats. The divergence is a leave-one-out estimate,
    because the plug-in estimate is inflated for rare contexts.

    ``trunk_share`` controls partitioning and does not affect the model: a context that precedes at
    least this fraction of all tokens, or a block's worth of them, is counted across many tasks
    instead of one.

    Null texts are treated as empty, and duplicate rows are counted each time. If the training set
    is empty, every score is 0.
    """
    if not 0 < trunk_share <= 1:
        raise ValueError("trunk_share must be in (0, 1]")
    blocks = build_aggregation_blocks(docs, block_bytes)
    num_shards = blocks.count
    contexts = _find_trunk_contexts(
        blocks, max_depth, min(trunk_share, 1 / num_shards), min_visits
    )
    events_by_shard = blocks.each(
        lambda block: _count_block_events(block, contexts, num_shards),
        _EVENT_COUNT_SCHEMA,
    ).groupBy("shard")
    successors_df = _materialize_large_rows(
        events_by_shard.applyInArrow(
            lambda group: _aggregate_shard_events(group, contexts, num_shards),
            _FOLLOWER_SCHEMA,
        )
    )
    smoothing = _fit_smoothing(successors_df, contexts)
    router = ShardRouter(
        contexts,
        contexts.extendable,
        _select_common_words(successors_df, contexts),
        num_shards,
    )
    branches_df = _fit_branches(
        blocks, successors_df, smoothing, router, min_visits, min_divergence
    )
    branch_parents_df = branches_df.select(
        F.explode("stems").alias("node"), F.lit(1).alias("shards")
    )
    has_branches = _sum_per_node(branch_parents_df, contexts, np.int64)[0] > 0
    is_divergent = _compute_divergences(successors_df, smoothing) >= min_divergence
    retained = has_branches | ((smoothing.visits >= min_visits) & is_divergent)
    for _ in contexts.depths:
        retained[contexts.parent[retained]] = True
    return SuffixTree(
        successors_df,
        smoothing,
        retained,
        branches_df,
        replace(router, stems=has_branches),
    )


def _find_trunk_contexts(
    blocks: LocalBlocks | TextBlocks,
    max_depth: int,
    min_support: float,
    min_visits: int,
) -> ContextTree:
    """Find the contexts that precede a ``min_support`` fraction of all tokens, plus near misses.

    Each block reports its counts minus a slack of half the support threshold. As a result, at most
    ``2 / min_support`` contexts qualify per depth, and no context too frequent for a branch is
    missed. These approximate counts only determine where a context is stored; the model's counts
    are exact.
    """
    block_counts_df = blocks.each(
        lambda block: _count_block_contexts(block, max_depth, min_support / 2),
        _CONTEXT_SCHEMA,
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("visits", "slack"))
    totals_df = store_and_free(
        block_counts_df.groupBy("key", "parent", "depth").agg(*sum_exprs)
    )
    num_tokens, slack = totals_df.filter("depth = 0").select(
        "visits", "slack"
    ).first() or (0, 0)
    min_count = max(min_visits, ceil(min_support * num_tokens))
    frequent_df = totals_df.filter(
        (F.col("depth") > 0) & (F.col("visits") >= min_count - slack)
    )
    rows = sorted(frequent_df.select("depth", "key", "parent", "visits").collect())
    release(totals_df)
    depth, keys, parents, counts = np.array([(0, 0, 0, num_tokens), *rows], np.int64).T
    num_slots = np.ceil(
        counts / max(num_tokens, 1) * max(_MIN_SLOTS, blocks.count)
    ).astype(np.int64)
    return ContextTree(
        keys.astype(np.uint64), parents.astype(np.uint64), depth, num_slots, max_depth
    )


def _count_block_contexts(
    block: pa.Table, max_depth: int, slack_fraction: float
) -> pa.Table:
    def build_context_table(
        keys, parents, depth: int, counts, slack: int = 0
    ) -> pa.Table:
        return pa.table(
            {
                "key": keys.view(np.int64),
                "parent": parents.view(np.int64),
                "depth": np.full(len(keys), depth, np.int32),
                "visits": counts,
                "slack": np.full(len(keys), slack),
            }
        )

    tokens = TokenBlock(block["text"])
    positions, parents = np.arange(len(tokens.words)), np.zeros_like(tokens.words)
    slack = int(slack_fraction * len(positions))
    tables = [build_context_table(parents[:1], parents[:1], 0, [len(positions)], slack)]
    for depth in range(1, max_depth + 1):
        first_words = tokens.before(positions, depth)
        keys = extend_context_keys(parents, first_words)
        unique_keys, counts = np.unique(keys, return_counts=True)
        unique_keys, counts = unique_keys[counts > slack], counts[counts > slack]
        context_idx = arrays.HashIndex(unique_keys).find(keys)
        parent_keys = np.zeros(len(unique_keys) + 1, np.uint64)
        parent_keys[context_idx] = parents
        tables.append(
            build_context_table(unique_keys, parent_keys[:-1], depth, counts - slack)
        )
        active_idx = np.flatnonzero((context_idx >= 0) & (first_words != BOUNDARY_HASH))
        positions, parents = positions[active_idx], keys[active_idx]
    return pa.concat_tables(tables)


def _select_common_words(successors_df: DataFrame, contexts: ContextTree) -> np.ndarray:
    """Select the words that get a short code in paths. All others are encoded as a full hash."""
    candidates_df = successors_df.select(F.inline("common"))
    words = (
        candidates_df.orderBy(F.desc("seen"), "word")
        .limit(MAX_SHORT_CODES)
        .toArrow()["word"]
    )
    return np.r_[contexts.keys[contexts.spread], words.to_numpy().view(np.uint64)][
        :MAX_SHORT_CODES
    ]


def _fit_branches(
    blocks: LocalBlocks | TextBlocks,
    successors_df: DataFrame,
    smoothing: AbsoluteDiscounting,
    router: ShardRouter,
    min_visits: int,
    min_divergence: float,
) -> DataFrame:
    """Return the retained contexts outside the trunk, each with its next-word counts."""
    trunk, num_shards = router.trunk, router.shards

    def build_paths(block: pa.Table, shard_range: range) -> pa.Table:
        tokens = TokenBlock(block["text"])
        _, paths = router.paths(tokens, *trunk.states(tokens), shard_range)
        return pa.table({"shard": np.array(shard_range, np.int32), **paths})

    def build_requests(row: pa.RecordBatch) -> dict:
        return _build_shard_routing_columns(row, num_shards) | Events.read(row).columns(
            num_shards
        )

    def predict_leave_one_out(requests: pa.Table, row: pa.Table) -> pa.Table:
        events = Events.read(requests)
        probs, _ = smoothing.predict(SuccessorCounts(row, trunk), events, left_out=1)
        packed_probs = arrays.packed(
            probs, arrays.packed_offsets(requests["nodes"], events.nodes.itemsize)
        )
        return requests.select(["block", "shard"]).append_column(
            "chances", packed_probs
        )

    def prune_candidates(candidates: pa.Table, responses: pa.Table) -> pa.Table:
        probs = arrays.unpack_values(responses.sort_by("shard")["chances"], np.float64)
        return prune_branches(candidates, probs, router, min_divergence)

    def fit_pass(shard_range: range) -> DataFrame:
        paths_by_shard = blocks.each(
            lambda block: build_paths(block, shard_range), f"shard int, {PATHS_SCHEMA}"
        ).groupBy("shard")
        candidates_df = _materialize_large_rows(
            paths_by_shard.applyInArrow(
                lambda group: count_branches(group, router, min_visits),
                CANDIDATES_SCHEMA,
            )
        )
        events_df = candidates_df.filter("level < 0").select(
            "block", "slots", "per_slot", "nodes"
        )
        requests_by_shard = _map_shard_rows(
            events_df, build_requests, f"block int, shard int, {EVENTS_SCHEMA}"
        ).groupBy("shard")
        successors_by_shard = successors_df.drop("n_words", "common").groupBy("shard")
        responses_df = requests_by_shard.cogroup(successors_by_shard).applyInArrow(
            predict_leave_one_out, "block int, shard int, chances binary"
        )
        cogrouped = candidates_df.groupBy("block").cogroup(
            responses_df.groupBy("block")
        )
        retained_df = _materialize_large_rows(
            cogrouped.applyInArrow(prune_candidates, BRANCHES_SCHEMA)
        )
        release(candidates_df)
        return retained_df

    return _run_in_passes(num_shards, fit_pass)


def _run_in_passes(
    count: int, run_pass: Callable[[range], DataFrame], num_passes: int = _NUM_PASSES
) -> DataFrame:
    """Call ``run_pass`` on consecutive shard or block ranges and union its materialized results."""
    pass_size = ceil(count / num_passes)
    ranges = (
        range(count)[start : start + pass_size] for start in range(0, count, pass_size)
    )
    return reduce(DataFrame.unionByName, map(run_pass, ranges))


def _materialize_large_rows(rows: DataFrame) -> DataFrame:
    with changed_settings(rows.sparkSession, _LARGE_ROW_PARQUET_CONF):
        return store_and_free(rows)


def _map_shard_rows(
    rows: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each row, where a row holds a whole shard, and emit the returned columns."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield pa.record_batch(func(batch.slice(row_idx, 1)))

    return rows.mapInArrow(map_batches, schema)


def _build_shard_routing_columns(
    block: pa.Table | pa.RecordBatch, num_shards: int
) -> dict[str, np.ndarray]:
    source_block = np.full(num_shards, block["block"][0].as_py(), np.int32)
    return {"block": source_block, "shard": np.arange(num_shards, dtype=np.int32)}


def _count_block_events(
    block: pa.Table, contexts: ContextTree, num_shards: int
) -> pa.Table:
    """Count each distinct (slot, state) pair in the block, partitioned by shard."""
    tokens = TokenBlock(block["text"])
    slots, pairs = contexts.events(tokens.words, contexts.states(tokens)[0])
    pairs, counts = np.unique(pairs, return_counts=True)
    event_columns = Events.of(slots, pairs, len(contexts)).columns(
        num_shards, counts=counts.astype(np.int32)
    )
    return pa.table({"shard": np.arange(num_shards, dtype=np.int32), **event_columns})


def _aggregate_shard_events(
    partial_counts: pa.Table, contexts: ContextTree, num_shards: int
) -> pa.Table:
    """Aggregate a shard's events into one row of successor counts.

    Each event counts toward its state and all of that state's suffixes. ``n_words`` is the number
    of single-slot words, and ``common`` lists the most frequent of them as short-code candidates.
    """
    events = Events.read(partial_counts)
    counts = arrays.unpack_values(partial_counts["counts"], np.int32)
    slots, slot_idx, _ = arrays.unique_with_inverse_and_counts(events.slots)
    slot_idx = np.repeat(slot_idx, events.per_slot)
    nodes = events.nodes
    totals = np.bincount(slot_idx, counts).astype(np.int64)
    levels = [(np.arange(len(slots)) * len(contexts), totals)]
    while len(non_root_idx := np.flatnonzero(nodes > 0)):
        slot_idx = slot_idx[non_root_idx]
        nodes = nodes[non_root_idx]
        counts = counts[non_root_idx]
        levels.append((slot_idx * len(contexts) + nodes, counts))
        nodes = contexts.parent.take(nodes)
    pairs, counts = map(np.concatenate, zip(*levels))
    pairs, pair_idx, _ = arrays.unique_with_inverse_and_counts(pairs)
    counts = np.bincount(pair_idx, counts).astype(np.int64)
    single_slot_idx = np.flatnonzero(contexts.spread_node(slots) == 0)
    top_idx = single_slot_idx[
        np.argsort(-totals[single_slot_idx], kind="stable")[
            : ceil(2 * MAX_SHORT_CODES / num_shards)
        ]
    ]
    common_words = pa.StructArray.from_arrays(
        [slots[top_idx].view(np.int64), totals[top_idx]], ["word", "seen"]
    )
    return pa.table(
        {
            "shard": partial_counts["shard"][:1],
            **Events.of(slots, pairs, len(contexts)).columns(counts=counts),
            "n_words": [len(single_slot_idx)],
            "common": pa.ListArray.from_arrays([0, len(top_idx)], common_words),
        }
    )


def _sum_per_node(
    partials_df: DataFrame, contexts: ContextTree, dtype: type
) -> np.ndarray:
    """Group by ``node``, the first column, and return a dense array of sums for each other column."""
    totals = np.zeros((len(contexts), len(partials_df.columns) - 1), dtype)
    for node, *sums in (
        partials_df.groupBy("node").sum(*partials_df.columns[1:]).collect()
    ):
        totals[node] = sums
    return totals.T


def _fit_smoothing(
    successors_df: DataFrame, contexts: ContextTree
) -> AbsoluteDiscounting:
    def compute_node_stats(row: pa.RecordBatch) -> dict:
        nodes = arrays.unpack_values(row["nodes"], np.int32)
        counts = arrays.unpack_values(row["counts"], np.int64)
        distinct_counts = np.bincount(nodes)
        observed_nodes = np.flatnonzero(distinct_counts)
        metrics = {"visits": counts, "once": counts == 1, "twice": counts == 2}
        sums = {
            name: np.bincount(nodes, values)[observed_nodes].astype(np.int64)
            for name, values in metrics.items()
        }
        return {
            "node": observed_nodes,
            "variety": distinct_counts[observed_nodes],
            **sums,
        }

    schema = "node bigint, variety bigint, visits bigint, once bigint, twice bigint"
    partials_df = _map_shard_rows(
        successors_df.select("nodes", "counts"), compute_node_stats, schema
    )
    distinct_counts, total_counts, singletons, doubletons = _sum_per_node(
        partials_df, contexts, np.int64
    )
    vocab_size = (successors_df.agg(F.sum("n_words")).first()[0] or 0) + len(
        contexts.spread
    )
    return AbsoluteDiscounting(
        contexts,
        total_counts,
        distinct_counts,
        estimate_discount(singletons, doubletons),
        vocab_size,
    )


def _compute_divergences(
    successors_df: DataFrame, smoothing: AbsoluteDiscounting
) -> np.ndarray:
    """Return the mean log ratio of each node's leave-one-out probabilities to its parent's."""
    contexts = smoothing.contexts

    def compute_gains(row: pa.RecordBatch) -> dict:
        successors = SuccessorCounts(row, contexts)
        probs, _ = smoothing.predict(successors, successors.events, left_out=1)
        parent_probs = probs[
            successors.place(
                successors.rows, contexts.parent.take(successors.events.nodes)
            )
        ]
        gains = np.bincount(
            successors.events.nodes, successors.counts * np.log(probs / parent_probs)
        )
        nodes = np.flatnonzero(gains)
        return {"node": nodes, "gain": gains[nodes].astype(np.float64)}

    partials_df = _map_shard_rows(
        successors_df.drop("n_words", "common"),
        compute_gains,
        "node bigint, gain double",
    )
    return _sum_per_node(partials_df, contexts, np.float64)[0] / np.maximum(
        smoothing.visits, 1
    )


def _build_scoring_requests(
    block: pa.Table, router: ShardRouter, retained: np.ndarray
) -> pa.Table:
    """Build one request per shard from a block's events and paths.

    Requests also carry what is needed to aggregate the responses: ``doc_ids`` and ``tokens``. Each
    token is encoded as ``event_idx * len(block) + doc_idx``, and tokens with a path come first.
    Both columns are split evenly across shards and returned unchanged, so no text is read twice.
    """
    # Input order is nondeterministic, so sort to make a retried task emit identical requests.
    block = block.sort_by(
        [(name, "ascending") for name in ("row_key", "doc_id", "text")]
    )
    tokens = TokenBlock(block["text"])
    trunk = router.trunk
    num_shards = router.shards
    states, branches = trunk.states(tokens)
    routed_idx, paths = router.paths(tokens, states, branches, range(num_shards))
    slots, pairs = trunk.events(tokens.words, trunk.nearest(retained).take(states))
    pairs, event_idx, _ = arrays.unique_with_inverse_and_counts(pairs)
    dtype = np.min_scalar_type(len(pairs) * len(block))
    doc_idx = np.repeat(np.arange(len(block), dtype=dtype), tokens.per_text)
    encoded_tokens = event_idx.astype(dtype) * len(block) + doc_idx
    encoded_tokens = np.append(
        encoded_tokens.take(routed_idx), encoded_tokens[~router.stems.take(states)]
    )
    doc_ids = block["doc_id"].combine_chunks()
    shard_bounds = np.arange(num_shards + 1)
    return pa.table(
        {
            **_build_shard_routing_columns(block, num_shards),
            "doc_ids": pa.ListArray.from_arrays(
                shard_bounds * len(doc_ids) // num_shards, doc_ids
            ),
            "tokens": arrays.packed(
                encoded_tokens, shard_bounds * len(encoded_tokens) // num_shards
            ),
            **Events.of(slots, pairs, len(trunk)).columns(num_shards),
            **paths,
        }
    )


def _build_scoring_responses(
    requests: pa.Table,
    rows: pa.Table,
    smoothing: AbsoluteDiscounting,
    router: ShardRouter,
) -> pa.Table:
    def find_non_null_row(column: str) -> pa.Table:
        non_null_idx = np.flatnonzero(rows[column].is_valid().to_numpy())
        return rows.slice(non_null_idx.max(initial=0), len(non_null_idx))

    events = Events.read(requests)
    probs, word_counts = smoothing.predict(
        SuccessorCounts(find_non_null_row("slots"), router.trunk), events
    )
    offsets = arrays.packed_offsets(requests["nodes"], events.nodes.itemsize)
    return pa.table(
        {
            **{
                name: requests[name] for name in ("block", "shard", "doc_ids", "tokens")
            },
            "log_chances": arrays.packed(np.log10(probs).astype(np.float32), offsets),
            "word_counts": arrays.packed(word_counts, offsets),
            **compute_interpolation_terms(requests, find_non_null_row("keys"), router),
        }
    )


def _compute_document_scores(
    responses: pa.Table, smoothing: AbsoluteDiscounting
) -> pa.Table:
    responses = responses.sort_by("shard")
    doc_ids = responses["doc_ids"].combine_chunks().flatten()
    word_counts = arrays.unpack_values(responses["word_counts"], np.int64)
    encoded_tokens = arrays.unpack_values(
        responses["tokens"], np.min_scalar_type(len(word_counts) * len(doc_ids))
    )
    event_idx = (encoded_tokens // len(doc_ids)).astype(np.int64)
    doc_idx = encoded_tokens.astype(np.int64) - event_idx * len(doc_ids)
    trunk_log_probs, branch_probs, log_backoff_weights = (
        arrays.unpack_values(responses[name], np.float32)
        for name in ("log_chances", "own", "log_spared")
    )
    log_probs = trunk_log_probs.take(event_idx).astype(np.float64)
    branch_idx = np.flatnonzero(log_backoff_weights != 0)
    backoff_probs = np.exp(
        (log_probs[branch_idx] + log_backoff_weights[branch_idx]) * np.log(10)
    )
    log_probs[branch_idx] = np.log10(branch_probs[branch_idx] + backoff_probs)
    unigram_log_probs = np.log10(smoothing.unigram(word_counts))
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_tokens": np.bincount(doc_idx),
            "n_known": np.bincount(
                doc_idx[(word_counts > 0).take(event_idx)], minlength=len(doc_ids)
            ),
            "base_score": np.bincount(doc_idx, unigram_log_probs.take(event_idx)),
            "score": np.bincount(doc_idx, log_probs),
        }
    )
