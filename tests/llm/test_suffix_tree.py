"""Test the suffix tree against a dictionary-based reference model and on held-out text."""

import random
import zlib
from collections import Counter, defaultdict
from math import log, log10
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from phrasemill.llm import branches, suffix_tree
from phrasemill.llm.queries import read_table, suffix_tree_scores
from phrasemill.llm.suffix_tree import fit_suffix_tree
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)

END_TOKEN = None


class ReferenceSuffixTree:
    def __init__(self, texts, max_depth=4, min_visits=5, min_divergence=0.01):
        self.max_depth = max_depth
        self.after = defaultdict(Counter)
        for history, token in (event for text in texts for event in self.events(text)):
            for start in range(len(history) + 1):
                self.after[history[start:]][token] += 1
        self.visits = {
            context: token_counts.total()
            for context, token_counts in self.after.items()
        }
        candidates = [c for c in self.visits if c and self.visits[c] >= min_visits]
        count_of_counts = {
            context: Counter(self.after[context].values()) for context in candidates
        }
        self.discount = {
            c: (n[1] + 1) / (n[1] + 2 * n[2] + 2) for c, n in count_of_counts.items()
        }
        selected = [
            context
            for context in candidates
            if self.divergence(context) >= min_divergence
        ]
        self.states = {
            (),
            *(context[i:] for context in selected for i in range(len(context))),
        }

    def events(self, text):
        tokens = (END_TOKEN, *words_of(text, lower=True), END_TOKEN)
        for i in range(1, len(tokens)):
            yield tokens[max(i - self.max_depth, 0) : i], tokens[i]

    def chance(self, context, token, left_out=0):
        token_counts = self.after[context]
        count = token_counts[token] - left_out
        visits = self.visits[context] - left_out
        if not context:
            return (count + 1) / (visits + len(token_counts) + 1)
        backoff_mass = self.discount[context] * (
            len(token_counts) - (left_out and not count)
        )
        backoff_prob = self.chance(context[1:], token, left_out)
        return (
            max(count - self.discount[context], 0) + backoff_mass * backoff_prob
        ) / visits

    def divergence(self, context):
        gains = (
            count
            * log(self.chance(context, token, 1) / self.chance(context[1:], token, 1))
            for token, count in self.after[context].items()
        )
        return sum(gains) / self.visits[context]

    def state(self, history):
        return history if history in self.states else self.state(history[1:])

    def row(self, doc_id, text):
        events = list(self.events(text))
        n_known = sum(token in self.after[()] for _, token in events)
        base_score = sum(log10(self.chance((), token)) for _, token in events)
        score = sum(
            log10(self.chance(self.state(history), token)) for history, token in events
        )
        return doc_id, len(events), n_known, base_score, score


def generate_patterned_text(rng: random.Random) -> str:
    """Generate random text with two phrases whose last word needs a 3-word context to predict."""
    phrases = ["red old brick house", "blue old brick road"]
    return " ".join(
        f"{generate_text(rng, 4, 40)} {rng.choice(phrases)}" for _ in range(8)
    )


def test_scores_match_reference_on_edge_cases_across_blocks(spark):
    rng = random.Random(4)
    train = [
        *EDGE_CASE_TEXTS,
        *(generate_patterned_text(rng) for _ in range(200)),
        generate_text(rng, 20_000, 900),
    ]
    rows = [
        *enumerate([*train, generate_patterned_text(rng), "never seen"]),
        (None, "one"),
        (5, train[5]),
    ]
    reference = ReferenceSuffixTree(train)
    docs = documents(spark, enumerate(train))
    tree = fit_suffix_tree(
        with_conflicting_columns(docs), trunk_share=1e-3, block_bytes=20_000
    )
    assert tree.retained.sum() + tree.branches.count() == len(reference.states)
    assert ("red", "old", "brick") in reference.states and (
        "red",
        "old",
    ) not in reference.states
    actual = tree.score(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(actual, [reference.row(*row) for row in rows], slack=1e-3)
    for state in reference.states:
        tokens = [*reference.after[()], "any unknown word"]
        assert sum(reference.chance(state, token) for token in tokens) == pytest.approx(
            1
        )


def test_rare_context_is_retained_after_adding_unrelated_text(spark):
    rng = random.Random(5)
    phrases = ["red old brick house", "blue old brick road"]
    train = [*phrases * 6, *(generate_text(rng, 1000, 30) for _ in range(150))]
    # Add more distinct words than there are short codes.
    train.append(" ".join(f"once{i} before{i % 7000}" for i in range(70_000)))
    rows = [
        (1, "red old brick house"),
        (2, "red old brick road"),
        (3, train[-1][:3000]),
    ]
    tree = fit_suffix_tree(documents(spark, enumerate(train)))
    reference = ReferenceSuffixTree(train)
    seen, unseen, large_vocab = sorted(tree.score(documents(spark, rows)).collect())
    assert seen.score > unseen.score + 1
    assert_same_rows(
        [seen, unseen, large_vocab], [reference.row(*row) for row in rows], slack=1e-3
    )


@pytest.mark.parametrize(
    "trunk_share, max_depth, min_visits", [(1e-6, 4, 5), (1, 4, 5), (1, 6, 2)]
)
def test_scores_are_independent_of_trunk_share(
    spark, trunk_share, max_depth, min_visits
):
    rng = random.Random(6)
    train = [*EDGE_CASE_TEXTS, *(generate_patterned_text(rng) for _ in range(100))]
    rows = list(
        enumerate([*train, generate_patterned_text(rng), "never seen old brick"])
    )
    reference = ReferenceSuffixTree(train, max_depth, min_visits)
    docs = documents(spark, enumerate(train))
    tree = fit_suffix_tree(
        docs, max_depth, min_visits=min_visits, trunk_share=trunk_share
    )
    assert tree.retained.sum() + tree.branches.count() == len(reference.states)
    actual = tree.score(documents(spark, rows), block_bytes=4_000)
    assert_same_rows(actual, [reference.row(*row) for row in rows], slack=1e-4)


def test_scoring_materializes_and_frees_lookup_results_in_batches(spark, monkeypatch):
    rng = random.Random(7)
    original_store = suffix_tree.store_and_free
    lookup_files = []
    disk_usage = []
    rows = list(enumerate(generate_patterned_text(rng) for _ in range(100)))
    tree = fit_suffix_tree(docs := documents(spark, rows))

    def count_blocks_on_disk() -> int:
        return sum(blocks for file, blocks in lookup_files if file.exists())

    def store_spy(df):
        stored_df = original_store(df)
        if "log_chances" in stored_df.columns:
            file = Path(urlparse(stored_df.inputFiles()[0]).path)
            lookup_files.append((file, stored_df.select("block").distinct().count()))
            disk_usage.append(count_blocks_on_disk())
        return stored_df

    monkeypatch.setattr(suffix_tree, "store_and_free", store_spy)
    total_size = sum(len(text) for _, text in rows)
    actual = tree.score(
        docs, block_bytes=total_size // (2 * spark.sparkContext.defaultParallelism)
    )
    reference = ReferenceSuffixTree(text for _, text in rows)
    assert_same_rows(actual, [reference.row(*row) for row in rows], slack=1e-4)
    assert (
        max(disk_usage) < sum(blocks for _, blocks in lookup_files) / 2
        and count_blocks_on_disk() == 0
    )


def test_text_is_not_shuffled_for_fitting_and_is_shuffled_once_for_scoring(
    spark, monkeypatch, tmp_path
):
    rng = random.Random(8)
    original_store = suffix_tree.store_and_free
    plans = []
    cores = spark.sparkContext.defaultParallelism
    rows = list(
        enumerate(
            [None, "", *(generate_patterned_text(rng) for _ in range(20 * cores))]
        )
    )
    documents(spark, rows).repartition(cores).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")

    def store_spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_store(df)

    def count_text_shuffles() -> int:
        lines = (line for plan in plans for line in plan.splitlines())
        return sum("GroupsInArrow" in line and "text#" in line for line in lines)

    monkeypatch.setattr(suffix_tree, "store_and_free", store_spy)
    tree = fit_suffix_tree(docs, block_bytes=3_000)
    reference = ReferenceSuffixTree(text for _, text in rows)
    assert count_text_shuffles() == 0
    assert tree.retained.sum() + tree.branches.count() == len(reference.states)
    assert_same_rows(
        tree.score(docs), [reference.row(*row) for row in rows], slack=1e-4
    )
    assert count_text_shuffles() == 1


def test_small_tree_scores_many_more_blocks_than_shards(spark):
    rng = random.Random(9)
    cores = spark.sparkContext.defaultParallelism
    rows = list(enumerate(generate_patterned_text(rng) for _ in range(20 + 10 * cores)))
    tree = fit_suffix_tree(documents(spark, rows[:20]))
    reference = ReferenceSuffixTree(dict(rows[:20]).values())
    total_size = sum(len(text) for _, text in rows)
    actual = tree.score(documents(spark, rows), block_bytes=total_size // (6 * cores))
    assert_same_rows(actual, [reference.row(*row) for row in rows], slack=1e-4)


def test_cell_index_distinguishes_words_differing_in_lowest_bit():
    index = branches._CellIndex(np.array([3, 1]), np.array([9, 8, 2**63, 9], np.uint64))
    nodes = np.array([0, 0, 0, 0, 1, 1, 1])
    words = [8, 9, 10, 2**63, 9, 8, 2**63]
    assert index.find(nodes, np.array(words, np.uint64)).tolist() == [
        1,
        0,
        -1,
        2,
        3,
        -1,
        -1,
    ]


def test_empty_training_set_gives_zero_scores(spark):
    tree = fit_suffix_tree(documents(spark, []))
    assert_same_rows(tree.score(documents(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)])
    assert tree.train_tokens == 0 and tree.score(documents(spark, [])).collect() == []


def test_sample_scores_match_reference_and_beat_unigrams_on_held_out_text(
    spark, sample
):
    rows = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    held_out_ids = {doc_id for doc_id, _ in rows if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    reference = ReferenceSuffixTree(
        text for doc_id, text in rows if doc_id not in held_out_ids
    )
    actual = suffix_tree_scores(spark, sample).collect()
    scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
        for row in actual
    ]
    assert_same_rows(scores, [reference.row(*row) for row in rows], slack=1e-3)
    assert {row.doc_id for row in actual if row.held_out} == held_out_ids
    assert {row.train_tokens for row in actual} == {reference.visits[()]}
    gain = sum(row.score - row.base_score for row in actual if row.held_out)
    assert gain > 0.1 * sum(row.n_tokens for row in actual if row.held_out)
