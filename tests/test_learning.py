"""Test models against held-out data, exact optima and synthetic data with known structure."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from phrasemill.learning import word_classes
from phrasemill.learning.classifiers import (
    predict_collocation_quality,
    fit_logistic_regression,
    predict_pair_survival,
)
from phrasemill.learning.trajectories import run_k_means
from phrasemill.queries import models
from phrasemill.queries.inputs import load_reader_labels, load_stored_edition
from tests.brute_force import roc_auc, group_by_key
from tests.comparing import assert_same_rows, select
from tests.corpora import EDGE_CASE_WORDS, write_corpus


def test_classifier_scores_every_consistent_pair(spark, awkward):
    expected_sql = """SELECT corpus, w1, w2, label, label IS NOT NULL AND first_judgment % 5 = 0
                  FROM all_time_scores LEFT JOIN pair_labels USING (corpus, w1, w2)
                  WHERE consistent"""
    actual = models.collocation_classifier(spark, awkward).collect()
    assert_same_rows([row[:-1] for row in actual], select(awkward, expected_sql))
    assert all(0 <= row.good_chance <= 1 for row in actual)


def test_classifier_beats_llr_baseline_without_label_leakage(spark, sample):
    actual = models.collocation_classifier(spark, sample).collect()
    scores = select(sample, "SELECT corpus, w1, w2, -llr FROM all_time_scores")
    score_by_pair = {row[:3]: row[3] for row in scores}
    held_out = [row for row in actual if row.held_out]
    is_good = [row.label == "good" for row in held_out]
    baseline_auc = roc_auc([score_by_pair[row[:3]] for row in held_out], is_good)
    assert roc_auc([row.good_chance for row in held_out], is_good) > baseline_auc + 0.05

    edition = load_stored_edition(spark, sample)
    corrupted_labels_df = load_reader_labels(spark, sample).withColumn(
        "label", F.expr("if(first_judgment % 5 = 0, 'good', label)")
    )
    retrained_df = predict_collocation_quality(
        edition.words, edition.pairs, edition.stop, corrupted_labels_df
    )
    expected = [(*row[:3], row.good_chance) for row in actual]
    assert_same_rows(retrained_df.drop("label", "held_out"), expected)


def test_classifier_learns_labels_that_contradict_association_score(spark, tmp_path):
    # Synthetic labels mark pairs of rare words as good, regardless of association strength.
    rng = random.Random(4)
    words = [("eng", "rest", 1990, 10**7)]
    pairs = []
    judgments = []
    for judgment_id, word in enumerate([*EDGE_CASE_WORDS, *map(str, range(300))]):
        count = int(10 ** rng.uniform(1, 4))
        words += [("eng", word, 1990, count), ("eng", word, None, 5)]
        pairs.append(("eng", word, word, 1990, rng.randrange(count)))
        judgments.append(
            (judgment_id, "eng", word, word, "good" if count < 300 else "bad")
        )
    folder = write_corpus(
        tmp_path, word_years=words, pair_years=pairs, pair_judgments=judgments
    )
    held_out = models.collocation_classifier(spark, folder).where("held_out").collect()
    assert len(held_out) == len(judgments[::5])
    assert (
        np.mean([(row.good_chance > 0.5) == (row.label == "good") for row in held_out])
        > 0.95
    )


def test_survival_model_scores_every_strong_pair(spark, awkward):
    expected_sql = """SELECT corpus, w1, w2, bool_or(decade = 2000)
                  FROM strong GROUP BY ALL HAVING bool_or(decade = 1990)"""
    actual = models.collocation_survival_model(spark, awkward).collect()
    assert_same_rows([row[:-1] for row in actual], select(awkward, expected_sql))
    assert all(0 <= row.survival_chance <= 1 for row in actual)


def test_survival_model_beats_base_rate_without_temporal_leakage(spark, sample):
    [(base_rate,)] = select(
        sample,
        """SELECT count(later.decade) / count(*)
           FROM strong now LEFT JOIN strong later
               ON (now.corpus, now.w1, now.w2) = (later.corpus, later.w1, later.w2)
               AND now.decade + 10 = later.decade
           WHERE now.decade < 1990""",
    )
    actual = models.collocation_survival_model(spark, sample).collect()
    survived, probability = np.array([row[3:] for row in actual], dtype=float).T
    assert np.mean((probability - survived) ** 2) < 0.9 * np.mean(
        (base_rate - survived) ** 2
    )

    edition = load_stored_edition(spark, sample)
    history_dfs = (df.where("year < 2000") for df in (edition.words, edition.pairs))
    backtest_df = predict_pair_survival(*history_dfs, edition.stop, 1990).drop(
        "survived"
    )
    assert_same_rows(backtest_df, [(*row[:3], row.survival_chance) for row in actual])


@pytest.mark.parametrize("outcomes", [[], [True] * 3, [False, False, True, True]])
def test_logistic_regression_handles_empty_single_class_and_separable_data(
    table, outcomes
):
    schema = "x double, constant double, y boolean"
    train_df = table(schema, [(float(x), 1.0, y) for x, y in enumerate(outcomes)])
    probability_col = fit_logistic_regression(train_df, ["x", "constant"], F.col("y"))
    endpoints_df = table(schema, [(0.0, 1.0, None), (3.0, 1.0, None)])
    (low,), (high,) = endpoints_df.select(probability_col).collect()
    assert 0 <= low <= high <= 1
    assert (low < 0.1, high > 0.8) == (False in outcomes, True in outcomes)


def test_mixture_weight_minimises_exact_cross_entropy(spark, folder):
    words = group_by_key(select(folder, "FROM word_sums WHERE c > 0"), 2)
    pairs = group_by_key(select(folder, "FROM pair_sums WHERE c12 > 0"), 2)
    actual = {
        row[:2]: row
        for row in models.next_decade_predictability(spark, folder).collect()
    }
    assert actual.keys() == {
        (c, d) for c, d in words.keys() & pairs.keys() if (c, d + 10) in pairs
    }
    for (corpus, decade), row in actual.items():
        word_counts = dict(words[corpus, decade])
        context_counts = Counter()
        pair_counts = {(w1, w2): c12 for w1, w2, c12 in pairs[corpus, decade]}
        for (w1, _), c12 in pair_counts.items():
            context_counts[w1] += c12
        smoothed_total = sum(word_counts.values()) + len(word_counts) + 1
        observations = []
        for w1, w2, next_count in pairs[corpus, decade + 10]:
            p_unigram = (word_counts.get(w2, 0) + 1) / smoothed_total
            p_bigram = (
                pair_counts.get((w1, w2), 0) / context_counts[w1]
                if context_counts[w1]
                else p_unigram
            )
            observations.append((p_bigram, p_unigram, next_count))
        bigram, unigram, next_count = np.array(observations).T
        weights = np.array([row.weight, *np.linspace(0, 0.99, 500)])[:, None]
        losses = np.average(
            -np.log2(weights * bigram + (1 - weights) * unigram), 1, next_count
        )
        assert 0 <= row.weight <= 0.99
        assert [losses[0], losses.min()] == pytest.approx(
            [row.cross_entropy] * 2, abs=1e-7
        )


def test_word_vectors_are_near_optimal_low_rank_approximation(spark, folder):
    pmi_rows = select(
        folder,
        """SELECT corpus, w1, w2, ln(c12::DOUBLE * n / c1 / c2)
           FROM all_time_scores WHERE attracted""",
    )
    actual = group_by_key(models.word_vectors(spark, folder).collect(), 1)
    pmi_by_corpus = group_by_key(pmi_rows, 1)
    assert actual.keys() == pmi_by_corpus.keys()
    for corpus, entries in pmi_by_corpus.items():
        words, left_factors, right_factors = zip(*actual[corpus])
        assert sorted(words) == sorted(
            {word for entry in entries for word in entry[:2]}
        )
        assert np.shape(left_factors) == np.shape(right_factors) == (len(words), 16)
        word_index = {word: i for i, word in enumerate(words)}
        matrix = np.zeros((len(words),) * 2)
        for w1, w2, pmi in entries:
            matrix[word_index[w1], word_index[w2]] = pmi
        error_reduction = np.sum(matrix**2) - np.sum(
            (matrix - np.array(left_factors) @ np.array(right_factors).T) ** 2
        )
        assert error_reduction >= 0.95 * np.sum(
            np.linalg.svd(matrix, compute_uv=False)[:16] ** 2
        )


def test_pairs_lie_nearest_to_their_own_cluster(spark, folder):
    rates = select(
        folder,
        """SELECT corpus, w1, w2, decade, c12 / n
           FROM free_sums JOIN (
               FROM totals WHERE n > 0 QUALIFY 100 * n >= max(n) OVER (PARTITION BY corpus)
           ) USING (corpus, decade)
           WHERE c12 > 0
           QUALIFY sum(c12) OVER (PARTITION BY corpus, w1, w2) >= 20""",
    )
    actual = models.trajectory_clusters(spark, folder).collect()
    rates_by_pair = group_by_key(rates, 3)
    assert sorted(row[:3] for row in actual) == sorted(rates_by_pair)
    for corpus, rows in group_by_key(actual, 1).items():
        by_decade = pd.DataFrame(
            [dict(rates_by_pair[*corpus, *row[:2]]) for row in rows]
        )
        curves = by_decade.fillna(0).to_numpy(copy=True)
        curves /= curves.sum(axis=1, keepdims=True)
        cluster, distance = np.array([row[2] for row in rows]), np.array(
            [row[3] for row in rows]
        )
        num_clusters = min(6, len(np.unique(curves.round(12), axis=0)))
        assert set(cluster) == set(range(num_clusters))
        centroids = np.array(
            [
                curves[cluster == cluster_id].mean(axis=0)
                for cluster_id in range(num_clusters)
            ]
        )
        squared_distances = ((curves[:, None] - centroids) ** 2).sum(axis=2)
        assert distance == pytest.approx(
            squared_distances[np.arange(len(rows)), cluster], abs=1e-12
        )
        assert np.mean(distance <= squared_distances.min(axis=1) + 1e-12) >= 0.98


def test_large_table_query_plans_produce_valid_clusters(spark, awkward, at_scale):
    test_pairs_lie_nearest_to_their_own_cluster(spark, awkward)


@pytest.mark.parametrize("different", [1, 4, 6])
def test_k_means_leaves_no_empty_clusters_with_many_duplicate_curves(table, different):
    curves = [[0.1, 0.9]] * 3000 + [
        [0.1 + i * 1e-6, 0.9 - i * 1e-6] for i in range(different)
    ]
    clustered_df = run_k_means(table("curve array<double>", zip(curves)), k=6)
    assert_same_rows(clustered_df.select("cluster").distinct(), zip(range(different)))


def test_word_classes_recover_synthetic_grammar(spark, tmp_path):
    rng, tokens, pos_tag = random.Random(2), [], "det"
    transitions = {
        "det": ["adj", "noun"],
        "adj": ["noun"],
        "noun": ["verb"],
        "verb": ["det"],
    }
    stems = [*EDGE_CASE_WORDS, *map(str, range(60))]
    for _ in range(20_000):
        tokens.append(f"{pos_tag}-{stems[int(60 ** rng.random())]}")
        pos_tag = rng.choice(transitions[pos_tag])
    words = [("eng", word, 1990, count) for word, count in Counter(tokens).items()]
    pairs = [
        ("eng", *pair, 1990, count)
        for pair, count in Counter(zip(tokens, tokens[1:])).items()
    ]
    pairs += [("eng", None, tokens[0], 1990, 5), ("eng", "undone", tokens[0], 1990, -5)]
    folder = write_corpus(tmp_path, word_years=words[:-3], pair_years=pairs)
    actual = models.induce_word_classes(spark, folder).collect()
    assert sorted(row.word for row in actual) == sorted(set(tokens))
    assert (
        np.mean(
            [row.word.split("-")[0] == row.exemplar.split("-")[0] for row in actual]
        )
        > 0.98
    )


def test_word_classes_converge_independently_per_corpus(spark, sample, monkeypatch):
    iteration_counts = Counter()
    original_class_profiles = word_classes._class_profiles

    def class_profiles_spy(*args):
        iteration_counts.update((profiles := original_class_profiles(*args)).keys())
        return profiles

    def collect_classes(corpus_filter: str):
        edition = load_stored_edition(spark, sample)
        pairs_df = edition.pairs.where(corpus_filter)
        return word_classes.word_classes(
            edition.words, pairs_df, min_gain=1e-4
        ).collect()

    monkeypatch.setattr(word_classes, "_class_profiles", class_profiles_spy)
    all_corpora_rows = collect_classes("true")
    (_, max_iterations), (fastest_corpus, min_iterations) = (
        iteration_counts.most_common()
    )
    assert max_iterations > max(8, min_iterations)
    single_corpus_rows = collect_classes(f"corpus = '{fastest_corpus}'")
    assert_same_rows(
        [row for row in all_corpora_rows if row.corpus == fastest_corpus],
        single_corpus_rows,
    )


def test_every_reported_pair_has_consistent_word_classes(spark, awkward):
    actual = models.collocation_patterns(spark, awkward).collect()
    report = select(awkward, "SELECT corpus, decade, rank, w1, w2, llr FROM report")
    assert_same_rows([row[:6] for row in actual], report)
    assignments = {(row.corpus, row.w1, row.first_class) for row in actual}
    assignments |= {(row.corpus, row.w2, row.second_class) for row in actual}
    assert all(len(classes) == 1 for classes in group_by_key(assignments, 2).values())
    assert len({row.pattern for row in actual}) > 10
