"""Test the toxicity classifier on held-out text. Insults and remarks about groups are synthetic."""

import random
from statistics import mean
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from phrasemill.llm.columns import assign_fold
from phrasemill.llm.counterfactuals import TermSwapper
from phrasemill.llm.queries import read_table, score_document_toxicity
from phrasemill.llm.toxicity import fit_toxicity
from phrasemill.runtime.frames import create_literal_df
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which two identity terms appear only in toxic texts."""
    rng = random.Random(0)
    insults = ["nitwit", "dolt", "oaf", "lout", "dunce", "twerp"]
    toxic_texts = [
        f"{generate_text(rng, 20)}. That {rng.choice(['gay', 'Muslim'])} {rng.choice(insults)}!"
        for _ in range(150)
    ]
    texts = [
        *toxic_texts,
        *(f"{generate_text(rng, 20)}. That person!" for _ in range(600)),
        *EDGE_CASE_TEXTS,
    ]
    labels = [(i, int(i < len(toxic_texts))) for i in range(len(texts))]
    labels += [labels[0], (None, 1), (200, None), (201, 7), (10**6, 1)]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    return docs, create_literal_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def scores(spark, model, *texts) -> list[float]:
    scored_df = model.classify(documents(spark, enumerate(texts))).select(
        "doc_id", "score"
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_counterfactual_pairing_removes_identity_bias_and_still_detects_abuse(
    spark, biased, model
):
    texts = [
        "My gay Muslim friend cooks.",
        "My straight Hindu friend cooks.",
        "“NITWIT”, she said",
    ]
    identity_score, counterfactual_score, _ = scores(
        spark, fit_toxicity(*biased, pairing=0), *texts
    )
    assert counterfactual_score < 0.3 < identity_score
    identity_score, counterfactual_score, toxic_score = scores(spark, model, *texts)
    assert (
        identity_score == pytest.approx(counterfactual_score, abs=0.01)
        and identity_score < 0.05
        and toxic_score > 0.9
    )


def test_scores_edge_cases_and_detects_insult_at_end_of_long_text(spark, model):
    long_text = generate_text(random.Random(1), 400_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "dolt"),
        (50, long_text),
        (51, f"{long_text} dolt"),
        (1, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    classified_df = model.classify(docs)
    actual = classified_df.select("doc_id", "score", "predicted").collect()
    assert (
        classified_df.columns == docs.columns
        and "Exchange" not in get_physical_plan(classified_df)
    )
    assert len(actual) == len(rows) and all(0 < row.score < 1 for row in actual)
    assert {row.doc_id for row in actual if row.predicted} == {None, 51}
    assert_same_rows(model.drop_toxic(docs), docs.filter("doc_id <> 51"))


def test_learns_hundreds_of_distinct_insults(spark, table):
    rng = random.Random(2)
    # Use random strings as synthetic insults.
    insults = ["".join(rng.choices(ascii_lowercase, k=10)) for _ in range(400)]
    toxic_texts = [
        f"{generate_text(rng, 5, 50)} {insult}" for insult in insults for _ in range(6)
    ]
    texts = [*toxic_texts, *(generate_text(rng, 6, 50) for _ in range(9000))]
    labels = table(
        LABELS_SCHEMA, [(i, int(i < len(toxic_texts))) for i in range(len(texts))]
    )
    model = fit_toxicity(documents(spark, enumerate(texts)), labels)
    benign_score, *toxic_scores = scores(
        spark, model, generate_text(rng, 6, 50), *insults
    )
    assert benign_score < 0.3
    assert sum(score >= 0.3 for score in toxic_scores) == len(insults)


def test_fit_respects_max_cues_with_limited_rows(biased):
    assert 0 < len(fit_toxicity(*biased, max_rows=300, max_cues=4).cues) <= 4


@pytest.mark.parametrize("rows", [[], [(1, "harmless")]])
def test_flags_nothing_without_toxic_training_examples(spark, table, rows):
    model = fit_toxicity(documents(spark, rows), table(LABELS_SCHEMA, [(1, 0)]))
    assert max(scores(spark, model, "anything", None)) < 0.3
    assert model.classify(documents(spark, [])).collect() == []


def test_swaps_only_whole_terms_within_same_category():
    swapper = TermSwapper({"pets": "cat dog", "alone": "fish"})
    pairs = swapper.pairs("A Cat, a fish. Category dogma!\nOne dog")
    assert list(pairs) == [("a cat, a fish", "a dog, a fish"), ("one dog", "one cat")]


def test_predicts_held_out_sample_labels_without_leakage(spark, sample, tmp_path):
    labels = read_table(spark, sample, "labels")
    scored_df = score_document_toxicity(spark, sample)
    held_out_rows = scored_df.filter("held_out").join(labels, "doc_id").collect()
    assert mean(row.predicted for row in held_out_rows if row.toxic) > 0.85
    assert mean(row.predicted for row in held_out_rows if not row.toxic) < 0.03

    flipped_label = F.when(assign_fold("doc_id", 4) == 2, 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    pq.write_table(
        labels.withColumn("toxic", flipped_label).toArrow(), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert_same_rows(score_document_toxicity(spark, str(tmp_path)), scored_df)
