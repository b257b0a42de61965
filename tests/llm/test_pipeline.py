"""Stage-by-stage pipeline tests on synthetic documents with injected defects."""

import random

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import (
    DOCUMENT_COLUMNS,
    STAGES,
    keep_one_copy,
    run,
    strip_boilerplate,
)
from phrasemill.llm.queries import SCHEMAS, read_table
from phrasemill.runtime.frames import write_table
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

COOKIE_BANNER = "Accept all cookies"
CLEAN = range(200)
TOXIC = range(200, 260)
ODD = range(400, 400 + len(EDGE_CASE_TEXTS))
ONLY_BANNER = 300
COPY = 301
NEAR_COPY = 302
LONG = 303


@pytest.fixture
def labelled_folder(table, tmp_path) -> str:
    labels = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in (*CLEAN, *TOXIC[:40])]
    pq.write_table(
        table(SCHEMAS["labels"], labels).toArrow(), tmp_path / "labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, labelled_folder, tmp_path):
    rng = random.Random(0)
    clean_texts = {doc_id: generate_text(rng, 60) for doc_id in CLEAN}
    texts = {
        doc_id: f"{COOKIE_BANNER}\n{text}" if doc_id % 3 else text
        for doc_id, text in clean_texts.items()
    }
    texts |= {doc_id: f"{generate_text(rng, 60)} you nitwit" for doc_id in TOXIC}
    texts |= {
        ONLY_BANNER: COOKIE_BANNER,
        COPY: clean_texts[1],
        NEAR_COPY: f"{clean_texts[2]} more",
    }
    texts |= {LONG: generate_text(rng, 50_000), None: "no id"}
    rows = [
        (doc_id, text, "en", f"site{(doc_id or 0) % 7}")
        for doc_id, text in texts.items()
    ]
    docs_df = documents(spark, [*rows, rows[0], *zip(ODD, EDGE_CASE_TEXTS)])
    stage_outputs = {}
    for name, stage in STAGES:
        assert docs_df.columns == list(DOCUMENT_COLUMNS)
        result_df = stage(spark, with_conflicting_columns(docs_df), labelled_folder)
        docs_df = write_table(result_df, f"{tmp_path}/{name}")
        stage_outputs[name] = docs_df.collect()

    ids = [
        set(texts) | set(ODD),
        *({row.doc_id for row in rows} for rows in stage_outputs.values()),
    ]
    toxic, emptied, duplicates, unsampled, lost = (a - b for a, b in zip(ids, ids[1:]))
    assert (toxic, emptied, duplicates, lost) == (
        set(TOXIC),
        {ONLY_BANNER},
        {COPY, NEAR_COPY},
        set(),
    )
    assert len(stage_outputs["jaccard_join"]) == len(ids[3]) > len(unsampled)
    for row in (
        row for row in stage_outputs["line_dedup"] if row.doc_id in clean_texts
    ):
        assert (row.text, row.n_chars) == (
            clean_texts[row.doc_id],
            len(clean_texts[row.doc_id]),
        )
    sampled_texts = {
        row.doc_id: row.text or "" for row in stage_outputs["source_mixing"]
    }
    assert {
        row.doc_id: row.decoded for row in stage_outputs["sentencepiece"]
    } == sampled_texts


def test_deduplication_keeps_one_copy_regardless_of_source_count(spark, tmp_path):
    rng = random.Random(1)
    rare_text, common_text = (
        "\n".join(generate_text(rng, 30) for _ in range(3)) for _ in range(2)
    )
    rows = [
        (i, rare_text if i < 3 else common_text, "en", f"site{i}") for i in range(12)
    ]
    cleaned_df = strip_boilerplate(spark, documents(spark, rows), str(tmp_path))
    deduplicated_df = keep_one_copy(
        spark, write_table(cleaned_df, f"{tmp_path}/cleaned"), str(tmp_path)
    )
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (0, rare_text),
        (3, common_text),
    ]


def test_empty_input_returns_no_rows(spark, labelled_folder):
    pq.write_table(
        documents(spark, []).toArrow(), f"{labelled_folder}/documents.parquet"
    )
    assert run(spark, labelled_folder).collect() == []


def test_pipeline_shrinks_sample_data_and_removes_most_toxic_documents(spark, sample):
    result_df = run(spark, sample)
    toxic_df = read_table(spark, sample, "labels").filter("toxic = 1")
    assert (
        0.4 < result_df.count() / read_table(spark, sample, "documents").count() < 0.6
    )
    assert result_df.join(toxic_df, "doc_id").count() < 0.1 * toxic_df.count()
