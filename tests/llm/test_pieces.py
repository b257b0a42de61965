"""Tests for encoding and decoding against the sentencepiece library."""

import hashlib
import random
from dataclasses import replace

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from phrasemill.llm.agenda import Encoder
from phrasemill.llm.piece_model import PieceModel
from phrasemill.llm.pieces import decode, encode, load_piece_model
from phrasemill.llm.queries import piece_round_trips, read_table
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark) -> PieceModel:
    return load_piece_model(spark)


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model.serialized)


@pytest.fixture(scope="module")
def encoder(model) -> Encoder:
    return Encoder(model)


@given(
    st.lists(
        st.text() | st.text("ab ▁-=\r\n", max_size=200) | st.text("thein", max_size=90)
    )
)
@settings(max_examples=300, deadline=None)
def test_encode_matches_sentencepiece_for_arbitrary_texts(encoder, library, texts):
    assert encoder.encode(texts).to_pylist() == [library.encode(text) for text in texts]


def test_tied_scores_merge_left_to_right_in_runs_of_any_length(encoder, library):
    texts = [f"x{char * length}y" for char in " a=*\r" for length in range(70)]
    assert encoder.encode(texts).to_pylist() == library.encode(texts)


def test_encode_matches_sentencepiece_for_every_piece(encoder, library, model):
    assert encoder.encode(list(model.pieces)).to_pylist() == library.encode(
        list(model.pieces)
    )


def test_edge_case_rows_round_trip_without_shuffle(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> <0x41>",
        "ab" * 100_000,
        generate_text(random.Random(0), 300_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (5, texts[5])]
    docs_df = with_conflicting_columns(documents(spark, rows)).coalesce(1)
    encoded_df = encode(docs_df, model, verify=False)
    expected = [
        (doc_id, "my score", library.encode(text or "")) for doc_id, text in rows
    ]
    assert_same_rows(encoded_df.select("doc_id", "score", "ids"), expected)
    decoded_df = decode(encoded_df, model, verify=False).select("doc_id", "decoded")
    assert_same_rows(decoded_df, [(doc_id, text or "") for doc_id, text in rows])
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_decode_matches_sentencepiece_for_arbitrary_ids(table, model, library):
    rng = random.Random(1)
    token_ids = [
        0,
        1,
        2,
        35,
        259,
        264,
        28705,
        *(3 + byte for byte in "é▁😀".encode() + b"\xed\xa0"),
    ]
    sequences = [rng.choices(token_ids, k=rng.randrange(8)) for _ in range(3000)]
    rows = [*enumerate(sequences), (-1, None), (-2, [None, 264])]
    result_df = decode(
        table("id int, ids array<int>", rows).coalesce(1), model, verify=False
    )
    assert_same_rows(
        result_df, [*enumerate(map(library.decode, sequences)), (-1, ""), (-2, "a")]
    )


def test_invalid_utf8_bytes_are_replaced(spark, model, library):
    # The input is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT string(X'61E296FF62') AS text")
    assert_same_rows(encode(docs_df, model), [[library.encode(b"a\xe2\x96\xffb")]])


def test_mismatch_with_sentencepiece_fails_the_job(spark, model):
    negated_model = replace(model, scores=tuple(-score for score in model.scores))
    with pytest.raises(PythonException, match="sentencepiece encodes"):
        encode(
            documents(spark, [(1, "internationalization matters")]), negated_model
        ).collect()


def test_rejects_non_bpe_models():
    with pytest.raises(ValueError, match="other than BPE"):
        PieceModel.parse(b"")


def test_empty_input_returns_no_rows(spark, model):
    assert encode(documents(spark, []), model, round_trip=True).collect() == []


def test_sample_data_matches_sentencepiece(spark, sample, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text)
        outputs = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(output.encode()).hexdigest() for output in outputs),
        )

    rows = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    assert_same_rows(
        piece_round_trips(spark, sample), [build_expected_row(*row) for row in rows]
    )
