"""Queries that run each operator on a full corpus table, as functions of ``(spark, corpus_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.llm import pieces, warc
from phrasemill.llm.boilerplate import remove_boilerplate
from phrasemill.llm.columns import assign_fold
from phrasemill.llm.jaccard import cluster_by_jaccard
from phrasemill.llm.mixing import compute_mixture
from phrasemill.llm.quality import QUALITY_RULES, evaluate_document_quality
from phrasemill.llm.secret_scan import scan_secrets
from phrasemill.llm.suffix_tree import fit_suffix_tree
from phrasemill.llm.top_k import quantize, top_inner_products
from phrasemill.llm.toxicity import ToxicityModel, fit_toxicity
from phrasemill.llm.warc_format import PAGE_ID_FIELD
from phrasemill.runtime.scratch import new_scratch_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{corpus_dir}/{name}.parquet")


def detect_secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a known-pattern digest."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    known_pattern_spans = F.filter("spans", lambda span: span.kind != "random")
    return scan_secrets(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(known_pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("random"),
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> ToxicityModel:
    """Train a toxicity classifier on the corpus labels, holding out a quarter for evaluation."""
    return fit_toxicity(
        docs, read_table(spark, corpus_dir, "labels").filter(~_is_holdout(folds=4))
    )


def score_document_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out of training."""
    docs = read_table(spark, corpus_dir, "documents")
    scored_df = train_toxicity_model(spark, docs, corpus_dir).classify(docs)
    return scored_df.select(
        "doc_id", _is_holdout(folds=4).alias("held_out"), "score", "predicted"
    )


def raked_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's sampling probability and draw, balancing source, language and topic."""
    return compute_mixture(read_table(spark, corpus_dir, "documents")).drop("row_key")


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text metrics, its failed rules and whether its source passes."""
    return evaluate_document_quality(read_table(spark, corpus_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (
            F.expr(QUALITY_RULES["too_short"]) | F.expr(QUALITY_RULES["repetitive"])
        ).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        *("host", "host_failure_rate", "host_kept"),
    )


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 75% Jaccard similarity on five-word shingles."""
    return cluster_by_jaccard(read_table(spark, corpus_dir, "documents")).drop(
        "row_key"
    )


def suffix_tree_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree fitted on 6/7 of the corpus."""
    docs = read_table(spark, corpus_dir, "documents")
    is_held_out = _is_holdout(folds=7)
    tree = fit_suffix_tree(docs.filter(~is_held_out))
    return tree.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def archived_captures(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to ``output_dir``, then read back each capture's metadata."""

    def extract_page_id(metadata_col: str) -> Column:
        return F.get(metadata_col, 0)["fields"][PAGE_ID_FIELD].cast("bigint")

    output_dir = output_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, corpus_dir, "pages"), output_dir)
    return warc.assemble_captures(
        warc.read_records(spark, output_dir, payloads=False)
    ).select(
        extract_page_id("metadata").alias("page_id"),
        F.coalesce("original.payload_bytes", "response.payload_bytes").alias(
            "payload_bytes"
        ),
        F.coalesce("original.payload_digest", "response.payload_digest").alias(
            "payload_digest"
        ),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
        "response.target_uri",
        F.get("requests", 0)["http_line"].alias("request_line"),
    )


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each ``vec_id`` divisible by 100."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def piece_round_trips(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    serialized_ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return pieces.encode(docs, pieces.load_piece_model(spark), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def texts_without_boilerplate(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, and count the removed lines per document."""
    cleaned_df = remove_boilerplate(read_table(spark, corpus_dir, "documents"))
    return cleaned_df.select("doc_id", "removed_lines", "text")


def _is_holdout(folds: int) -> Column:
    return assign_fold("doc_id", folds).eqNullSafe(2)
