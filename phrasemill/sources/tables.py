"""Read the Parquet tables in a corpus directory with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORD_SCHEMA = "record_key bigint, value string, corpus string, delivery int, counted_at timestamp_ntz"
_YEARLY_COUNT_FIELDS = "year int, match_count bigint, page_count bigint, volume_count bigint, corpus string"

SCHEMAS = {
    "word_years": f"word string, {_YEARLY_COUNT_FIELDS}",
    "pair_years": f"w1 string, w2 string, {_YEARLY_COUNT_FIELDS}",
    "unigram_records": RECORD_SCHEMA,
    "bigram_records": RECORD_SCHEMA,
    "stopword_lines": "line string, list_name string, line_no int",
    "pair_judgments": "judgment_id bigint, corpus string, w1 string, w2 string, verdict string",
    "passages": "passage_id bigint, corpus string, year int, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
