"""Write and read WARC archives, and assemble their records into captures."""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phrasemill.llm import arrays
from phrasemill.llm.blocks import store_and_free
from phrasemill.llm.columns import null_to_empty
from phrasemill.llm.warc_format import parse_archive, build_page_records
from phrasemill.operators.joins import lookup_join
from phrasemill.runtime import filesystem
from phrasemill.runtime.scratch import materialize, temporary_tables

RECORD_SCHEMA = (
    "file string, record_no int, record_id string, record_type string, target_uri string, "
    "date string, concurrent_to array<string>, refers_to string, http_line string, "
    "fields map<string, string>, payload binary, payload_bytes bigint, payload_digest string, "
    "error string"
)
_CAPTURE_TYPES = ("response", "revisit", "resource")
_COMPANION_TYPES = ("request", "metadata")
_SLICES_PER_FILE = 16
_BATCH_BYTES, _BYTES_PER_RECORD = 8 * 2**20, 2048


def write_archives(
    pages: DataFrame, output_dir: str, captured_at: datetime | None = None
) -> None:
    """Write ``page_id``, ``url`` and ``html`` as ``.warc.gz`` files in a new ``output_dir``.

    Each page produces a request, a response and a metadata record containing its id, each as a
    separate gzip member. Identical payloads are deduplicated: the page with the largest id gets the
    response record and the others get revisit records. Each file holds about 32 MB of pages and
    becomes visible only if its task commits.

    Null HTML is written as empty and a null URL as ``about:blank``. Whitespace and other characters
    that are invalid in a URI are percent-encoded. Rows with a null id are skipped, duplicate rows
    produce duplicate records, other columns are ignored, and empty input produces an empty archive.
    """
    spark, crawl_id = pages.sparkSession, uuid.uuid4()
    warc_date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payloads_df = pages.where(F.col("page_id").isNotNull()).select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )

    def compress_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.text_slices(batch["payload"]):
                gzip_members = b"".join(
                    gzip.compress(record, compresslevel=1, mtime=0)
                    for page in batch[row_slice].to_pylist()
                    for record in build_page_records(
                        **page, crawl=crawl_id, date=warc_date
                    )
                )
                yield pa.record_batch(
                    {"members": [_strip_trailing_zero_byte(gzip_members)]}
                )

    with temporary_tables(spark):
        with_originals_df = payloads_df.join(
            _find_revisits(payloads_df), "page_id", "left"
        )
        compressed_df = with_originals_df.mapInArrow(compress_pages, "members binary")
        writer = compressed_df.select(F.col("members").cast("string")).write
        writer.option("maxRecordsPerFile", _SLICES_PER_FILE).text(
            output_dir, "none", lineSep="\0"
        )
    for part_file in filesystem.glob(spark, f"{output_dir}/part-*.txt"):
        filesystem.rename(spark, part_file, f"{part_file.removesuffix('.txt')}.warc.gz")


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the plain or gzipped archives at ``path`` into one ``RECORD_SCHEMA`` row per record.

    ``fields`` holds the HTTP headers, or the fields of a metadata record, with lowercased names.
    Payload length and digest are computed from the bytes read, even if ``payloads`` is false. A
    corrupt file yields the records before the corruption, followed by one row with ``error`` set.
    Each file is read by a single task and must fit in that task's memory.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record_no, record in enumerate(parse_archive(content.as_buffer())):
                    if not payloads:
                        record.pop("payload", None)
                    rows.append(record | {"file": file_path, "record_no": record_no})
                    buffered_bytes += _BYTES_PER_RECORD + len(
                        record.get("payload", b"")
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(parse_files, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group ``read_records`` output into one row per response, revisit or resource record.

    The output columns are ``capture_id``, the record itself as ``response``, the ``requests`` and
    ``metadata`` arrays and, for revisits, an ``original`` struct with ``payload_bytes``,
    ``payload_digest`` and ``metadata``. A request or metadata record belongs to a capture if either
    references the other in WARC-Concurrent-To, even across files. Metadata that references one of
    the capture's requests also belongs to it.

    Records are deduplicated by id, and arrays are sorted by id. A capture with no request or
    metadata records has empty arrays, and ``original`` is null if a revisit's original is missing.
    Orphaned records, records with a null id and extra columns are dropped.
    """
    column_names = StructType.fromDDL(RECORD_SCHEMA).names
    records_df = store_and_free(
        records.where(F.col("record_id").isNotNull()).select(*column_names)
    )
    record_struct = F.struct(*(name for name in column_names if name != "error")).alias(
        "record"
    )
    record_type = F.col("record_type")
    captures_df = records_df.where(record_type.isin(*_CAPTURE_TYPES))
    companions_df = records_df.where(record_type.isin(*_COMPANION_TYPES))

    capture_records_df = captures_df.select(
        F.col("record_id").alias("capture_id"), record_struct
    ).unionByName(
        companions_df.select("record_id", record_struct)
        .join(_match_companions_to_captures(captures_df, companions_df), "record_id")
        .drop("record_id")
    )
    grouped_df = capture_records_df.groupBy("capture_id").agg(
        F.collect_list("record").alias("records")
    )
    nested_df = grouped_df.select(
        "capture_id",
        F.get(_filter_records_by_type(*_CAPTURE_TYPES), 0).alias("response"),
        _filter_records_by_type("request").alias("requests"),
        _filter_records_by_type("metadata").alias("metadata"),
    )
    return _resolve_revisits(
        store_and_free(nested_df).where(F.col("response").isNotNull())
    )


def _strip_trailing_zero_byte(gzip_members: bytes) -> bytes:
    """Strip the final zero byte, which Spark's text writer restores as the line separator.

    A gzip member ends with the most significant byte of its uncompressed length. That byte can be
    nonzero for a very large member, in which case an empty member is appended first.
    """
    return (
        gzip_members
        if gzip_members[-1] == 0
        else gzip_members + gzip.compress(b"", mtime=0)
    )[:-1]


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Return each duplicate ``page_id`` and its ``original``, the largest id with that payload."""
    digests_df = materialize(
        payloads.select("page_id", F.unhex(F.sha2("payload", 256)).alias("sha"))
    )
    duplicates_df = materialize(
        digests_df.groupBy("sha")
        .agg(F.count("*").alias("copies"), F.max("page_id").alias("original"))
        .where("copies > 1")
    )
    key_counts_df = duplicates_df.select("sha", "copies")
    joined_df = lookup_join(
        digests_df,
        duplicates_df.select("sha", "original"),
        ["sha"],
        ["page_id"],
        key_counts_df,
    )
    return materialize(
        joined_df.where("page_id < original").select("page_id", "original").distinct()
    )


def _match_companions_to_captures(
    captures_df: DataFrame, companions_df: DataFrame
) -> DataFrame:
    """Pair each request or metadata ``record_id`` with every candidate ``capture_id``."""
    companion_refs_df = companions_df.select(
        "record_id", F.explode("concurrent_to").alias("capture_id")
    )
    capture_refs_df = captures_df.selectExpr(
        "explode(concurrent_to) AS record_id", "record_id AS capture_id"
    )
    direct_df = companion_refs_df.unionByName(capture_refs_df)
    second_hop_df = direct_df.withColumnRenamed("record_id", "via")
    indirect_df = (
        companion_refs_df.withColumnRenamed("capture_id", "via")
        .join(second_hop_df, "via")
        .drop("via")
    )
    return direct_df.unionByName(indirect_df)


def _filter_records_by_type(*record_types: str) -> Column:
    """Filter the ``records`` array to the given types, deduplicated and sorted by id."""
    records = F.col("records")
    matching_records = F.filter(
        records, lambda record: record.record_type.isin(*record_types)
    )
    record_ids = F.sort_array(F.array_distinct(matching_records.record_id))
    return F.transform(
        record_ids,
        lambda record_id: F.element_at(
            records, F.array_position(records.record_id, record_id).cast("int")
        ),
    )


def _resolve_revisits(captures_df: DataFrame) -> DataFrame:
    original_struct = F.struct(
        "response.payload_bytes", "response.payload_digest", "metadata"
    )
    is_revisit = F.col("response.refers_to").isNotNull()
    non_revisits_df = captures_df.where(~is_revisit)
    originals_df = non_revisits_df.select(
        F.col("capture_id").alias("refers_to"), original_struct.alias("original")
    )
    revisits_df = captures_df.where(is_revisit).withColumn(
        "refers_to", F.col("response.refers_to")
    )
    resolved_df = lookup_join(
        revisits_df, originals_df, ["refers_to"], ["capture_id"], how="left"
    )
    return resolved_df.drop("refers_to").unionByName(
        non_revisits_df, allowMissingColumns=True
    )
