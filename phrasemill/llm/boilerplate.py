"""Remove boilerplate lines shared by many sites, such as banners, licenses and menus.

Detection uses the number of distinct sites, not the number of occurrences: a line repeated within
one site is that site's own content. Lines are trimmed and compared by a 64-bit hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasemill.functions import ColumnOrName, as_column
from phrasemill.llm import arrays
from phrasemill.llm.columns import WHITESPACE, let, row_key
from phrasemill.operators.joins import broadcast_threshold, lookup_join
from phrasemill.runtime.scratch import materialize, run_with_scratch_cleanup, release

# Estimates within this many standard errors of the threshold are replaced by exact counts.
_SKETCH_ERROR_MARGIN = 6
_HASH_BYTES = 8


def remove_boilerplate(
    docs: DataFrame,
    site: ColumnOrName = "source",
    min_sites: int = 5,
    sketch_bits: int = 10,
    keep_originals: bool = False,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites and add a ``removed_lines`` count.
    All other lines keep their order and exact bytes.

    A widely syndicated article consists of such lines and would be removed from the corpus. With
    ``keep_originals``, a document keeps the lines that appear in no document with a smaller id, if
    they make up more than half of its text. Null ids sort last, and a text hash breaks ties.

    Blank lines are always kept. A text that is all boilerplate becomes empty, and a null text stays
    null. Documents with a null site do not contribute to site counts but are still cleaned. All rows
    (including duplicates) and other columns are preserved; an existing ``removed_lines`` is replaced.

    If the measured size of the boilerplate hashes is within the broadcast threshold, the texts are
    cleaned without a shuffle. Otherwise a join finds the lines to remove and the texts are shuffled
    once.
    """
    spark = docs.sparkSession
    rows = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    text = F.col("row.text")
    lines_to_remove = F.col("cut")
    lines = materialize(extract_site_lines(docs, site))
    boilerplate = run_with_scratch_cleanup(
        spark, lambda: find_boilerplate_lines(lines, min_sites, sketch_bits)
    )
    hashes = boilerplate.select("line_hash")
    if boilerplate.count() * _HASH_BYTES <= broadcast_threshold(spark):
        rows = rows.withColumn(
            "cut", _find_line_numbers(hashes.toArrow()["line_hash"].to_numpy(), text)
        )
    else:
        by_doc = _find_line_occurrences(lines, boilerplate).groupBy("row_key")
        removals = materialize(by_doc.agg(F.collect_set("line_no").alias("cut")))
        rows = rows.join(removals, "row_key", "left")
    if keep_originals:
        originals = run_with_scratch_cleanup(
            spark, lambda: _find_original_documents(lines, boilerplate)
        )
        rows = rows.join(originals, "row_key", "left")
        lines_to_remove = F.array_except(
            lines_to_remove, F.nvl("spared", F.array().cast("array<int>"))
        )
    release(lines, boilerplate)

    removed_count = F.nvl(F.array_size(lines_to_remove), F.lit(0)).cast("bigint")
    cleaned_text = F.when(
        removed_count > 0, _remove_lines(text, lines_to_remove)
    ).otherwise(text)
    cleaned_row = (
        F.col("row")
        .withField("text", cleaned_text)
        .withField("removed_lines", removed_count)
    )
    return rows.select(cleaned_row.alias("row")).select("row.*")


def extract_site_lines(docs: DataFrame, site: ColumnOrName) -> DataFrame:
    """Return one row per non-blank line: the document's ``doc_id``, ``row_key``, ``site`` (hashed)
    and ``text_bytes``, followed by ``line_no``, ``line_hash`` and ``line_bytes``.
    """
    site = as_column(site)
    texts = docs.select(
        "doc_id",
        row_key().alias("row_key"),
        F.when(site.isNotNull(), F.xxhash64(site)).alias("site"),
        F.octet_length("text").alias("text_bytes"),
        "text",
    )
    lines = texts.select(
        "*", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    trimmed = _trim_line(F.col("line"))
    line_columns = {
        "line_hash": F.xxhash64(trimmed),
        "line_bytes": F.octet_length("line") + 1,
    }
    return lines.filter(trimmed != "").withColumns(line_columns).drop("text", "line")


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Find the lines from ``extract_site_lines`` that appear on at least ``min_sites`` sites.

    The result has the columns ``line_hash``, ``occurrences``, ``sites`` and ``exact``.

    Each task keeps a HyperLogLog sketch of ``2 ** sketch_bits`` registers per line, and the
    aggregation merges them, so a line on a million sites costs a kilobyte. Estimates too close to
    ``min_sites`` are replaced by exact distinct counts, which are cheap as those lines have few sites.
    """
    margin = max(1.0, _SKETCH_ERROR_MARGIN * 1.04 / 2 ** (sketch_bits / 2) * min_sites)
    lines_with_site = lines.filter(F.col("site").isNotNull())
    estimates = lines_with_site.groupBy("line_hash").agg(
        F.count("*").alias("occurrences"),
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites"),
    )
    site_count = F.col("sites")
    candidates = materialize(
        estimates.filter(
            (site_count >= min_sites - margin) & (F.col("occurrences") >= min_sites)
        )
    )
    confirmed = candidates.filter(site_count > min_sites + margin).withColumn(
        "exact", F.lit(False)
    )
    borderline = candidates.filter(site_count <= min_sites + margin).select(
        "line_hash", "occurrences"
    )
    exact_counts = (
        lookup_join(
            lines_with_site,
            borderline,
            ["line_hash"],
            ["row_key"],
            candidates.drop("sites"),
        )
        .groupBy("line_hash", "occurrences")
        .agg(F.count_distinct("site").alias("sites"), F.lit(True).alias("exact"))
    )
    return confirmed.unionByName(exact_counts.filter(site_count >= min_sites))


def _find_line_occurrences(lines: DataFrame, boilerplate: DataFrame) -> DataFrame:
    key_counts = boilerplate.select("line_hash", "occurrences")
    return lookup_join(
        lines, boilerplate.select("line_hash"), ["line_hash"], ["row_key"], key_counts
    )


def _find_original_documents(lines: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Find documents that consist mostly of first occurrences of boilerplate lines.

    Return each document's ``row_key``, with the numbers of those lines in ``spared``.
    """
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    by_line = _find_line_occurrences(lines, boilerplate).groupBy("line_hash")
    first_occurrences = materialize(
        by_line.agg(F.min(sort_key).row_key.alias("row_key"))
    )
    original_lines = lines.join(
        first_occurrences, ["line_hash", "row_key"], "left_semi"
    )
    doc_stats = (
        original_lines.dropDuplicates(["row_key", "line_no"])
        .groupBy("row_key", "text_bytes")
        .agg(
            F.collect_list("line_no").alias("spared"),
            F.sum("line_bytes").alias("spared_bytes"),
        )
    )
    return doc_stats.filter("2 * spared_bytes > text_bytes").select("row_key", "spared")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITESPACE))


def _find_line_numbers(hashes: np.ndarray, text: Column) -> Column:
    """Return the numbers of the lines whose hash is in ``hashes``. Only hashes are sent to Python."""

    @F.arrow_udf("array<int>")
    def find_matches(line_hashes: pa.Array) -> pa.Array:
        lengths = arrays.list_lengths(line_hashes)
        is_match = arrays.index_in(arrays.flatten_lists(line_hashes), hashes) >= 0
        line_numbers = arrays.segment_positions(lengths)[is_match].astype(np.int32)
        return arrays.to_list_array(
            line_numbers, arrays.segment_sums(is_match.astype(np.int64), lengths)
        )

    return find_matches(
        F.transform(F.split(text, "\n"), lambda line: F.xxhash64(_trim_line(line)))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining, lambda line_no: F.get(lines, line_no)), "\n"
        )

    return let(F.split(text, "\n"), join_remaining)
