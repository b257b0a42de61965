"""Read and write the tab-separated output of the four pipeline stages.

The files have no header, quoting or escaping, because quotation marks and backslashes are valid
tokens. They are therefore read and written as text rather than CSV.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phrasemill.functions.text import split_fields, parse_strict_integer
from phrasemill.runtime.filesystem import SUCCESS_MARKER_OPTIONS
from phrasemill.runtime.frames import with_columns_once


@dataclass(frozen=True)
class Stage:
    """A stage's output directory name and schema (field names mapped to SQL types)."""

    folder: str
    fields: dict[str, str]
    allows_extra_fields: bool = True

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {sql_type}" for name, sql_type in self.fields.items())

    def under(self, run_dir: str) -> str:
        return f"{run_dir}/{self.folder}"


TOTALS_STAGE = Stage(
    "step1_N", {"decade": "int", "n": "bigint"}, allows_extra_fields=False
)
PAIRS_STAGE = Stage(
    "step2_joinC1",
    {"decade": "int", "w1": "string", "w2": "string", "c12": "bigint", "c1": "bigint"},
)
SCORES_STAGE = Stage(
    "step3_joinC2", {"decade": "int", "w1": "string", "w2": "string", "llr": "double"}
)
REPORT_STAGE = Stage(
    "step4_final", {"decade": "int", "collocation": "string", "llr": "double"}
)
STAGES = (TOTALS_STAGE, PAIRS_STAGE, SCORES_STAGE, REPORT_STAGE)

RANKED_REPORT_SCHEMA = "decade int, rank int, collocation string, llr double"


def write_stage(df: DataFrame, stage: Stage, path: str) -> None:
    """Write a stage's output to a new directory. Scores keep full precision."""
    line = F.concat_ws("\t", *(F.col(name).cast("string") for name in stage.fields))
    df.select(line).write.options(maxRecordsPerFile=0, **SUCCESS_MARKER_OPTIONS).text(
        path
    )


def write_report(report: DataFrame, path: str) -> None:
    """Write the report with each decade's rows contiguous in one file and sorted by rank."""
    write_stage(
        report.repartition("decade").sortWithinPartitions("decade", "rank"),
        REPORT_STAGE,
        path,
    )


def read_stage(spark: SparkSession, stage: Stage, path: str) -> DataFrame:
    """Read all files in a stage's output directory.

    Lines with the wrong number of fields are skipped. An invalid number or a missing directory
    raises an error.
    """
    return _parse_stage_lines(spark.read.text(path), stage)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report directory, deriving ``rank`` from the line order within each decade."""
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = _parse_stage_lines(
        spark.read.text(path).withColumn("place", position), REPORT_STAGE
    )
    rank = F.row_number().over(Window.partitionBy("decade").orderBy("place"))
    return lines.select("decade", rank.alias("rank"), "collocation", "llr")


def _parse_stage_lines(lines: DataFrame, stage: Stage) -> DataFrame:
    num_fields = F.size("fields")
    num_expected = len(stage.fields)
    valid_lines = with_columns_once(lines, fields=split_fields("value", "\t")).filter(
        num_fields >= num_expected
        if stage.allows_extra_fields
        else num_fields == num_expected
    )
    typed_columns = {
        name: _cast_field(F.get("fields", index), sql_type, stage)
        for index, (name, sql_type) in enumerate(stage.fields.items())
    }
    return with_columns_once(valid_lines, **typed_columns).drop("value", "fields")


def _cast_field(text: Column, sql_type: str, stage: Stage) -> Column:
    if sql_type == "string":
        return text
    number = (
        text.try_cast(sql_type)
        if sql_type == "double"
        else parse_strict_integer(text, sql_type)
    )
    error_message = F.concat(
        F.lit(f"bad number in a line of {stage.folder}: "), "value"
    )
    return F.coalesce(number, F.raise_error(error_message))
