"""Read and write raw n-gram records in Hadoop SequenceFiles (64-bit keys, UTF-8 text values).

Spark has no DataFrame source for this format, and PySpark's ``sequenceFile`` pickles every record
through a Python worker. These functions call Spark's Scala ``sequenceFile`` and
``saveAsSequenceFile`` instead, so that records never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.runtime import filesystem

DEFLATE = "org.apache.hadoop.io.compress.DefaultCodec"
SNAPPY = "org.apache.hadoop.io.compress.SnappyCodec"


def read_ngram_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``value`` of every record under ``path``, compressed or not. Keys are ignored."""
    jvm, sc = spark._jvm, spark.sparkContext
    key_tag = _class_tag(spark, "org.apache.hadoop.io.Writable")
    value_tag = _class_tag(spark, "java.lang.String")
    converters = jvm.org.apache.spark.WritableConverter
    records = sc._jsc.sc().sequenceFile(
        path,
        sc.defaultParallelism,
        key_tag,
        value_tag,
        converters.writableWritableConverterFn(key_tag),
        converters.stringWritableConverterFn(),
    )
    values = jvm.org.apache.spark.api.java.JavaPairRDD.fromRDD(
        records, key_tag, value_tag
    ).values()
    encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(values.rdd(), encoder).toDF(), spark
    )


def write_ngram_records(
    records: DataFrame, path: str, codec: str | None = None
) -> None:
    """Write ``record_key`` and ``value`` to a new directory; null values become empty strings.

    ``codec`` names a Hadoop codec class, such as ``DEFLATE``, for block-compressed files.
    """
    spark = records.sparkSession
    filesystem.require_absent(spark, path)
    jvm = spark._jvm
    encoders = jvm.org.apache.spark.sql.Encoders
    writables = jvm.org.apache.spark.WritableFactory
    df = records.select(
        F.col("record_key").cast("bigint"), F.coalesce("value", F.lit(""))
    )
    dataset = getattr(df._jdf, "as")(encoders.tuple(encoders.LONG(), encoders.STRING()))
    jvm.org.apache.spark.rdd.RDD.rddToSequenceFileRDDFunctions(
        dataset.rdd(),
        _class_tag(spark, "java.lang.Long"),
        _class_tag(spark, "java.lang.String"),
        writables.longWritableFactory(),
        writables.stringWritableFactory(),
    ).saveAsSequenceFile(
        path, jvm.scala.Option.apply(codec and _load_java_class(spark, codec))
    )


def _load_java_class(spark: SparkSession, name: str):
    return (
        spark._jvm.java.lang.Thread.currentThread()
        .getContextClassLoader()
        .loadClass(name)
    )


def _class_tag(spark: SparkSession, name: str):
    return spark._jvm.scala.reflect.ClassTag.apply(_load_java_class(spark, name))
