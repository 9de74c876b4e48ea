"""Streaming readers of landed data.

A micro-batch takes all files that have landed, or the ``files_per_batch``
oldest ones, so data that lands in order is read in order. The readers take
the declared schemas and never infer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playlens.schemas import RAW_SCHEMA

LINES_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

RESPONSES_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def _parquet_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    stream = spark.readStream.schema(schema)
    return (stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream).parquet(folder)


def read_record_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw records landed as Parquet (``run_date`` may be a folder partition)."""
    return _parquet_stream(spark, folder, RAW_SCHEMA, files_per_batch)


def read_lines_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed NDJSON lines with their file key and line number."""
    return _parquet_stream(spark, folder, LINES_SCHEMA, files_per_batch)


def read_responses_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Fetched service responses (``run_ts`` may be a folder partition)."""
    return _parquet_stream(spark, folder, RESPONSES_SCHEMA, files_per_batch)
