"""Reading the input tables from a directory of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.schemas import RAW_FIELDS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder that holds ``{name}.parquet`` files or folders."""
    return spark.read.parquet(table_path(root, name))


def read_listen_records(spark: SparkSession, root: str) -> DataFrame:
    """The raw-zone records with the declared column order and types."""
    df = read_table(spark, root, "listen_records")
    return df.select([F.col(n).cast(t).alias(n) for n, t in RAW_FIELDS])


def read_api_responses(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "api_responses")
    return df.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("run_ts").cast("timestamp").alias("run_ts"),
        "endpoint",
        F.col("page_no").cast("int").alias("page_no"),
        F.col("status").cast("int").alias("status"),
        "body",
    )


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "landed_lines")
    return df.select("object_key", F.col("line_no").cast("int").alias("line_no"), "line")


def read_crawled_columns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawled_columns")
