"""Helpers shared by the ``foreachBatch`` steps.

Every streaming job here writes each micro-batch to a ``batch_id`` folder of its
own. A batch that is retried after a failure (Structured Streaming re-runs the
last uncommitted batch with the same id) therefore replaces what its earlier
attempt wrote instead of adding to it, and readers of earlier state only look
at ``batch_id < current``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a committed Spark write (its ``_SUCCESS`` marker or any file)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
    """Rows written by earlier batches (``batch_id < before``), or None when nothing was written yet."""
    if not table_exists(spark, path):
        return None
    df = spark.read.schema(schema).parquet(path)
    return df if before is None else df.where(F.col("batch_id") < F.lit(before))


def latest_batch(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
    """Rows of the newest batch written (before ``before``), or None when there is none."""
    rows = read_batches(spark, path, schema, before)
    last = None if rows is None else rows.agg(F.max("batch_id")).first()[0]
    return None if last is None else rows.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows to its own folder, which is committed as a whole."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
       .partitionBy(*partition_by).parquet(f"{path}/batch_id={batch_id}"))


def run_available(query_builder, checkpoint: str, trigger_once: bool = True):
    """Start a stream over everything available now, wait for it, and return the query."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    query = writer.start()
    query.awaitTermination()
    return query
