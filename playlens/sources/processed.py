"""The processed table under a lasting name in the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playlens.schemas import PARTITION_KEYS


def publish_processed(df: DataFrame, name: str, path: str, keys: Sequence[str] = PARTITION_KEYS) -> None:
    """Publish the table in the catalog, where every SQL session finds it by ``name``.

    The files go to ``path``, a new folder for each publication. An earlier table
    of that name is replaced in the catalog; its files stay.
    """
    (df.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("path", path).partitionBy(*keys).saveAsTable(name))


def published_feeds(spark: SparkSession, name: str) -> DataFrame:
    """What a new SQL session finds under ``name``: rows, days and regions of each feed."""
    return spark.newSession().sql(f"""
        SELECT source, count(*) AS row_count, count(DISTINCT dt) AS days,
               count(DISTINCT nullif(region, '')) AS regions, min(dt) AS first_dt, max(dt) AS last_dt
        FROM {name} GROUP BY source""")
