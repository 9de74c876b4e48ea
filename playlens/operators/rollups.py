"""Small daily summaries that answer for any week, month or year.

Counts of different tracks and listeners, and quartiles, cannot be added up from daily
figures. Sketches can: each day keeps one of its tracks, its listeners and its popularity
scores, a few kilobytes however many plays there were, and a period merges those of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlens.functions import columns as C
from playlens.operators.plays import with_play_time
from playlens.sources.versions import VersionedTable

PERIODS = ("week", "month", "year")
# Distinct counts are within about 1 %, ranks within about 0.5 %.
LG_BUCKETS = 14
RANK_SIZE = 800

STORED_SUMMARY = "plays bigint, tracks binary, listeners binary, popularity binary, play_date date"


def daily_summaries(plays: DataFrame) -> DataFrame:
    """One row per UTC play date of deduplicated plays: their number and three sketches."""
    return with_play_time(plays).where(F.col("play_date").isNotNull()).groupBy("play_date").agg(
        F.count("*").alias("plays"), F.hll_sketch_agg("track_id", LG_BUCKETS).alias("tracks"),
        F.hll_sketch_agg("user_id", LG_BUCKETS).alias("listeners"),
        F.kll_sketch_agg_bigint("track_popularity", RANK_SIZE).alias("popularity"))


def stored_summaries(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, schema=StructType.fromDDL(STORED_SUMMARY), keys=("play_date",))


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Store the summaries under ``path``, each in place of an earlier one of its date; others stay as they are."""
    stored_summaries(summaries.sparkSession, path).replace_partitions(summaries)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return stored_summaries(spark, path).read()


def listening_rollups(summaries: DataFrame) -> DataFrame:
    """Per week, month and year: plays, estimated distinct tracks and listeners, and popularity quartiles.

    Quartiles are scores that occur in the period, NULL if none do.
    """
    starts = [F.struct(F.lit(period).alias("period"), C.period_start("play_date", period).alias("period_start"))
              for period in PERIODS]
    merged = (summaries.select("*", F.explode(F.array(*starts)).alias("of")).groupBy("of.period", "of.period_start")
              .agg(F.sum("plays").alias("plays"), F.hll_union_agg("tracks").alias("tracks"),
                   F.hll_union_agg("listeners").alias("listeners"), F.kll_merge_agg_bigint("popularity").alias("popularity")))
    scored = F.kll_sketch_get_n_bigint("popularity") > 0
    quartile = lambda share: F.when(scored, F.kll_sketch_get_quantile_bigint("popularity", F.lit(share)))
    return merged.select("period", "period_start", "plays", F.hll_sketch_estimate("tracks").cast("double").alias("tracks_estimate"),
                         F.hll_sketch_estimate("listeners").cast("double").alias("listeners_estimate"),
                         quartile(0.25).alias("p25"), quartile(0.5).alias("p50"), quartile(0.75).alias("p75"))
