"""Streaming play dedupe and daily play totals.

The listening history arrives as a stream of fetched days. A daily fetch
returns the listener's latest 50 plays, so a play can come back on any later
day. ``PlayDedupe`` emits each play (listener, play instant, track) once, at
its first delivery, and never again.

Which copy of a play is kept depends on all rows of its fetch day, and these may
arrive over several micro-batches. A day is therefore complete once a later one
has been seen; the rows of the newest day are held back for the next batch.
Readers see them as well, deduplicated as they stand.

The set of plays already emitted is the output table itself, partitioned by
``batch_id`` and ``play_day`` (the UTC date of the play, ``none`` when it does not
parse). A batch first keeps one row per play of the completed days (the earliest
fetch day, then the smallest row, as in the batch dedupe), then anti-joins
against earlier output. Only the play days present in the batch are read from
that output, so the lookup cost follows the batch, not the whole history.

``DailyPlayTotals`` extends the same step: after new plays are written it
recomputes plays, listeners and minutes for exactly the play days they
touched, from the deduplicated table, and replaces those days in the totals
table. A late play therefore updates the day it was played.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.operators.plays import dedupe_plays, with_play_key
from playlens.schemas import PLAYS, RAW_COLUMNS, RAW_SCHEMA
from playlens.streaming.batches import latest_batch, read_batches, run_available, table_exists, write_batch

NO_DAY = "none"
KEY = ("user_id", "track_id", "_instant", "_text")

PLAYS_TABLE_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields)
    + [T.StructField("play_day", T.StringType()), T.StructField("batch_id", T.LongType())])

HELD_SCHEMA = T.StructType(list(RAW_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])

TOTALS_SCHEMA = T.StructType([
    T.StructField("plays", T.LongType()),
    T.StructField("listeners", T.LongType()),
    T.StructField("minutes", T.DoubleType()),
    T.StructField("play_day", T.StringType()),
])


def play_day(instant: Column) -> Column:
    """Partition value of a play: its UTC date as text, ``none`` when the time does not parse."""
    return F.coalesce(F.date_format(instant, "yyyy-MM-dd"), F.lit(NO_DAY))


def _keyed(plays: DataFrame) -> DataFrame:
    keyed = with_play_key(plays)
    return keyed.withColumn("play_day", play_day(F.col("_instant")))


def _days(df: DataFrame) -> list[str]:
    """Distinct play days of a batch: at most one value per calendar day, never data-sized."""
    return sorted(r[0] for r in df.select("play_day").distinct().collect())


class PlayDedupe:
    """``foreachBatch`` step writing first deliveries of plays to ``plays_path``."""

    def __init__(self, plays_path: str):
        self.plays_path = plays_path
        self.held_path = f"{plays_path}/_newest_day"

    def new_plays(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Plays among ``rows`` that no batch (before ``before``) has written, with their ``play_day``."""
        fresh = _keyed(dedupe_plays(rows))
        days = _days(_keyed(rows))
        seen = read_batches(rows.sparkSession, self.plays_path, PLAYS_TABLE_SCHEMA, before)
        if seen is not None and days:
            seen = _keyed(seen.where(F.col("play_day").isin(days)).select(*RAW_COLUMNS))
            seen = seen.select(*[F.col(c).alias(f"s{c}") for c in (*KEY, "play_day")])
            cond = [F.col("play_day") == F.col("splay_day")] + [F.col(c).eqNullSafe(F.col(f"s{c}")) for c in KEY]
            fresh = fresh.join(seen, cond, "left_anti")
        return fresh.select(*RAW_COLUMNS, "play_day")

    def held_plays(self, spark: SparkSession) -> DataFrame | None:
        """Plays new on the newest fetch day, as far as it has arrived."""
        held = latest_batch(spark, self.held_path, HELD_SCHEMA)
        return None if held is None else self.new_plays(held)

    def __call__(self, batch: DataFrame, batch_id: int) -> list[str]:
        """Write the plays of completed fetch days; returns the play days they touch."""
        rows = batch.where(F.col("source") == PLAYS).select(*RAW_COLUMNS)
        held = latest_batch(batch.sparkSession, self.held_path, HELD_SCHEMA, before=batch_id)
        rows = (rows if held is None else rows.unionByName(held)).persist()
        newest = F.lit(rows.agg(F.max("run_date")).first()[0]).cast("date")
        new = self.new_plays(rows.where(F.col("run_date") < newest), batch_id).persist()
        try:
            write_batch(new, self.plays_path, batch_id, ("play_day",))
            write_batch(rows.where(F.col("run_date") == newest), self.held_path, batch_id)
            return _days(new)
        finally:
            new.unpersist()
            rows.unpersist()


def read_plays(spark: SparkSession, plays_path: str) -> DataFrame:
    """The deduplicated plays that have arrived so far, with the raw columns."""
    return _arrived(spark, plays_path).select(*RAW_COLUMNS)


def _arrived(spark: SparkSession, plays_path: str, days: list[str] | None = None) -> DataFrame:
    """Written plays (of some play days) and those of the newest fetch day, with their ``play_day``."""
    plays = spark.read.schema(PLAYS_TABLE_SCHEMA).parquet(plays_path).drop("batch_id")
    held = PlayDedupe(plays_path).held_plays(spark)
    plays = plays if held is None else plays.unionByName(held)
    return plays if days is None else plays.where(F.col("play_day").isin(days))


def day_totals(plays: DataFrame) -> DataFrame:
    """Plays, distinct listeners and minutes per play day of deduplicated plays."""
    return plays.groupBy("play_day").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        (F.sum("track_duration_ms").cast("double") / F.lit(60000.0)).alias("minutes"))


class DailyPlayTotals(PlayDedupe):
    """``foreachBatch`` step: dedupe, then refresh the totals of the play days touched."""

    def __init__(self, plays_path: str, totals_path: str):
        super().__init__(plays_path)
        self.totals_path = totals_path

    def __call__(self, batch: DataFrame, batch_id: int) -> list[str]:
        touched = [d for d in super().__call__(batch, batch_id) if d != NO_DAY]
        if touched:
            spark = batch.sparkSession
            plays = (spark.read.schema(PLAYS_TABLE_SCHEMA).parquet(self.plays_path)
                     .where(F.col("play_day").isin(touched) & (F.col("batch_id") <= F.lit(batch_id))))
            (day_totals(plays).select("plays", "listeners", "minutes", "play_day")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("play_day").parquet(self.totals_path))
        return touched


def read_totals(spark: SparkSession, plays_path: str, totals_path: str) -> DataFrame:
    """Daily totals: ``play_date, plays, listeners, minutes``.

    Play days that the newest fetch day touches are counted afresh; the rest are read as stored.
    """
    totals = spark.createDataFrame([], TOTALS_SCHEMA)
    if table_exists(spark, totals_path):
        totals = spark.read.schema(TOTALS_SCHEMA).parquet(totals_path)
    held = PlayDedupe(plays_path).held_plays(spark)
    touched = [] if held is None else [day for day in _days(held) if day != NO_DAY]
    if touched:
        totals = totals.where(~F.col("play_day").isin(touched)).unionByName(day_totals(_arrived(spark, plays_path, touched)))
    return totals.select(F.to_date("play_day").alias("play_date"), "plays", "listeners", "minutes")


def dedupe_plays_stream(records: DataFrame, plays_path: str, checkpoint: str):
    """Run the streaming dedupe over everything ``records`` (a streaming
    DataFrame of raw records) has available, resuming from ``checkpoint``."""
    step = PlayDedupe(plays_path)
    return run_available(records.writeStream.foreachBatch(lambda df, i: step(df, i)), checkpoint)


def daily_play_totals_stream(records: DataFrame, plays_path: str, totals_path: str, checkpoint: str):
    """Run the streaming dedupe and daily totals, resuming from ``checkpoint``."""
    step = DailyPlayTotals(plays_path, totals_path)
    return run_available(records.writeStream.foreachBatch(lambda df, i: step(df, i)), checkpoint)
