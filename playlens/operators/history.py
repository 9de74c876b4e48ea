"""The play history: one row per play, upserted from each day's deliveries.

A play is (listener, play instant, track). Each merge folds a batch of
delivered rows (one day or many, in any order) into the days of the history
that they were played on, with one full outer join on the play key:

* a new play is inserted;
* a known play gains the batch's delivery days; ``first_run_date``,
  ``last_run_date`` and ``deliveries`` (distinct delivering days) follow from
  that set, and the descriptive columns come from the earliest delivery.

Each play keeps its set of delivery days (one date per day it was
re-delivered, so it stays small), which makes a merge idempotent: merging a
day again, or days out of order, gives the same table as merging each day
once in order. Days without new deliveries are neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlens.functions import columns as C
from playlens.schemas import PLAYS
from playlens.session import stored
from playlens.sources.versions import VersionedTable

KEY = ["user_id", "_instant", "track_id"]
DESCRIPTIVE = ["played_at", "track_name", "artist_id", "lead_artist_name", "album_id",
               "track_popularity", "track_duration_ms"]
# What a merge reads of the raw records.
DELIVERED = ["source", "run_date", "user_id", "track_id", *DESCRIPTIVE]

# A play as it is stored; ``day`` is the UTC day it was played on.
STORED_PLAY = """user_id long, _instant timestamp, track_id string,
    _first struct<first_run_date: date, played_at: string, track_name: string, artist_id: string, lead_artist_name: string,
                  album_id: string, track_popularity: long, track_duration_ms: long>,
    delivery_days array<date>, day date"""


def deliveries(records: DataFrame) -> DataFrame:
    """Per play in a batch of raw records: its earliest delivery and its delivery days.

    Only play rows with a listener, a parseable play time and a track count.
    The earliest delivery is the row with the earliest fetch day, then the
    smallest descriptive columns (NULL first), so the choice does not depend
    on partitioning; ``min`` over a struct combines map-side.
    """
    plays = (records.where(F.col("source") == PLAYS)
             .withColumn("_instant", C.parse_instant("played_at"))
             .where(F.col("user_id").isNotNull() & F.col("_instant").isNotNull() & F.col("track_id").isNotNull()))
    first = F.struct(F.col("run_date").alias("first_run_date"), *[F.col(c) for c in DESCRIPTIVE])
    return plays.groupBy(*KEY).agg(
        F.min(first).alias("_first"),
        F.array_sort(F.collect_set("run_date")).alias("delivery_days")).withColumn(
        "day", F.date_from_unix_date(F.floor(F.unix_seconds("_instant") / 86400).cast("int")))


def merge_plays(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` plays into ``history``; both have the columns that ``deliveries`` returns."""
    known = history.select(*KEY, "day", "_first", "delivery_days")
    new = incoming.select(*KEY, "day", F.col("_first").alias("_new_first"), F.col("delivery_days").alias("_new_days"))
    empty = F.array().cast("array<date>")
    return known.join(new, [*KEY, "day"], "full_outer").select(
        *KEY, F.least("_first", "_new_first").alias("_first"),
        F.array_sort(F.array_union(F.coalesce("delivery_days", empty), F.coalesce("_new_days", empty))).alias("delivery_days"),
        "day")


class PlayHistory:
    """The history stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root, schema=StructType.fromDDL(STORED_PLAY), keys=("day",))

    def merge(self, batch: DataFrame) -> None:
        """Fold a batch of raw records into the days that its plays fall on."""
        incoming = stored(deliveries(batch), "deliveries")
        days = [row["day"] for row in incoming.select("day").distinct().collect()]
        if days:
            self.table.replace_partitions(merge_plays(self.table.read().where(F.col("day").isin(days)), incoming))

    def read(self) -> DataFrame:
        """One row per play: its first delivery, and when and how often it was delivered."""
        first = F.col("_first")
        return self.table.read().select(
            "user_id", first["played_at"].alias("played_at"), "track_id",
            *[first[c].alias(c) for c in DESCRIPTIVE if c != "played_at"],
            first["first_run_date"].alias("first_run_date"), F.array_max("delivery_days").alias("last_run_date"),
            F.array_size("delivery_days").cast("long").alias("deliveries"))
