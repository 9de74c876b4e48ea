"""Play dedupe for a stream that never ends, in memory that does not grow with it.

A play can be delivered again for a few days after it was played. Its listener's plays of that
day are remembered as long as that is possible, in Spark's keyed state, and forgotten when the
watermark on the fetch days has passed. Later deliveries could no longer be told from new
plays, so they are set aside in a table of their own.

All rows of a fetch day have to arrive together, and days in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playlens.operators.plays import dedupe_plays, with_play_key
from playlens.schemas import PLAYS, RAW_COLUMNS, RAW_SCHEMA
from playlens.streaming.batches import run_available, write_batch

DAYS_TO_DELIVER = 7


def first_deliveries(days: int):
    """A stateful step that lets a play's rows pass on the first day they are delivered.

    The key is a listener and a day of play; the state holds that day's plays so far.
    """
    def step(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        # Plain loops: a key has few rows, for which pandas would take far longer than for the work itself.
        seen = set(state.get[0]) if state.exists else set()
        rows = [row for batch in batches for row in zip(batch["play"], batch["run_date"], batch["record"]) if row[0] not in seen]
        first: dict[str, str] = {}
        for play, day, _ in rows:
            first[play] = min(day, first.get(play, day))
        state.update((sorted(seen | first.keys()),))
        # A day more than the last delivery, as the watermark stands a day behind the newest fetch.
        forget = pd.Timestamp(key[1]) + timedelta(days=days + 1)
        state.setTimeoutTimestamp(int(forget.timestamp() * 1000))
        yield pd.DataFrame({"record": [record for play, day, record in rows if day == first[play]]}, dtype=object)

    return step


def recent_plays_stream(records: DataFrame, plays_path: str, late_path: str, checkpoint: str, days: int = DAYS_TO_DELIVER):
    """Deduplicate the plays that ``records`` (a streaming DataFrame of raw records) has available.

    Plays fetched at most ``days`` days after the UTC date they were played are added to ``plays_path``
    once, as the batch dedupe would choose their row. All other deliveries, those without a
    valid time among them, are added to ``late_path``. Both resume from ``checkpoint``. Returns the query.
    """
    plays = with_play_key(records.where(F.col("source") == PLAYS)).withColumn("play_date", F.to_date("_instant"))
    in_time = F.coalesce(F.col("play_date") >= F.date_sub("run_date", days), F.lit(False))
    late = plays.where(~in_time).select(*RAW_COLUMNS)
    run_available(late.writeStream.format("parquet").option("path", late_path), f"{checkpoint}/late")

    # Records pass through Python as text, which keeps their types and NULLs.
    text = F.to_json(F.struct(*RAW_COLUMNS), {"ignoreNullFields": "false"})
    deliveries = plays.where(in_time).select(
        "user_id", "play_date", F.to_json(F.struct("_instant", "track_id")).alias("play"), F.col("run_date").cast("string"),
        F.col("run_date").cast("timestamp").alias("fetched_at"), text.alias("record"))
    new = deliveries.withWatermark("fetched_at", "1 day").groupBy("user_id", "play_date").applyInPandasWithState(
        first_deliveries(days), "record string", "plays array<string>", "append", GroupStateTimeout.EventTimeTimeout)

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.from_json("record", RAW_SCHEMA).alias("record")).select("record.*")
        write_batch(dedupe_plays(rows), plays_path, batch_id)

    return run_available(new.writeStream.foreachBatch(add), f"{checkpoint}/plays")


def read_recent_plays(spark: SparkSession, plays_path: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(plays_path).select(*RAW_COLUMNS)
