"""Streaming ingest of fetched service responses into the raw zone.

Responses arrive in fetch-time order and a fetch (listener, fetch time) may
be spread over several micro-batches, but all of a fetch's responses come
before any later fetch time. A listener may be fetched several times a day,
and those fetches share their landing files, so a day is landed as a whole: it
is complete once a fetch of a later day has been seen. Each micro-batch:

1. adds the responses held back by the previous batch;
2. flattens and lands every fetch of days before the newest fetch day seen, as
   NDJSON per fetch day, feed and listener (replacing only those files), and
   writes those fetches' manifest rows;
3. holds back the responses of the newest fetch day for the next batch.

``flush`` lands what is still held back once the stream has been drained.
Held responses are keyed by batch id; landed files and manifest rows are
keyed by fetch day and listener. A retried batch, or a fetch landed again
after a drain and restart, therefore rewrites the same output rather than
adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.operators import ingest
from playlens.sources import raw_zone
from playlens.streaming.batches import latest_batch, run_available, write_batch
from playlens.streaming.sources import RESPONSES_SCHEMA

HELD_SCHEMA = T.StructType(list(RESPONSES_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])
RESPONSE_COLUMNS = [f.name for f in RESPONSES_SCHEMA.fields]


class ResponseIngest:
    """``foreachBatch`` step landing complete fetches under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.held_path = f"{self.root}/_held"
        self.manifest_path = f"{self.root}/manifest"

    def land(self, responses: DataFrame) -> None:
        clean = ingest.clean_responses(responses).persist()
        rows = ingest.flatten_clean(clean, keep_fetch=True).persist()
        try:
            raw_zone.write_raw_zone(rows.drop("run_ts"), self.root, replace="file")
            (ingest.manifest_from_clean(clean, rows)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("run_date", "user_id").parquet(self.manifest_path))
        finally:
            rows.unpersist()
            clean.unpersist()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pending = batch.select(*RESPONSE_COLUMNS)
        held = latest_batch(spark, self.held_path, HELD_SCHEMA, before=batch_id)
        if held is not None:
            pending = pending.unionByName(held)
        pending = pending.persist()
        try:
            newest = pending.agg(F.max(F.to_date("run_ts"))).first()[0]
            if newest is None:
                return
            complete = pending.where(F.to_date("run_ts") < F.lit(newest))
            write_batch(pending.where(F.to_date("run_ts") == F.lit(newest)), self.held_path, batch_id)
            self.land(complete)
        finally:
            pending.unpersist()

    def flush(self, spark: SparkSession) -> None:
        """Land the fetches still held back; run once the stream has been drained."""
        held = latest_batch(spark, self.held_path, HELD_SCHEMA)
        if held is not None:
            self.land(held)


def ingest_stream(responses: DataFrame, root: str, checkpoint: str, drain: bool = True):
    """Land every fetch that ``responses`` (a streaming DataFrame) has available,
    resuming from ``checkpoint``; with ``drain`` the last held fetch is landed too."""
    step = ResponseIngest(root)
    query = run_available(responses.writeStream.foreachBatch(lambda df, i: step(df, i)), checkpoint)
    if drain:
        step.flush(responses.sparkSession)
    return query
