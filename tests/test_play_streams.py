"""The play streams give the batch result however the rows of a fetch day are split over batches."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playlens.operators.plays import dedupe_plays
from playlens.schemas import PLAYS, RAW_COLUMNS, RAW_SCHEMA
from playlens.streaming import plays as S

# (fetch day, played at, track, album). Both copies of t1 come on the first day, in
# different batches, and again later; t3 is played before the first fetch and delivered last.
ROWS = [
    [(1, "2024-02-29T10:00:00Z", "t1", "B"), (1, "2024-02-29T11:00:00Z", "t2", "A")],
    [(1, "2024-02-29T10:00:00Z", "t1", "A"), (1, "not a time", "t4", "A"), (2, "2024-02-29T10:00:00Z", "t1", "0")],
    [(2, "2024-03-01T10:00:00Z", "t1", "A")],
    [(3, "2024-02-29T09:00:00Z", "t3", "A"), (3, "2024-03-01T10:00:00Z", "t1", "0")],
]


def records(spark, batch):
    rows = [dict.fromkeys(RAW_COLUMNS) | {
        "source": PLAYS, "user_id": 7, "run_date": dt.date(2024, 3, day), "played_at": at, "track_id": track,
        "album_name": album, "track_duration_ms": 60000} for day, at, track, album in batch]
    return spark.createDataFrame([tuple(row[c] for c in RAW_COLUMNS) for row in rows], RAW_SCHEMA)


def rows_of(df):
    return Counter(str(row) for row in df.collect())


@pytest.mark.parametrize("retried", [False, True])
def test_split_days_give_the_batch_result(spark, workdir, retried):
    plays, totals = f"{workdir}/plays", f"{workdir}/totals"
    step = S.DailyPlayTotals(plays, totals)
    arrived = []
    for batch_id, batch in enumerate(ROWS):
        arrived += batch
        for _ in range(1 + retried):
            step(records(spark, batch), batch_id)
        want = dedupe_plays(records(spark, arrived))
        assert rows_of(S.read_plays(spark, plays)) == rows_of(want.select(*RAW_COLUMNS))
        days = want.where("track_id != 't4'").groupBy(F.substring("played_at", 1, 10).alias("day")).count()
        got = S.read_totals(spark, plays, totals)
        assert {(str(r.play_date), r.plays, r.listeners, r.minutes) for r in got.collect()} == {
            (r.day, r["count"], 1, float(r["count"])) for r in days.collect()}


def test_written_plays_never_change(spark, workdir):
    step = S.PlayDedupe(f"{workdir}/plays")
    before = Counter()
    for batch_id, batch in enumerate(ROWS):
        step(records(spark, batch), batch_id)
        written = rows_of(spark.read.schema(S.PLAYS_TABLE_SCHEMA).parquet(f"{workdir}/plays"))
        assert not before - written
        before = written
