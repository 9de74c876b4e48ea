"""The endless play stream forgets plays once they cannot come again, and emits each play once."""

from __future__ import annotations

import datetime as dt
import time
from types import SimpleNamespace

import pandas as pd

from playlens.schemas import PLAYS, RAW_COLUMNS, RAW_SCHEMA
from playlens.streaming.recent_plays import first_deliveries, read_recent_plays, recent_plays_stream
from playlens.streaming.sources import read_record_stream


def fetched(spark, day, *plays):
    """Made-up plays (March day, track, album) that one listener's fetch of a March day returns."""
    rows = [dict.fromkeys(RAW_COLUMNS) | {"source": PLAYS, "user_id": 7, "run_date": dt.date(2024, 3, day), "track_id": track,
            "album_name": album, "played_at": played and f"2024-03-{played:02}T10:00:00Z"} for played, track, album in plays]
    return spark.createDataFrame([tuple(row[c] for c in RAW_COLUMNS) for row in rows], RAW_SCHEMA)


def test_plays_are_emitted_once_and_forgotten(spark, workdir):
    landing, kept = f"{workdir}/landing", []
    days = {2: [(1, "a", "B"), (1, "a", "A"), (1, "b", "A"), (2, "c", "A")], 5: [(1, "a", "0"), (4, "d", "A")],
            8: [(1, "a", "0"), (1, "e", "A")], 9: [(1, "a", "0"), (1, "f", "A"), (None, "g", "A")], 20: [(20, "h", "A")], 30: [(30, "i", "A")]}
    for day, plays in days.items():
        fetched(spark, day, *plays).write.mode("append").parquet(landing)
        query = recent_plays_stream(read_record_stream(spark, landing), f"{workdir}/plays", f"{workdir}/late", f"{workdir}/checkpoint")
        kept.append([batch["stateOperators"][0]["numRowsTotal"] for batch in query.recentProgress if batch["stateOperators"]][-1])
    got = read_recent_plays(spark, f"{workdir}/plays")
    assert sorted((row["track_id"], row["album_name"], row["run_date"].day) for row in got.collect()) == [
        ("a", "A", 2), ("b", "A", 2), ("c", "A", 2), ("d", "A", 5), ("e", "A", 8), ("h", "A", 20), ("i", "A", 30)]
    late = spark.read.schema(RAW_SCHEMA).parquet(f"{workdir}/late")
    assert sorted(row["track_id"] for row in late.collect()) == ["a", "f", "g"]
    # The days of play that the state knows: the 1st, 2nd and 4th, then only those that can still be delivered.
    assert kept[:3] == [2, 3, 3] and kept[-1] <= 2


def test_a_listeners_day_takes_little_time():
    """Streams have millions of these, each with a few plays."""
    rows = pd.DataFrame({"play": ["a", "b", "a", "c"], "run_date": ["2024-03-02", "2024-03-02", "2024-03-01", "2024-03-02"], "record": list("1234")})
    state = SimpleNamespace(hasTimedOut=False, exists=True, get=(["c"],), update=lambda value: None, setTimeoutTimestamp=lambda at: None)
    step, began = first_deliveries(7), time.process_time()
    for _ in range(3000):
        new, = step((7, "2024-03-01"), [rows], state)
    assert time.process_time() - began < 1.5
    assert list(new["record"]) == ["2", "3"]
