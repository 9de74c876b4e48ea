"""The stored play history: deliveries merged in any order, day by day."""

from __future__ import annotations

import datetime as dt

import pytest

from playlens.operators.history import PlayHistory
from playlens.schemas import PLAYS, RAW_SCHEMA


def delivered(spark, day: int, *plays: tuple):
    """Made-up plays (listener, play time, track, popularity) that the fetch of a day in March delivered."""
    rows = [tuple({"source": PLAYS, "run_date": dt.date(2024, 3, day), "user_id": user, "played_at": at, "track_id": track,
                   "track_popularity": popularity}.get(name) for name in RAW_SCHEMA.names)
            for user, at, track, popularity in plays]
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1, 0)])
def test_deliveries_merge_in_any_order(spark, tmp_path, order):
    early, late = "2024-03-01T23:59:59Z", "2024-03-02T00:00:00Z"
    fetches = [delivered(spark, 2, (1, early, "a", 10), (1, early, "a", 10), (None, early, "a", 1), (1, "odd", "a", 1)),
               delivered(spark, 3, (1, early, "a", 99), (1, late, "a", 20)),
               delivered(spark, 4, (2, late, "b", None), (1, early, None, 5))]
    history = PlayHistory(spark, str(tmp_path / "history"))
    assert history.read().count() == 0
    for fetch in order:
        history.merge(fetches[fetch])
    day = lambda number: dt.date(2024, 3, number)
    got = {(r.user_id, r.played_at, r.track_id): (r.track_popularity, r.first_run_date, r.last_run_date, r.deliveries)
           for r in history.read().collect()}
    assert got == {(1, early, "a"): (10, day(2), day(3), 2), (1, late, "a"): (20, day(3), day(3), 1),
                   (2, late, "b"): (None, day(4), day(4), 1)}


def test_a_merge_leaves_the_files_of_other_days(spark, tmp_path):
    history = PlayHistory(spark, str(tmp_path / "history"))
    history.merge(delivered(spark, 3, (1, "2024-03-01T10:00:00Z", "a", 1), (1, "2024-03-02T10:00:00Z", "b", 1)))
    files = lambda: {row.path for row in history.table.files().collect()}
    before = files()
    history.merge(delivered(spark, 4, (1, "2024-03-02T11:00:00Z", "c", 1)))
    assert {path for path in before if "day=2024-03-01" in path} == before & files() != set()
    history.merge(delivered(spark, 4))
    assert history.read().count() == 3
