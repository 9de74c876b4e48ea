"""Genre propagation, taste clusters and genre imputation.

Propagation is checked against a plain-Python run of the same rule, both on
rows built here (ties, an unreachable artist, NULL artist ids, repeated plays)
and on the test tables. Clusters and imputation have no exact answer; they are
checked on made-up listeners with two clearly different tastes, where the
right grouping and the held-out genres are known.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from playlens.operators import colistening, plays as P, taste
from playlens.schemas import PLAYS, RAW_COLUMNS, RAW_SCHEMA, TOP_ARTISTS
from playlens.sources.tables import read_listen_records


def brute_force_propagation(edges, seeds, artists):
    """The propagation rule written out over Python dicts."""
    labels = {a: (g, 0, 1.0) for a, g in seeds}
    round_no = 0
    while True:
        round_no += 1
        per_listener = defaultdict(lambda: defaultdict(float))
        for u, a, w in edges:
            if a in labels:
                per_listener[u][labels[a][0]] += w
        votes = {u: min(gs.items(), key=lambda kv: (-kv[1], kv[0]))[0] for u, gs in per_listener.items()}
        per_artist = defaultdict(lambda: defaultdict(float))
        for u, a, w in edges:
            if a not in labels and u in votes:
                per_artist[a][votes[u]] += w
        filled = {}
        for a, gs in per_artist.items():
            g, best = min(gs.items(), key=lambda kv: (-kv[1], kv[0]))
            filled[a] = (g, round_no, best / sum(gs.values()))
        if not filled:
            break
        labels.update(filled)
    return {a: labels.get(a, (None, None, None)) for a in artists}


def _row(**kw):
    base = dict.fromkeys(RAW_COLUMNS)
    base.update(kw)
    return tuple(base[c] for c in RAW_COLUMNS)


def _play(user, artist, track, minute, popularity=50, explicit=False, day=dt.date(2024, 3, 2)):
    at = (dt.datetime(2024, 3, 1, 8, 0) + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%S.000Z")
    return _row(source=PLAYS, played_at=at, track_id=track, artist_id=artist, lead_artist_name=artist,
                track_popularity=popularity, track_explicit=explicit, user_id=user, run_date=day)


def _artist(user, artist, genres, popularity=40, followers=1000):
    return _row(source=TOP_ARTISTS, snapshot_ts="2024-03-02T07:00:00Z", artist_id=artist, artist_name=artist,
                artist_genres=genres, artist_popularity=popularity, artist_followers=followers,
                user_id=user, run_date=dt.date(2024, 3, 2))


def _collect_propagation(spark, records):
    plays = P.dedupe_plays(records)
    edges = [(r.user_id, r.artist_id, float(r.weight)) for r in colistening.listener_artist_edges(plays).collect()]
    seeds = [(r.artist_id, r.genre) for r in colistening.known_primary_genres(records).collect()]
    artists = [r.artist_id for r in colistening.artist_nodes(records, plays).collect()]
    got = {r.artist_id: (r.genre, r.filled_round, r.support)
           for r in colistening.genre_propagation(records, plays).collect()}
    return got, brute_force_propagation(edges, seeds, artists)


def _same(got, want):
    assert set(got) == set(want)
    for a, (g, r, s) in want.items():
        gg, gr, gs = got[a]
        assert (gg, gr) == (g, r), a
        assert (gs is None and s is None) or abs(gs - s) < 1e-9, a


def test_propagation_on_built_rows(spark):
    rows = [
        _artist(1, "a", ["rock", "indie"]), _artist(2, "b", ["jazz"]),
        _artist(1, "empty", []),                      # latest list is empty: no genre
        _play(1, "a", "t1", 0), _play(1, "a", "t1", 0),  # the same play delivered twice
        _play(1, "x", "t2", 5), _play(1, "x", "t3", 9),
        _play(2, "b", "t4", 0), _play(2, "x", "t5", 3),
        _play(3, "x", "t6", 1), _play(3, "y", "t7", 2),  # y is reached only through x
        _play(4, "lonely", "t8", 0),                      # nobody with a known genre
        _play(5, "a", "t9", 0), _play(5, "b", "t10", 1), _play(5, "tie", "t11", 2),
        _play(6, None, "t12", 0),                         # no artist id
        _play(1, "empty", "t13", 30),
    ]
    records = spark.createDataFrame(rows, RAW_SCHEMA)
    got, want = _collect_propagation(spark, records)
    _same(got, want)
    assert got["a"][:2] == ("rock", 0)
    assert got["y"][1] == 2
    assert got["lonely"] == (None, None, None)
    assert got["tie"][0] == "jazz"    # a and b tie for listener 5; the smaller genre wins


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_propagation_on_tables(spark, data_root, tables):
    records = read_listen_records(spark, os.path.join(data_root, tables))
    got, want = _collect_propagation(spark, records)
    _same(got, want)


def _two_tastes(spark, listeners_per_group=6, artists_per_genre=8):
    """Made-up history: half the listeners play only metal artists with low
    popularity, half only pop artists with high popularity."""
    rows, minute = [], 0
    for group, (genre, pop) in enumerate((("metal", 20), ("pop", 85))):
        names = [f"{genre}{i}" for i in range(artists_per_genre)]
        for n in names:
            rows.append(_artist(100, n, [genre], popularity=pop, followers=10 ** (3 + group)))
        for u in range(listeners_per_group):
            user = 1000 * (group + 1) + u
            for j, n in enumerate(names):
                for rep in range(1 + (u + j) % 3):
                    minute += 1
                    rows.append(_play(user, n, f"{n}-t{rep}", minute, popularity=pop, explicit=group == 0))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_taste_clusters_separate_two_tastes(spark):
    records = _two_tastes(spark)
    out = taste.listener_taste_clusters(P.dedupe_plays(records), colistening.known_primary_genres(records),
                                        k=2).collect()
    by_group = defaultdict(set)
    for r in out:
        by_group[r.user_id // 1000].add(r.cluster)
    assert len(out) == 12
    assert len(by_group[1]) == 1 and len(by_group[2]) == 1 and by_group[1] != by_group[2]
    assert {r.top_genre for r in out if r.user_id // 1000 == 1} == {"metal"}


def test_listener_features_shares(spark):
    records = _two_tastes(spark, listeners_per_group=2, artists_per_genre=3)
    plays = P.dedupe_plays(records)
    slots = spark.createDataFrame([("metal", 0)], "genre string, slot int")
    feats = taste.listener_features(plays, colistening.known_primary_genres(records), slots).collect()
    assert len(feats) == 4
    for r in feats:
        assert r.shares == ([1.0, 0.0] if r.user_id // 1000 == 1 else [0.0, 1.0])


def test_genre_imputation_held_out(spark):
    records = _two_tastes(spark, listeners_per_group=6, artists_per_genre=12)
    plays, genres = P.dedupe_plays(records), colistening.known_primary_genres(records)
    assert taste.held_out_accuracy(plays, genres, test_share=0.3) >= 0.9


def test_genre_imputation_predicts_unknown_artists(spark):
    base = _two_tastes(spark, listeners_per_group=4, artists_per_genre=6)
    # Two artists without genres, each played only by one taste group.
    extra = spark.createDataFrame(
        [_play(1000 + u, "newmetal", f"nm{u}", 9000 + u, popularity=20) for u in range(4)]
        + [_play(2000 + u, "newpop", f"np{u}", 9100 + u, popularity=85) for u in range(4)], RAW_SCHEMA)
    records = base.unionByName(extra)
    out = {r.artist_id: r for r in taste.genre_imputation(
        P.dedupe_plays(records), colistening.known_primary_genres(records)).collect()}
    assert set(out) == {"newmetal", "newpop"}
    assert out["newmetal"].predicted_genre == "metal" and out["newpop"].predicted_genre == "pop"
