"""Estimates beside exact values, the sizes that registered views report, and records under an evolved schema."""

from __future__ import annotations

import json

import pytest

from playlens.operators import landed
from playlens.operators.reference_sql import reference_sql
from playlens.plans import listening
from tests.compare import duck

# Each view, and the job that returns the same rows.
VIEWS = {"v_curated": "curated_tracks", "v_daily_listening": "daily_listening", "v_top_artists_analysis": "top_artists_analysis",
         "v_track_popularity_distribution": "track_popularity_distribution", "v_followed_artists_summary": "followed_artists_summary"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_views_report_their_sizes(spark, tables):
    sizes = {row["view_name"]: row["row_count"] for row in listening.register_views(spark, tables).collect()}
    con = duck(tables)
    for view, job in VIEWS.items():
        assert sizes[view] == con.execute(f"SELECT count(*) FROM ({reference_sql(job)})").fetchone()[0] == spark.table(view).count()
    assert len(sizes) == 7


def test_unusual_keys_and_wider_types_join_the_old_records(spark):
    key = "raw/2024/03/22/top_tracks_2024-03-22_1.jsonl"
    lines = [{"plays": 1.5, "a.b": "x", "it's": True, "back`tick": 3, "$[0]": "y"}, {"plays": 2}]
    table = spark.createDataFrame([(key, i, json.dumps(line)) for i, line in enumerate(lines)], "object_key string, line_no int, line string")
    old = spark.createDataFrame([(7, "gone", "2024-03-01")], "plays long, dropped string, run_date string").selectExpr(
        "plays", "dropped", "date(run_date) AS run_date")
    found = [(row["column_name"], row["data_type"]) for row in landed.discover_schema(table).orderBy("column_name").collect()]
    rows = [row.asDict() for row in landed.union_evolved(old, table, found).orderBy("plays").collect()]
    assert [row["plays"] for row in rows] == [1.5, 2.0, 7.0]
    assert [row["dropped"] for row in rows] == [None, None, "gone"]
    assert {name: rows[0][name] for name in ("a.b", "it's", "back`tick", "$[0]")} == {"a.b": "x", "it's": True, "back`tick": 3, "$[0]": "y"}
    assert rows[1]["a.b"] is None and str(rows[0]["run_date"]) == "2024-03-22"
