"""Jobs over long histories: hot artists are split over tasks, and whole records stay where they are."""

from __future__ import annotations

import re
from contextlib import contextmanager

from pyspark.sql import functions as F

from playlens.operators import ingest, landed
from playlens.operators.enrich import enrich
from playlens.operators.extracts import latest_snapshot_rows
from playlens.operators.quality import quality_report
from playlens.operators.views import track_genre_attachment
from playlens.schemas import PLAYS, RAW_SCHEMA, TOP_ARTISTS


def records(spark, count, **values):
    """Made-up records over several partitions; columns without a value are NULL."""
    return spark.range(0, count, 1, 8).select(
        [(values[f.name] if f.name in values else F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA])


def plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, **values):
    before = {name.replace("_", "."): spark.conf.get(f"spark.sql.{name.replace('_', '.')}", None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(f"spark.sql.{name.replace('_', '.')}", value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(f"spark.sql.{name}") if value is None else spark.conf.set(f"spark.sql.{name}", value)


def test_a_hot_artist_is_joined_by_several_tasks(spark):
    plays = records(spark, 8000, source=F.lit(PLAYS), artist_id=F.lit("hot"), track_name=F.sha2(F.col("id").cast("string"), 256))
    artists = records(spark, 50, source=F.lit(TOP_ARTISTS), artist_id=F.when(F.col("id") == 0, "hot").otherwise(F.col("id").cast("string")),
                      artist_genres=F.array(F.lit("pop"), F.lit("rock")))
    with settings(spark, autoBroadcastJoinThreshold="-1", adaptive_autoBroadcastJoinThreshold="-1", adaptive_advisoryPartitionSizeInBytes="20k",
                  adaptive_skewJoin_skewedPartitionThresholdInBytes="20k"):
        got = track_genre_attachment(enrich(plays.union(artists)))
        tasks = got.groupBy(F.spark_partition_id().alias("task"), "artist_id", "primary_genre", "genre_count").agg(
            F.count("*").alias("rows"), F.max("track_name")).collect()
    tasks = [row for row in tasks if row["artist_id"] == "hot"]
    assert sum(row["rows"] for row in tasks) == 8001 and {(row["primary_genre"], row["genre_count"]) for row in tasks} == {("pop", 2)}
    assert max(row["rows"] for row in tasks) < 4000


def test_quality_counts_copies_without_moving_whole_records(spark):
    rows = records(spark, 90, source=F.lit(PLAYS), user_id=F.col("id") % 30, track_name=F.when(F.col("id") % 2 == 0, "a"),
                   album_name=F.when(F.col("id") % 2 == 1, "a"), played_at=F.lit("2024-01-01T10:00:00Z"), available_markets=F.array(F.lit("DE")))
    report = quality_report(rows)
    assert report.first().asDict() | {"source": PLAYS, "total_rows": 90, "missing_name": 45, "bad_event_time": 0,
                                      "missing_release_date": 90, "duplicate_rows": 60} == report.first().asDict()
    moved = [line for line in plan(report).splitlines() if "HashAggregate(keys=" in line or "SortAggregate(keys=" in line]
    assert moved and not any("available_markets" in line or "track_name" in line for line in moved)


def test_newest_snapshots_are_found_without_moving_the_history(spark):
    rows = enrich(records(spark, 100, source=F.lit(TOP_ARTISTS), user_id=F.col("id") % 5, artist_id=F.lit("a"),
                          snapshot_ts=F.concat(F.lit("2024-01-0"), (F.col("id") % 10).cast("string"), F.lit("T07:00:00Z"))))
    rows = spark.createDataFrame(rows.rdd, rows.schema)  # of unknown size
    newest = latest_snapshot_rows(rows, TOP_ARTISTS)
    assert "BroadcastHashJoin" in plan(newest)
    assert sorted((row["user_id"], row["snapshot_ts"][9]) for row in newest.collect()) == [(i, str(i + 5)) for i in range(5)]


def test_pages_of_a_fetch_are_brought_together_once(spark):
    responses = spark.createDataFrame([], "user_id long, run_ts timestamp, endpoint string, page_no int, status int, body string")
    with settings(spark, autoBroadcastJoinThreshold="-1", adaptive_enabled="false"):
        clean = ingest.clean_responses(responses).persist()
        steps = plan(ingest.flatten_clean(clean)).split("InMemoryRelation")[0]
        clean.unpersist()
    # Every join and shuffle holds memory of its own in the tasks that flatten the pages.
    assert "Generate" in steps and "Join" not in steps and "Exchange" not in steps


def test_java_can_compile_the_checks_of_landed_lines(spark, capsys):
    lines = spark.createDataFrame([], "object_key string, line_no int, line string")
    for step in (landed.load_lines, landed.quarantine_lines):
        step(lines).explain("codegen")
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) < 8000  # Java only interprets longer methods
