"""Data-quality and layout reports over the raw and processed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions import columns as C
from playlens.schemas import ARTIST_FEEDS, PLAYS, RAW_COLUMNS, TRACK_FEEDS

QUALITY_COLUMNS = [
    "source", "total_rows", "missing_name", "bad_event_time", "missing_release_date",
    "unparseable_release_date", "pre_1900_release", "future_release", "duplicate_rows",
]


def quality_report(records: DataFrame, as_of="2024-12-31") -> DataFrame:
    """Per feed, rows with each defect the views silently drop or NULL.

    Each row is reduced to its defects and a SHA-256 digest of all its columns, so
    that rows can be compared without moving their texts and lists. Identical rows are
    collapsed with their multiplicity (one shuffle, combined map-side), then
    every rule is a weighted count over the distinct rows.
    """
    src = F.col("source")
    is_track = src.isin(list(TRACK_FEEDS))
    is_artist = src.isin(list(ARTIST_FEEDS))
    event_text = F.when(src == PLAYS, F.col("played_at")).otherwise(F.col("snapshot_ts"))
    rel = F.col("release_date")
    parsed = C.parsed_release_date("release_date")
    year = F.year(parsed)
    limit = C.year_of(as_of)
    defects = {
        "missing_name": (is_track & F.col("track_name").isNull()) | (is_artist & F.col("artist_name").isNull()),
        "bad_event_time": C.parse_instant(event_text).isNull(),
        "missing_release_date": is_track & rel.isNull(),
        "unparseable_release_date": is_track & rel.isNotNull() & parsed.isNull(),
        "pre_1900_release": is_track & (year < C.MIN_RELEASE_YEAR),
        "future_release": is_track & (year > limit),
    }
    # As JSON with its NULLs, a row has one text and differs from all others.
    content = F.to_json(F.struct(*RAW_COLUMNS), {"ignoreNullFields": "false"})
    distinct = (records.select("source", *[found.alias(name) for name, found in defects.items()],
                               F.unhex(F.sha2(content, 256)).alias("_digest"))
                .groupBy("source", *defects, "_digest").agg(F.count(F.lit(1)).alias("_n")))
    return distinct.groupBy("source").agg(
        F.sum("_n").cast("bigint").alias("total_rows"),
        *[F.sum(F.when(F.col(name), F.col("_n")).otherwise(F.lit(0))).cast("bigint").alias(name) for name in defects],
        F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_rows"),
    ).select(*QUALITY_COLUMNS)


def region_fallback_report(records: DataFrame) -> DataFrame:
    """Where each row's region comes from (profile, market or none), per feed."""
    origin = (F.when(F.col("user_country").isNotNull(), F.lit("profile"))
              .when(F.try_element_at("available_markets", F.lit(1)).isNotNull(), F.lit("market"))
              .otherwise(F.lit("none")))
    return records.groupBy("source", origin.alias("origin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(C.derive_region()).alias("regions"))


def partition_layout_report(processed: DataFrame) -> DataFrame:
    """Rows per (dt, source, region) partition of the processed table."""
    return processed.groupBy("dt", "source", "region").agg(F.count(F.lit(1)).alias("rows"))
