"""The seven analytic views over the processed table, and their SQL registration.

Each view is a function of the processed (enriched) table. Aggregating views
take ``by`` to add grouping keys such as ``user_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions import columns as C
from playlens.operators.enrich import filter_required, filter_source
from playlens.schemas import ARTIST_FEEDS, FOLLOWED, PROCESSED_COLUMNS, TRACK_FEEDS

CURATED_COLUMNS = [
    "dt", "track_name", "artist_name", "album_name", "track_popularity", "track_duration_minutes",
    "popularity_tier", "is_explicit", "region", "release_year", "primary_genre", "genre_count",
    "played_at", "source",
]
SUMMARY_MEASURES = [
    "total_tracks", "unique_tracks", "unique_artists", "avg_popularity", "avg_duration",
    "explicit_count", "high_pop_tracks", "medium_pop_tracks", "low_pop_tracks",
]
ARTIST_VIEW_COLUMNS = [
    "artist_name", "artist_popularity", "artist_followers", "primary_genre", "genre_count", "region",
]
# Tags the top-artist view accepts: the short tag an older ingest wrote and the
# tag of the medium-term feed.
TOP_ARTIST_TAGS = ("top_artists", "top_artists_medium_term")


def curated_tracks(df: DataFrame) -> DataFrame:
    """Rows with a track name, an artist name and a valid release year."""
    return filter_required(df, ["track_name", "artist_name", "release_year"]).select(*CURATED_COLUMNS)


def listening_summary_by(df: DataFrame, keys: Sequence) -> DataFrame:
    """Listening measures per group: counts, exact distinct names, rounded means, tiers.

    Means are rounded half away from zero from integer sums. NULL keys form
    their own groups.
    """
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_tracks"),
        F.count_distinct("track_name").alias("unique_tracks"),
        F.count_distinct("artist_name").alias("unique_artists"),
        F.sum("track_popularity").alias("_pop_sum"),
        F.count("track_popularity").alias("_pop_n"),
        F.sum("track_duration_ms").alias("_ms_sum"),
        F.count("track_duration_ms").alias("_ms_n"),
        F.count_if(F.col("is_explicit")).alias("explicit_count"),
        F.count_if(F.col("popularity_tier") == "High").alias("high_pop_tracks"),
        F.count_if(F.col("popularity_tier") == "Medium").alias("medium_pop_tracks"),
        F.count_if(F.col("popularity_tier") == "Low").alias("low_pop_tracks"),
    )
    return agg.withColumns({
        "avg_popularity": C.rounded_mean("_pop_sum", "_pop_n"),
        "avg_duration": C.rounded_mean("_ms_sum", "_ms_n", divisor=60000),
    })


def daily_listening(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per day, region and release decade over rows with a valid release year; newest day first."""
    rows = df.where(F.col("release_year").isNotNull()).withColumn(
        "release_decade", C.release_decade("release_year"))
    out = listening_summary_by(rows, [*by, "dt", "region", "release_decade"])
    return out.select(*by, "dt", *SUMMARY_MEASURES, "region", "release_decade").orderBy(
        F.desc_nulls_last("dt"))


def listening_summary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per day and region over rows with a valid release year, without the decade split."""
    rows = df.where(F.col("release_year").isNotNull())
    out = listening_summary_by(rows, [*by, "dt", "region"])
    return out.select(*by, "dt", *SUMMARY_MEASURES, "region").orderBy(F.desc_nulls_last("dt"))


def top_artists_analysis(df: DataFrame, sources: Sequence[str] = TOP_ARTIST_TAGS) -> DataFrame:
    """Every top-artist snapshot row with a name and a popularity, most popular first."""
    rows = filter_required(filter_source(df, sources), ["artist_name", "artist_popularity"])
    return rows.select(*ARTIST_VIEW_COLUMNS, F.col("snapshot_ts").alias("analysis_date")).orderBy(
        F.desc_nulls_last("artist_popularity"))


def track_popularity_distribution(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per popularity tier and region over named tracks with a known release year."""
    rows = filter_required(df, ["track_name", "release_year"])
    agg = rows.groupBy(*by, "popularity_tier", "region").agg(
        F.count(F.lit(1)).alias("track_count"),
        F.sum("track_popularity").alias("_pop_sum"),
        F.count("track_popularity").alias("_pop_n"),
        F.sum("track_duration_ms").alias("_ms_sum"),
        F.count("track_duration_ms").alias("_ms_n"),
        F.count_if(F.col("is_explicit")).alias("explicit_count"),
    )
    return agg.select(
        *by, "popularity_tier", "track_count",
        C.rounded_mean("_pop_sum", "_pop_n").alias("avg_popularity"),
        C.rounded_mean("_ms_sum", "_ms_n", divisor=60000).alias("avg_duration"),
        "explicit_count", "region",
    ).orderBy(F.asc_nulls_last("popularity_tier"))


def latest_artist_genres(df: DataFrame) -> DataFrame:
    """Each artist's latest known genre list from top and followed artist rows.

    Latest is the greatest snapshot time, then feed tag, then listener. An
    empty list counts as known. One row per artist_id.
    """
    rows = df.where(F.col("source").isin(list(ARTIST_FEEDS))
                    & F.col("artist_id").isNotNull() & F.col("artist_genres").isNotNull())
    return rows.groupBy("artist_id").agg(
        F.max(F.struct("snapshot_ts", "source", "user_id", "artist_genres"))
        .getField("artist_genres").alias("_genres"))


def track_genre_attachment(df: DataFrame) -> DataFrame:
    """Give each track row its lead artist's latest known genres; row count unchanged.

    Track rows get ``artist_genres`` from the artist lookup and recomputed
    ``primary_genre`` and ``genre_count`` (-1 when no genres are known). Other
    rows pass unchanged. The lookup has one row per artist, so the join never
    multiplies rows; adaptive execution broadcasts it when it is small and
    splits the hot artist's partition when it is not.
    """
    # Spark splits a partition only if both sides are shuffled for the join itself. By the plain
    # id, it would join the lookup as its grouping left it.
    artist = F.struct("artist_id")
    genres = latest_artist_genres(df).select(artist.alias("_artist"), "_genres")
    is_track = F.col("source").isin(list(TRACK_FEEDS))
    joined = df.join(genres, artist == F.col("_artist"), "left")
    new_genres = F.when(is_track, F.col("_genres")).otherwise(F.col("artist_genres"))
    return joined.withColumns({
        "artist_genres": new_genres,
    }).withColumns({
        "primary_genre": F.when(is_track, C.primary_genre("artist_genres")).otherwise(F.col("primary_genre")),
        "genre_count": F.when(is_track, C.genre_count("artist_genres", -1)).otherwise(F.col("genre_count")),
    }).select(*PROCESSED_COLUMNS)


def genre_trends(attached: DataFrame, min_count: int = 1, by: Sequence[str] = ()) -> DataFrame:
    """Per primary genre, release year and region over genre-attached track rows."""
    rows = filter_required(attached, ["primary_genre", "release_year"])
    agg = rows.groupBy(*by, "primary_genre", "release_year", "region").agg(
        F.count(F.lit(1)).alias("track_count"),
        F.sum("track_popularity").alias("_pop_sum"),
        F.count("track_popularity").alias("_pop_n"),
    ).where(F.col("track_count") >= min_count)
    return agg.select(
        *by, "primary_genre", "release_year", "track_count",
        C.rounded_mean("_pop_sum", "_pop_n").alias("avg_popularity"), "region",
    ).orderBy(F.desc_nulls_last("release_year"), F.desc_nulls_last("track_count"))


def listener_profile_summary(records: DataFrame) -> DataFrame:
    """Each listener's newest known profile: followers, country and when it was taken.

    A profile is known on a fetch day when some row of that day carries a
    follower count; when rows of the day disagree the greatest count wins.
    ``profile_date`` is the greatest snapshot time of that day's rows.
    """
    known = F.when(F.col("user_followers").isNotNull(),
                   F.struct("user_followers", "user_country"))
    days = records.groupBy("user_id", "run_date").agg(
        F.max(known).alias("_p"), F.max("snapshot_ts").alias("_snap"))
    latest = days.where(F.col("_p").isNotNull()).groupBy("user_id").agg(
        F.max(F.struct("run_date", "_p", "_snap")).alias("_l"))
    return latest.select(
        "user_id",
        F.col("_l._p.user_followers").alias("user_followers"),
        F.col("_l._p.user_country").alias("user_country"),
        F.col("_l._snap").alias("profile_date"),
    )


def followed_artists_summary(df: DataFrame) -> DataFrame:
    """Every followed-artist row with a name, NULL popularity kept, most popular first."""
    rows = filter_required(filter_source(df, [FOLLOWED]), ["artist_name"])
    return rows.select(*ARTIST_VIEW_COLUMNS, F.col("snapshot_ts").alias("follow_date")).orderBy(
        F.desc_nulls_last("artist_popularity"))


VIEW_NAMES = (
    "v_curated", "v_daily_listening", "v_top_artists_analysis", "v_track_popularity_distribution",
    "v_genre_trends", "v_user_profile_summary", "v_followed_artists_summary",
)


def build_views(processed: DataFrame, raw: DataFrame | None = None) -> dict[str, DataFrame]:
    """The seven views as DataFrames, keyed by view name.

    The profile view reads the listener columns, which the processed table
    keeps, so ``raw`` is only needed when the caller has it at hand.
    """
    profiles_from = raw if raw is not None else processed
    return {
        "v_curated": curated_tracks(processed),
        "v_daily_listening": daily_listening(processed),
        "v_top_artists_analysis": top_artists_analysis(processed),
        "v_track_popularity_distribution": track_popularity_distribution(processed),
        "v_genre_trends": genre_trends(track_genre_attachment(processed)),
        "v_user_profile_summary": listener_profile_summary(profiles_from),
        "v_followed_artists_summary": followed_artists_summary(processed),
    }


def register_views(spark: SparkSession, processed: DataFrame, table_name: str = "processed",
                   raw: DataFrame | None = None) -> DataFrame:
    """Register the processed table and the seven views by name; report each view's size.

    Views are session temporary views, created or replaced. Returns
    ``(view_name, row_count)``, counted by querying each view through SQL.
    """
    processed.createOrReplaceTempView(table_name)
    for name, view in build_views(processed, raw).items():
        view.createOrReplaceTempView(name)
    counts = None
    for name in VIEW_NAMES:
        one = spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}")
        counts = one if counts is None else counts.unionByName(one)
    return counts
