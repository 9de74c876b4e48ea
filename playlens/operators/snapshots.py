"""Analyses of snapshot feeds and of each entity's latest row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions import columns as C
from playlens.schemas import ARTIST_FEEDS, FOLLOWED, TOP_TRACKS, TRACK_FEEDS


def latest_row_order() -> Column:
    """Order of 'latest': event instant, then feed tag, then listener, then fetch day.

    The fetch day and the row itself only break ties between rows of the same
    play or snapshot, so the choice is deterministic.
    """
    return F.struct(C.event_instant().alias("_t"), F.col("source").alias("_s"),
                    F.col("user_id").alias("_u"), F.col("run_date").alias("_r"))


def latest_per(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per ``key`` with ``cols`` taken from its latest row (see ``latest_row_order``)."""
    row = F.struct(*[F.col(c) for c in cols])
    best = df.groupBy(key).agg(F.max(F.struct(latest_row_order().alias("_o"), row.alias("_v"))).alias("_b"))
    return best.select(key, *[F.col("_b._v").getField(c).alias(c) for c in cols])


def duration_vs_popularity(df: DataFrame) -> DataFrame:
    """One point per track from its latest row: minutes, popularity and tier."""
    rows = df.where(F.col("source").isin(list(TRACK_FEEDS)) & F.col("track_id").isNotNull())
    return latest_per(rows, "track_id",
                      ["track_name", "track_duration_minutes", "track_popularity", "popularity_tier"])


def popularity_vs_followers(df: DataFrame) -> DataFrame:
    """One point per artist from its latest row: popularity, followers, log10 followers, genre."""
    rows = df.where(F.col("source").isin(list(ARTIST_FEEDS)) & F.col("artist_id").isNotNull())
    latest = latest_per(rows, "artist_id",
                        ["artist_name", "artist_popularity", "artist_followers", "primary_genre"])
    f = F.col("artist_followers")
    return latest.select(
        "artist_id", "artist_name", "artist_popularity", "artist_followers",
        F.when(f >= 1, F.log10(f.cast("double"))).alias("log_followers"),
        C.genre_clean("primary_genre").alias("genre_clean"))


def genre_composition(df: DataFrame) -> DataFrame:
    """Share of distinct artists per cleaned primary genre, each artist under its latest row."""
    rows = df.where(F.col("source").isin(list(ARTIST_FEEDS)) & F.col("artist_id").isNotNull())
    latest = latest_per(rows, "artist_id", ["primary_genre"])
    per_genre = latest.groupBy(C.genre_clean("primary_genre").alias("genre")).agg(
        F.count_distinct("artist_id").alias("artists"))
    total = per_genre.agg(F.sum("artists")).scalar()
    return per_genre.select("genre", "artists", (F.col("artists") / total).cast("double").alias("share"))


def genre_overlap(df: DataFrame) -> DataFrame:
    """Artists per listed genre and per pair of genres, from each artist's latest row.

    Every genre of the list counts; an artist without any is 'Unknown'. The lists
    of equally late rows are pooled. A genre paired with itself counts all its
    artists. Pairs are made within an artist's own short list only.
    """
    latest = F.struct(C.event_instant().alias("_t"), F.col("source").alias("_s"), F.col("user_id").alias("_u"))
    genres = F.array_distinct(F.array_compact(F.flatten(F.collect_set("artist_genres"))))
    artists = (df.where(F.col("source").isin(list(ARTIST_FEEDS)) & F.col("artist_id").isNotNull())
               .groupBy("artist_id", latest.alias("_o")).agg(genres.alias("_g"))
               .groupBy("artist_id").agg(F.max_by("_g", "_o").alias("_g"))
               .select(F.when(F.size("_g") > 0, F.col("_g")).otherwise(F.array(F.lit(C.UNKNOWN_TIER))).alias("_g")))
    pairs = (artists.select(F.explode("_g").alias("genre_a"), "_g")
             .select("genre_a", F.explode(F.filter("_g", lambda g: g >= F.col("genre_a"))).alias("genre_b"))
             .groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("artists")))
    alone = pairs.where(F.col("genre_a") == F.col("genre_b"))
    of_a = alone.select("genre_a", F.col("artists").alias("_a"))
    of_b = alone.select("genre_b", F.col("artists").alias("_b"))
    either = F.col("_a") + F.col("_b") - F.col("artists")
    return pairs.join(of_a, "genre_a").join(of_b, "genre_b").select(
        "genre_a", "genre_b", "artists", (F.col("artists") / artists.agg(F.count(F.lit(1))).scalar()).alias("share"),
        (F.col("artists") / either).alias("overlap"))


def popularity_grids(df: DataFrame) -> DataFrame:
    """Points per cell of two charts: track duration and artist followers against popularity.

    Tracks and artists count once, by their latest row; of equally late rows the
    most popular wins. Cells are whole minutes or powers of ten by ten points of
    popularity. Points that lack a value, or artists without followers, are left out.
    """
    latest = F.struct(C.event_instant().alias("_t"), F.col("source").alias("_s"), F.col("user_id").alias("_u"))

    def cells(chart: str, feeds, key: str, popularity: str, size: str, x_from: Column) -> DataFrame:
        point = F.max(F.struct(latest.alias("_o"), F.col(popularity).alias("popularity"), F.col(size).alias("size")))
        return (df.where(F.col("source").isin(list(feeds)) & F.col(key).isNotNull())
                .groupBy(key).agg(point.alias("_p")).select("_p.popularity", "_p.size")
                .where(F.col("popularity").isNotNull() & F.col("size").isNotNull())
                .select(F.lit(chart).alias("chart"), x_from.cast("bigint").alias("x_from"),
                        (F.floor(F.col("popularity") / 10) * 10).cast("int").alias("popularity_from")))

    minutes = F.floor(F.col("size") / 60000)
    magnitude = F.when(F.col("size") >= 1, F.rpad(F.lit("1"), F.length(F.col("size").cast("string")), F.lit("0")))
    points = cells("duration", TRACK_FEEDS, "track_id", "track_popularity", "track_duration_ms", minutes).unionByName(
        cells("followers", ARTIST_FEEDS, "artist_id", "artist_popularity", "artist_followers", magnitude))
    return (points.where(F.col("x_from").isNotNull())
            .groupBy("chart", "x_from", "popularity_from").agg(F.count(F.lit(1)).alias("points")))


def release_year_distribution(df: DataFrame) -> DataFrame:
    """Distinct top tracks per valid release year and their share of the sum over years."""
    rows = df.where((F.col("source") == TOP_TRACKS) & F.col("release_year").isNotNull()
                    & F.col("track_id").isNotNull())
    per_year = rows.groupBy("release_year").agg(F.count_distinct("track_id").alias("tracks"))
    total = per_year.agg(F.sum("tracks")).scalar()
    return per_year.select("release_year", "tracks", (F.col("tracks") / total).cast("double").alias("share"))


def artist_popularity_trend(records: DataFrame) -> DataFrame:
    """Per artist and fetch day: popularity range, largest follower count, snapshot rows."""
    rows = records.where(F.col("source").isin(list(ARTIST_FEEDS)) & F.col("artist_id").isNotNull())
    return rows.groupBy("artist_id", "run_date").agg(
        F.min("artist_popularity").alias("min_popularity"),
        F.max("artist_popularity").alias("max_popularity"),
        F.max("artist_followers").alias("max_followers"),
        F.count(F.lit(1)).alias("snapshot_rows"))


def track_popularity_history(records: DataFrame) -> DataFrame:
    """Per track: first and last fetch day seen, popularity range and listeners."""
    rows = records.where(F.col("source").isin(list(TRACK_FEEDS)) & F.col("track_id").isNotNull())
    per_user = rows.groupBy("track_id", "user_id").agg(
        F.min("run_date").alias("_first"), F.max("run_date").alias("_last"),
        F.min("track_popularity").alias("_min"), F.max("track_popularity").alias("_max"))
    return per_user.groupBy("track_id").agg(
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"),
        F.min("_min").alias("min_popularity"), F.max("_max").alias("max_popularity"),
        F.count("user_id").alias("listeners"))


def _snapshot_sets(records: DataFrame, source: str, item: str) -> tuple[DataFrame, DataFrame]:
    """Distinct (user_id, run_date, item) of a feed, and each snapshot's previous snapshot day.

    The day sequence is a small per-listener table; the sets stay distributed.
    """
    sets = (records.where((F.col("source") == source) & F.col(item).isNotNull())
            .select("user_id", "run_date", F.col(item).alias("item")).distinct())
    days = sets.select("user_id", "run_date").distinct()
    w = Window.partitionBy("user_id").orderBy("run_date")
    days = days.withColumn("prev_run_date", F.lag("run_date").over(w))
    return sets, days


def _previous_sets(sets: DataFrame, days: DataFrame) -> DataFrame:
    """Each snapshot's previous set, keyed by the later snapshot day."""
    nxt = days.where(F.col("prev_run_date").isNotNull()).select(
        "user_id", F.col("prev_run_date").alias("_d"), F.col("run_date").alias("next_run_date"))
    return (sets.withColumnRenamed("run_date", "_d").join(nxt, on=["user_id", "_d"])
            .select("user_id", F.col("next_run_date").alias("run_date"), F.col("_d").alias("prev_run_date"),
                    "item"))


def follow_changes(records: DataFrame) -> DataFrame:
    """Artists each listener started or stopped following between consecutive snapshots."""
    sets, days = _snapshot_sets(records, FOLLOWED, "artist_id")
    prev = _previous_sets(sets, days)
    cur = sets.join(days.where(F.col("prev_run_date").isNotNull()), on=["user_id", "run_date"])
    cur_m = cur.withColumn("_in_cur", F.lit(True))
    prev_m = prev.withColumn("_in_prev", F.lit(True))
    both = cur_m.join(prev_m, on=["user_id", "run_date", "prev_run_date", "item"], how="full")
    return both.where(F.col("_in_cur").isNull() | F.col("_in_prev").isNull()).select(
        "user_id", "run_date", "prev_run_date", F.col("item").alias("artist_id"),
        F.when(F.col("_in_prev").isNull(), F.lit("followed")).otherwise(F.lit("unfollowed")).alias("change"))


def top_list_churn(records: DataFrame) -> DataFrame:
    """Per top-track snapshot: tracks listed, entering and leaving against the previous one."""
    sets, days = _snapshot_sets(records, TOP_TRACKS, "track_id")
    prev = _previous_sets(sets, days)
    cur = sets.join(days, on=["user_id", "run_date"]).withColumn("_in_cur", F.lit(True))
    prev_m = prev.withColumn("_in_prev", F.lit(True))
    both = cur.join(prev_m, on=["user_id", "run_date", "prev_run_date", "item"], how="full")
    agg = both.groupBy("user_id", "run_date").agg(
        F.max("prev_run_date").alias("prev_run_date"),
        F.count_if(F.col("_in_cur")).alias("listed"),
        F.count_if(F.col("_in_cur") & F.col("_in_prev").isNull()).alias("_entered"),
        F.count_if(F.col("_in_prev") & F.col("_in_cur").isNull()).alias("_exited"))
    first = F.col("prev_run_date").isNull()
    return agg.select(
        "user_id", "run_date", "prev_run_date", "listed",
        F.when(~first, F.col("_entered")).alias("entered"),
        F.when(~first, F.col("_exited")).alias("exited"))
