"""Deduplicated plays and the analyses built on them.

Each daily fetch returns the listener's latest 50 plays, so a quiet listener's
play comes back on later days. ``dedupe_plays`` keeps one row per listener,
play instant and track, from the earliest fetch that delivered it; every
analysis here starts from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions import columns as C
from playlens.schemas import ARTIST_FEEDS, PLAYS, RAW_COLUMNS, TOP_ARTISTS

PLAY_KEY = ["user_id", "track_id", "_instant", "_text"]


def with_play_key(plays: DataFrame) -> DataFrame:
    """Add the play identity: the parsed instant, or the raw text when it does not parse."""
    inst = C.parse_instant("played_at")
    return plays.withColumns({"_instant": inst}).withColumn(
        "_text", F.when(F.col("_instant").isNull(), F.col("played_at")))


def dedupe_plays(records: DataFrame) -> DataFrame:
    """One row per play (listener, instant, track), from its earliest delivery.

    Only play rows are returned. Among rows delivered on the same day the
    smallest row (all columns in table order, NULL first) wins, so the result
    does not depend on partitioning. ``min`` over a struct lets Spark combine
    re-deliveries map-side before the single shuffle on the play key.
    """
    plays = with_play_key(records.where(F.col("source") == PLAYS))
    order = F.struct(F.col("run_date").alias("_rd"), *[F.col(c) for c in RAW_COLUMNS])
    first = plays.groupBy(*PLAY_KEY).agg(F.min(order).alias("_first"))
    return first.select(*[F.col("_first").getField(c).alias(c) for c in RAW_COLUMNS])


def with_play_time(plays: DataFrame) -> DataFrame:
    """Add ``_ts`` (instant) and ``play_date`` (its UTC date) to plays."""
    return plays.withColumn("_ts", C.parse_instant("played_at")).withColumn("play_date", F.to_date("_ts"))


def _minutes(ms: str = "track_duration_ms") -> Column:
    return (F.sum(ms).cast("double") / F.lit(60000.0))


def album_rollup(plays: DataFrame) -> DataFrame:
    """Per album: plays, distinct tracks, minutes, listeners, and popularity against all plays."""
    overall = plays.agg(F.avg("track_popularity")).scalar()
    agg = plays.where(F.col("album_id").isNotNull()).groupBy("album_id").agg(
        F.max("album_name").alias("album_name"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("track_id").alias("distinct_tracks"),
        F.count_distinct("user_id").alias("listeners"),
        _minutes().alias("total_minutes"),
        F.avg("track_popularity").alias("avg_popularity"))
    return agg.withColumn("popularity_gap", F.col("avg_popularity") - overall)


def approx_artist_reach(plays: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """Estimated distinct listeners per lead artist.

    HyperLogLog sketches with 2 ** ``lg_buckets`` buckets (relative error about
    0.8 %) start small, so that artists with few listeners cost little.
    """
    return plays.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_buckets)).cast("double").alias("listeners_estimate"))


def approx_daily_distinct_tracks(plays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tracks and listeners per play day."""
    rows = with_play_time(plays).where(F.col("play_date").isNotNull())
    return rows.groupBy("play_date").agg(
        F.approx_count_distinct("track_id", rsd).cast("double").alias("tracks_estimate"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("listeners_estimate"))


def approx_popularity_quantiles(plays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated weekly quartiles of play popularity; rank error at most 1/``accuracy``."""
    rows = with_play_time(plays).where(F.col("play_date").isNotNull() & F.col("track_popularity").isNotNull())
    q = F.percentile_approx("track_popularity", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy(C.week_start("play_date").alias("week_start")).agg(
        q.alias("_q"), F.count(F.lit(1)).alias("n"))
    return agg.select("week_start", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in
                                      enumerate(["p25", "p50", "p75"])], "n")


def hourly_listening_heatmap(plays: DataFrame) -> DataFrame:
    """Plays and listeners by UTC weekday (1 = Monday) and hour."""
    rows = with_play_time(plays).where(F.col("_ts").isNotNull())
    return rows.groupBy((F.weekday("_ts") + 1).alias("weekday"), F.hour("_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))


def mainstream_vs_niche(plays: DataFrame, threshold: int = 60, period: str = "week") -> DataFrame:
    """Plays at or above the popularity threshold against plays below it, per day, week, month or year."""
    rows = with_play_time(plays).where(F.col("play_date").isNotNull())
    p = F.col("track_popularity")
    agg = rows.groupBy(C.period_start("play_date", period).alias(f"{period}_start")).agg(
        F.count_if(p >= threshold).alias("mainstream_plays"),
        F.count_if(p < threshold).alias("niche_plays"))
    return agg.withColumn("mainstream_share", F.try_divide(
        F.col("mainstream_plays").cast("double"), F.col("mainstream_plays") + F.col("niche_plays")))


def popularity_over_time(plays: DataFrame, period: str = "week") -> DataFrame:
    """Minimum, exact interpolated quartiles, maximum and tier counts of play popularity per period."""
    rows = with_play_time(plays).where(F.col("play_date").isNotNull())
    tier = C.popularity_tier("track_popularity")
    agg = rows.groupBy(C.period_start("play_date", period).alias(f"{period}_start")).agg(
        F.min("track_popularity").alias("min_pop"),
        F.percentile("track_popularity", [0.25, 0.5, 0.75]).alias("_q"),
        F.max("track_popularity").alias("max_pop"),
        F.count_if(tier == "High").alias("high"),
        F.count_if(tier == "Medium").alias("medium"),
        F.count_if(tier == "Low").alias("low"),
        F.count_if(tier == "Unknown").alias("unknown"))
    return agg.select(f"{period}_start", "min_pop", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"), "max_pop", "high", "medium", "low", "unknown")


def most_played_tracks(plays: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most-played tracks across all listeners; ties by track id."""
    agg = plays.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"),
        F.max("track_name").alias("track_name"), F.max("lead_artist_name").alias("lead_artist_name"))
    top = agg.orderBy(F.desc("plays"), F.asc("track_id")).limit(k)
    w = Window.orderBy(F.desc("plays"), F.asc("track_id"))
    return top.select(F.row_number().over(w).alias("rank"), "track_id", "track_name", "lead_artist_name",
                      "plays", "listeners")


def top_artists_by_plays(plays: DataFrame, k: int = 10) -> DataFrame:
    """Each listener's ``k`` most-played lead artists; ties by artist id."""
    agg = plays.where(F.col("artist_id").isNotNull()).groupBy("user_id", "artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.max("lead_artist_name").alias("lead_artist_name"))
    w = Window.partitionBy("user_id").orderBy(F.desc("plays"), F.asc("artist_id"))
    ranked = agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "artist_id", "lead_artist_name", "plays")


def listener_daily_activity(plays: DataFrame) -> DataFrame:
    """Per listener and play day: plays, distinct tracks and artists, minutes, explicit plays."""
    rows = with_play_time(plays).where(F.col("play_date").isNotNull())
    return rows.groupBy("user_id", "play_date").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("track_id").alias("distinct_tracks"),
        F.count_distinct("artist_id").alias("distinct_artists"),
        _minutes().alias("minutes"),
        F.count_if(F.col("track_explicit")).alias("explicit_plays"))


def repeat_listening(plays: DataFrame, min_plays: int = 5) -> DataFrame:
    """Tracks each listener played at least ``min_plays`` times, with first and last play."""
    rows = with_play_time(plays).where(F.col("track_id").isNotNull())
    agg = rows.groupBy("user_id", "track_id").agg(
        F.max("track_name").alias("track_name"), F.count(F.lit(1)).alias("plays"),
        F.min("_ts").alias("first_played"), F.max("_ts").alias("last_played"))
    return agg.where(F.col("plays") >= min_plays).select(
        "user_id", "track_id", "track_name", "plays", "first_played", "last_played")


def play_delivery_delay(plays: DataFrame) -> DataFrame:
    """Plays and listeners by whole days between playing and first delivery."""
    rows = with_play_time(plays).where(F.col("play_date").isNotNull())
    return rows.groupBy(F.datediff("run_date", "play_date").alias("delay_days")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))


def listening_streaks(plays: DataFrame) -> DataFrame:
    """Maximal runs of consecutive play days per listener, with the plays in them.

    Plays are first counted per listener and day, so the window runs over at
    most one row per listener-day.
    """
    days = with_play_time(plays).where(F.col("play_date").isNotNull()).groupBy("user_id", "play_date").agg(
        F.count(F.lit(1)).alias("_plays"))
    w = Window.partitionBy("user_id").orderBy("play_date")
    grouped = days.withColumn("_grp", F.date_sub("play_date", F.row_number().over(w)))
    agg = grouped.groupBy("user_id", "_grp").agg(
        F.min("play_date").alias("streak_start"), F.max("play_date").alias("streak_end"),
        F.sum("_plays").alias("plays"))
    return agg.select("user_id", "streak_start", "streak_end",
                      (F.datediff("streak_end", "streak_start") + 1).cast("int").alias("days"),
                      F.col("plays").cast("bigint").alias("plays"))


def play_sessions(plays: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Listening sessions: a new one starts after more than ``gap_minutes`` without a play.

    Sessionisation runs inside (listener, UTC day) buckets; each bucket learns
    the last play and the last session start before it from a small
    per-listener-day table. No task ever holds a whole listener's history, so a
    very heavy listener does not become one straggler task.
    """
    gap = gap_minutes * 60
    rows = with_play_time(plays).where(F.col("_ts").isNotNull()).withColumn(
        "_sec", F.unix_micros("_ts").cast("double") / 1e6)
    bucket = ["user_id", "play_date"]
    per_day = rows.groupBy(*bucket).agg(F.max("_sec").alias("_last_sec"))
    wd = Window.partitionBy("user_id").orderBy("play_date")
    per_day = per_day.withColumn("_carry_sec", F.lag("_last_sec").over(wd))
    detail = rows.join(per_day.select(*bucket, "_carry_sec"), on=bucket)
    wb = Window.partitionBy(*bucket).orderBy("_sec")
    prev = F.coalesce(F.lag("_sec").over(wb), F.col("_carry_sec"))
    detail = detail.withColumn("_start", F.when(prev.isNull() | (F.col("_sec") - prev > gap), F.col("_sec")))
    run = Window.partitionBy(*bucket).orderBy("_sec").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    detail = detail.withColumn("_open", F.max("_start").over(run))
    starts = detail.groupBy(*bucket).agg(F.max("_start").alias("_day_last_start"))
    prior = Window.partitionBy("user_id").orderBy("play_date").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_carry_start", F.max("_day_last_start").over(prior))
    detail = detail.join(starts.select(*bucket, "_carry_start"), on=bucket)
    detail = detail.withColumn("_session", F.coalesce("_open", "_carry_start"))
    agg = detail.groupBy("user_id", "_session").agg(
        F.min("_ts").alias("session_start"), F.max("_ts").alias("session_end"),
        F.count(F.lit(1)).alias("plays"), F.count_distinct("track_id").alias("distinct_tracks"),
        _minutes().alias("minutes"))
    return agg.select("user_id", "session_start", "session_end", "plays", "distinct_tracks", "minutes")


def taste_evolution(plays: DataFrame, period: str = "week") -> DataFrame:
    """Per listener and day, week, month or year: distinct lead artists, new artists, Jaccard
    overlap with the previous active period and the change in mean popularity.

    Set overlaps are computed with joins on (listener, period, artist), never by
    collecting a listener's artists into one row.
    """
    start = f"{period}_start"
    rows = with_play_time(plays).where(F.col("play_date").isNotNull()).withColumn(
        start, C.period_start("play_date", period))
    periods = rows.groupBy("user_id", start).agg(F.avg("track_popularity").alias("avg_popularity"))
    ww = Window.partitionBy("user_id").orderBy(start)
    periods = periods.withColumns({"_prev_start": F.lag(start).over(ww),
                               "_prev_avg": F.lag("avg_popularity").over(ww)})
    ua = rows.where(F.col("artist_id").isNotNull()).select("user_id", start, "artist_id").distinct()
    wa = Window.partitionBy("user_id", "artist_id")
    ua = ua.withColumn("_new", F.col(start) == F.min(start).over(wa))
    nxt = periods.where(F.col("_prev_start").isNotNull()).select(
        "user_id", F.col("_prev_start").alias("_pw"), F.col(start).alias("_next"))
    shifted = (ua.join(nxt, on=[ua.user_id == nxt.user_id, ua[start] == nxt._pw])
               .select(ua.user_id, F.col("_next").alias(start), ua.artist_id, F.lit(True).alias("_in_prev")))
    both = (ua.withColumn("_in_cur", F.lit(True)).drop("_new").alias("a")
            .join(shifted, on=["user_id", start, "artist_id"], how="full"))
    counts = both.groupBy("user_id", start).agg(
        F.count_if(F.col("_in_cur")).alias("_a"), F.count_if(F.col("_in_prev")).alias("_p"),
        F.count_if(F.col("_in_cur") & F.col("_in_prev")).alias("_i"))
    news = ua.groupBy("user_id", start).agg(F.count_if("_new").alias("new_artists"))
    out = periods.join(counts, on=["user_id", start], how="left").join(
        news, on=["user_id", start], how="left")
    a = F.coalesce(F.col("_a"), F.lit(0))
    p = F.coalesce(F.col("_p"), F.lit(0))
    i = F.coalesce(F.col("_i"), F.lit(0))
    union = a + p - i
    jac = F.when(F.col("_prev_start").isNotNull() & (union > 0), i.cast("double") / union)
    return out.select(
        "user_id", start, a.cast("bigint").alias("distinct_artists"),
        F.coalesce(F.col("new_artists"), F.lit(0)).cast("bigint").alias("new_artists"),
        jac.alias("jaccard_prev"), "avg_popularity",
        (F.col("avg_popularity") - F.col("_prev_avg")).alias("popularity_change"))


def taste_shift_periods(plays: DataFrame, periods: tuple[str, ...] = ("day", "month", "year")) -> DataFrame:
    """How listening shifts from period to period, for several lengths of period.

    Plays, listeners, mainstream share and popularity quartiles of each period,
    with the mean over its listeners of the artists new to them and of the
    overlap with their previous active period.
    """
    rows = with_play_time(plays).where(F.col("play_date").isNotNull())

    def shifts(period: str) -> DataFrame:
        start = f"{period}_start"
        volume = rows.groupBy(C.period_start("play_date", period).alias(start)).agg(
            F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
        taste = taste_evolution(plays, period).groupBy(start).agg(
            F.avg("new_artists").alias("avg_new_artists"), F.avg("jaccard_prev").alias("avg_overlap"))
        return (volume.join(mainstream_vs_niche(plays, period=period), start)
                .join(popularity_over_time(plays, period), start).join(taste, start)
                .select(F.lit(period).alias("period"), F.col(start).alias("period_start"), "plays", "listeners",
                        "mainstream_share", "p25", "p50", "p75", "avg_new_artists", "avg_overlap"))

    return reduce(DataFrame.unionByName, map(shifts, periods))


def yearly_recap(plays: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Each listener's year: volume, favourites, new artists, busiest day and longest streak.

    ``artist_genres`` is as in ``listener_genre_profile``. Plays are counted once
    per listener, year and track, artist, genre or day; everything else follows
    from these counts. Favourites with equal plays go to the smaller text.
    """
    rows = (with_play_time(plays).where(F.col("play_date").isNotNull())
            .join(artist_genres, on="artist_id", how="left"))
    values = {"track": F.col("track_id"), "artist": F.col("artist_id"), "genre": C.primary_genre("_genres"),
              "day": F.col("play_date").cast("string")}
    facts = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in values.items()])
    counted = (rows.select("user_id", F.year("play_date").alias("year"), "track_duration_ms", F.explode(facts).alias("_f"))
               .select("user_id", "year", "track_duration_ms", "_f.kind", "_f.value").where(F.col("value").isNotNull())
               .groupBy("user_id", "year", "kind", "value")
               .agg(F.count(F.lit(1)).alias("plays"), F.sum("track_duration_ms").alias("_ms")))
    of = lambda kind, value: F.when(F.col("kind") == kind, value)
    ever = Window.partitionBy("user_id", "kind", "value")
    in_order = Window.partitionBy("user_id", "year", "kind").orderBy("value")
    run = Window.partitionBy("user_id", "year", "kind", "_run")
    counted = (counted.withColumn("_new", F.col("year") == F.min("year").over(ever))
               .withColumn("_run", F.date_sub(of("day", F.to_date("value")), F.row_number().over(in_order)))
               .withColumn("_streak", F.count(F.lit(1)).over(run)))
    top = lambda kind: F.min(of(kind, F.struct((-F.col("plays")).alias("n"), "value")))["value"]
    return counted.groupBy("user_id", "year").agg(
        F.sum(of("day", F.col("plays"))).alias("plays"),
        (F.coalesce(F.sum(of("day", F.col("_ms"))), F.lit(0)) / F.lit(60000.0)).alias("minutes"),
        F.count_if(F.col("kind") == "track").alias("distinct_tracks"),
        F.count_if(F.col("kind") == "artist").alias("distinct_artists"),
        F.count_if((F.col("kind") == "artist") & F.col("_new")).alias("new_artists"),
        top("track").alias("top_track_id"), top("artist").alias("top_artist_id"), top("genre").alias("top_genre"),
        F.to_date(top("day")).alias("busiest_day"),
        F.max(of("day", F.col("_streak"))).cast("int").alias("longest_streak"))


def listener_genre_profile(plays: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Each listener's plays per primary genre of the lead artist, with shares.

    ``artist_genres`` holds one row per artist (``artist_id``, ``_genres``):
    the latest known genres. Unknown artists count under 'Unknown'.
    """
    rows = plays.join(artist_genres, on="artist_id", how="left")
    genre = C.genre_clean(C.primary_genre("_genres"))
    per = rows.groupBy("user_id", genre.alias("genre")).agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("user_id")
    return per.withColumn("share", F.col("plays") / F.sum("plays").over(w))


def artist_reach(records: DataFrame, plays: DataFrame) -> DataFrame:
    """Per artist: deduplicated plays and listeners who played, ranked or follow it.

    Two-stage aggregation: first per (artist, kind, listener), then per artist,
    so a hot artist is combined map-side at both stages.
    """
    p = plays.where(F.col("artist_id").isNotNull()).select(
        "artist_id", "user_id", F.lit("P").alias("_k"), F.col("lead_artist_name").alias("_name"))
    a = records.where(F.col("source").isin(list(ARTIST_FEEDS)) & F.col("artist_id").isNotNull()).select(
        "artist_id", "user_id",
        F.when(F.col("source") == TOP_ARTISTS, F.lit("T")).otherwise(F.lit("F")).alias("_k"),
        F.col("artist_name").alias("_name"))
    per_user = p.unionByName(a).groupBy("artist_id", "_k", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_name").alias("_name"))
    k = F.col("_k")
    agg = per_user.groupBy("artist_id").agg(
        F.max(F.when(k != "P", F.col("_name"))).alias("_artist_name"),
        F.max(F.when(k == "P", F.col("_name"))).alias("_lead_name"),
        F.sum(F.when(k == "P", F.col("_n"))).alias("_plays"),
        F.count_if(k == "P").alias("listeners_played"),
        F.count_if(k == "T").alias("listeners_top"),
        F.count_if(k == "F").alias("listeners_following"))
    return agg.select(
        "artist_id", F.coalesce("_artist_name", "_lead_name").alias("artist_name"),
        F.coalesce(F.col("_plays"), F.lit(0)).cast("bigint").alias("plays"),
        "listeners_played", "listeners_top", "listeners_following")


def fetch_saturation_report(records: DataFrame, window: int = 50) -> DataFrame:
    """Per listener fetch day: plays delivered, new and re-delivered, and whether the
    ``window``-play fetch was full of new plays (so some plays were lost).

    Shuffles once on the play key; the per-day aggregate and the first-delivery
    window reuse that partitioning.
    """
    keyed = with_play_key(records.where(F.col("source") == PLAYS)).repartition(*PLAY_KEY)
    per_day = keyed.groupBy(*PLAY_KEY, "run_date").agg(F.count(F.lit(1)).alias("_c"))
    first = F.min("run_date").over(Window.partitionBy(*PLAY_KEY))
    per_day = per_day.withColumn("_new", F.col("run_date") == first)
    agg = per_day.groupBy("user_id", "run_date").agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if("_new").alias("new_plays"))
    return agg.select(
        "user_id", "run_date", "delivered", "new_plays",
        (F.col("delivered") - F.col("new_plays")).alias("redelivered"),
        ((F.col("delivered") >= window) & (F.col("new_plays") == F.col("delivered"))).alias("saturated"))


