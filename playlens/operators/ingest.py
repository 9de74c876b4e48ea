"""Decoding fetched service responses into raw feed records.

``responses`` is a table of already-fetched pages:
``(user_id, run_ts, endpoint, page_no, status, body)``. A fetch is one
``(user_id, run_ts)``. Its few pages are brought together once. Every step after that is a
projection, an explode or a small per-fetch window, so fetches of many listeners decode in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions import columns as C
from playlens.schemas import (
    ENDPOINT_FOLLOWING, ENDPOINT_PLAYS, ENDPOINT_PROFILE, ENDPOINT_TOP_ARTISTS,
    ENDPOINT_TOP_TRACKS, FEED_FILE_NAMES, FOLLOWED, FOLLOWING_BODY, PLAYS, PLAYS_BODY, PROFILE,
    PROFILE_BODY, RAW_FIELDS, TOP_ARTISTS, TOP_ARTISTS_BODY, TOP_TRACKS, TOP_TRACKS_BODY,
)

FETCH = ["user_id", "run_ts"]
ITEMS_PER_PAGE = 50
MAX_FOLLOWING_PAGES = 3


def clean_responses(responses: DataFrame) -> DataFrame:
    """One copy per (fetch, endpoint, page) with an ``ok`` flag.

    A response succeeded when its status is 200 and its body is valid JSON.
    Copies landed twice count once; if copies of a page disagree, a
    successful one is kept. The pages of a fetch end up in one task, so later steps shuffle none of them.
    """
    ok = (F.col("status") == 200) & C.parse_json("body").isNotNull()
    best = responses.withColumn("ok", ok).repartition(*FETCH).groupBy(*FETCH, "endpoint", "page_no").agg(
        F.max(F.struct("ok", "status", "body")).alias("_b"))
    return best.select(*FETCH, "endpoint", "page_no", F.col("_b.ok").alias("ok"),
                       F.col("_b.status").alias("status"), F.col("_b.body").alias("body"))


def _profile() -> Column:
    """Aggregate over a fetch: its country and follower total, NULL when the profile response is missing or failed."""
    body = F.from_json("body", PROFILE_BODY)
    return F.max(F.when((F.col("endpoint") == ENDPOINT_PROFILE) & F.col("ok"), F.struct(
        body.getField("country").alias("country"), body.getField("followers").getField("total").alias("followers"))))


def _core_responses() -> Column:
    """Aggregate over a fetch: how many of its plays and top-tracks responses succeeded."""
    return F.count_if(F.col("endpoint").isin(ENDPOINT_PLAYS, ENDPOINT_TOP_TRACKS) & (F.col("page_no") == 1) & F.col("ok"))


def decode_profiles(clean: DataFrame) -> DataFrame:
    """Country and follower total per fetch, NULL (and ``profile_ok`` false) when the
    profile response is missing or failed."""
    return clean.groupBy(*FETCH).agg(_profile().alias("_p")).select(
        *FETCH, F.col("_p.country").alias("user_country"), F.col("_p.followers").alias("user_followers"),
        F.col("_p").isNotNull().alias("profile_ok"))


def _first_page_items(clean: DataFrame, endpoint: str, schema, keep: Sequence[str] = ()) -> DataFrame:
    """The first ``ITEMS_PER_PAGE`` items of a successful first page, with their position and the columns ``keep``."""
    page = clean.where((F.col("endpoint") == endpoint) & (F.col("page_no") == 1) & F.col("ok"))
    parsed = page.select(*FETCH, *keep, F.from_json("body", schema).getField("items").alias("_items"))
    return parsed.select(*FETCH, *keep, F.posexplode("_items").alias("_pos", "_item")).where(
        F.col("_pos") < ITEMS_PER_PAGE)


def followed_artists_chain(clean: DataFrame, max_pages: int = MAX_FOLLOWING_PAGES, keep: Sequence[str] = ()) -> DataFrame:
    """Walk each fetch's followed-artist pages by cursor and list the artists.

    The chain starts at page 1 and continues to page k+1 only while k is
    below ``max_pages`` and page k's ``next`` link carries an ``after=``
    cursor. If any page of the chain failed, the fetch yields nothing. Uses a
    window per fetch, whose pages are few. Columns ``keep`` of the pages are carried along.
    """
    pages = clean.where(F.col("endpoint") == ENDPOINT_FOLLOWING).withColumn(
        "_body", F.when(F.col("ok"), F.from_json("body", FOLLOWING_BODY)))
    cont = (F.col("ok") & C.next_cursor(F.col("_body.artists.next")).isNotNull()).cast("int")
    w = Window.partitionBy(*FETCH).orderBy("page_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    pages = pages.withColumn("_cont", cont).withColumn(
        "_cont_before", F.coalesce(F.sum("_cont").over(before), F.lit(0)))
    # Page k is in the chain when pages 1..k-1 are all present and continue.
    kept = pages.where((F.col("page_no") >= 1) & (F.col("page_no") <= max_pages)
                       & (F.col("_cont_before") == F.col("page_no") - 1))
    kept = kept.withColumn("_items", F.col("_body.artists.items")).withColumn(
        "_n", F.least(F.coalesce(F.array_size("_items"), F.lit(0)), F.lit(ITEMS_PER_PAGE)))
    fw = Window.partitionBy(*FETCH)
    kept = kept.withColumn("_chain_ok", F.min(F.col("ok").cast("int")).over(fw) == 1).withColumn(
        "_offset", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    items = kept.where("_chain_ok").select(
        *FETCH, *keep, "page_no", "_offset", F.posexplode("_items").alias("_pos", "_a")).where(
        F.col("_pos") < ITEMS_PER_PAGE)
    return items.select(
        *FETCH, *keep, "page_no", (F.col("_offset") + F.col("_pos") + 1).cast("int").alias("position"),
        *_artist_columns("_a"))


def _artist_columns(a: str) -> list[Column]:
    art = F.col(a)
    return [
        art.getField("id").alias("artist_id"),
        art.getField("name").alias("artist_name"),
        art.getField("popularity").alias("artist_popularity"),
        art.getField("followers").getField("total").alias("artist_followers"),
        F.coalesce(art.getField("genres"), F.array().cast("array<string>")).alias("artist_genres"),
    ]


def _track_columns(t: Column) -> dict[str, Column]:
    artists = t.getField("artists")
    lead = C.lead_artist(artists)
    album = t.getField("album")
    return {
        "track_id": t.getField("id"),
        "track_name": t.getField("name"),
        "artist_name": C.artist_credit(artists),
        "artist_id": lead.getField("id"),
        "album_name": album.getField("name"),
        "album_id": album.getField("id"),
        "release_date": album.getField("release_date"),
        "track_popularity": t.getField("popularity"),
        "track_duration_ms": t.getField("duration_ms"),
        "track_explicit": t.getField("explicit"),
        "available_markets": F.coalesce(t.getField("available_markets"), F.array().cast("array<string>")),
        "lead_artist_name": lead.getField("name"),
    }


def _to_raw(df: DataFrame, values: dict[str, Column], keep_fetch: bool = False) -> DataFrame:
    """Project to the raw record: given values, NULL elsewhere; with ``run_ts`` on request."""
    cols = []
    for name, dtype in RAW_FIELDS:
        c = values.get(name)
        cols.append((c if c is not None else F.lit(None)).cast(dtype).alias(name))
    return df.select(*cols, *(["run_ts"] if keep_fetch else []))


def _common(source: str) -> dict[str, Column]:
    return {
        "source": F.lit(source),
        "user_country": F.col("user_country"),
        "user_followers": F.col("user_followers"),
        "user_id": F.col("user_id"),
        "run_date": F.to_date("run_ts"),
    }


def fetch_status(clean: DataFrame) -> DataFrame:
    """Per fetch: ``ok`` when both the plays and the top-tracks responses succeeded."""
    return clean.groupBy(*FETCH).agg((_core_responses() == 2).alias("ok"))


def complete_fetches(clean: DataFrame) -> DataFrame:
    """The pages of fetches whose plays and top-tracks responses succeeded, each with the fetch's profile."""
    fetch = Window.partitionBy(*FETCH)
    pages = clean.where(F.col("user_id").isNotNull() & F.col("run_ts").isNotNull()).withColumns(
        {"_core": _core_responses().over(fetch), "_p": _profile().over(fetch)})
    return pages.where("_core = 2").select(
        *clean.columns, F.col("_p.country").alias("user_country"), F.col("_p.followers").alias("user_followers"))


def flatten_responses(responses: DataFrame, max_pages: int = MAX_FOLLOWING_PAGES) -> DataFrame:
    """Flatten a batch of fetched responses into raw feed records.

    Fetches whose plays or top-track response failed yield nothing. Each row
    gets its fetch's profile (country and followers), NULL when that failed.
    """
    return flatten_clean(clean_responses(responses), max_pages)


def flatten_clean(clean: DataFrame, max_pages: int = MAX_FOLLOWING_PAGES, keep_fetch: bool = False) -> DataFrame:
    """``flatten_responses`` over responses already passed through ``clean_responses``.

    ``keep_fetch`` adds ``run_ts``, which tells apart several fetches of one day.
    """
    pages, profile = complete_fetches(clean), ["user_country", "user_followers"]

    plays = _first_page_items(pages, ENDPOINT_PLAYS, PLAYS_BODY, profile)
    track = F.col("_item.track")
    plays = _to_raw(plays, {**_common(PLAYS), **_track_columns(track),
                            "played_at": F.col("_item.played_at")}, keep_fetch)

    tops = _first_page_items(pages, ENDPOINT_TOP_TRACKS, TOP_TRACKS_BODY, profile)
    tops = _to_raw(tops, {**_common(TOP_TRACKS), **_track_columns(F.col("_item")),
                          "snapshot_ts": C.snapshot_stamp("run_ts")}, keep_fetch)

    def artist_rows(df: DataFrame, source: str, a: str) -> DataFrame:
        art = F.col(a)
        return _to_raw(df, {
            **_common(source),
            "snapshot_ts": C.snapshot_stamp("run_ts"),
            "artist_id": art.getField("id"),
            "artist_name": art.getField("name"),
            "artist_popularity": art.getField("popularity"),
            "artist_followers": art.getField("followers").getField("total"),
            "artist_genres": F.coalesce(art.getField("genres"), F.array().cast("array<string>")),
        }, keep_fetch)

    top_artists = artist_rows(_first_page_items(pages, ENDPOINT_TOP_ARTISTS, TOP_ARTISTS_BODY, profile), TOP_ARTISTS, "_item")
    chain = followed_artists_chain(pages, max_pages, profile)
    chain = chain.select(*FETCH, *profile, "position", F.struct(
        F.col("artist_id").alias("id"), F.col("artist_name").alias("name"),
        F.col("artist_popularity").alias("popularity"),
        F.struct(F.col("artist_followers").alias("total")).alias("followers"),
        F.col("artist_genres").alias("genres")).alias("_a"))
    followed = artist_rows(chain, FOLLOWED, "_a")
    return plays.unionByName(tops).unionByName(top_artists).unionByName(followed)


def profile_records(responses: DataFrame) -> DataFrame:
    """One ``user_profile`` record per fetch, the record type the profile view reads."""
    profiles = decode_profiles(clean_responses(responses))
    return _to_raw(profiles, {**_common(PROFILE), "snapshot_ts": C.snapshot_stamp("run_ts")})


def ingest_manifest(responses: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Per fetch: rows per feed, the landing keys of non-empty feeds, and ``ok``.

    ``raw`` is the batch's flattened records with ``run_ts`` (computed when not given). Keys
    are listed in the order plays, top tracks, top artists, followed artists.
    """
    clean = clean_responses(responses)
    return manifest_from_clean(clean, flatten_clean(clean, keep_fetch=True) if raw is None else raw)


def manifest_from_clean(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """``ingest_manifest`` over cleaned responses and their flattened records."""
    counts = raw.groupBy(*FETCH).agg(*[
        F.count_if(F.col("source") == s).alias(n) for s, n in [
            (PLAYS, "recent_count"), (TOP_TRACKS, "top_tracks_count"),
            (TOP_ARTISTS, "top_artists_count"), (FOLLOWED, "followed_artists_count")]])
    base = fetch_status(clean).withColumn("run_date", F.to_date("run_ts"))
    out = base.join(counts, on=FETCH, how="left")
    feeds = [(PLAYS, "recent_count"), (TOP_TRACKS, "top_tracks_count"),
             (TOP_ARTISTS, "top_artists_count"), (FOLLOWED, "followed_artists_count")]
    filled = {n: F.coalesce(F.col(n), F.lit(0)).cast("bigint") for _, n in feeds}
    keys = F.array_compact(F.array(*[
        F.when(filled[n] > 0, C.landing_key(F.col("run_date"), F.lit(FEED_FILE_NAMES[s]), F.col("user_id")))
        for s, n in feeds]))
    return out.select("user_id", "run_ts", "run_date", *[filled[n].alias(n) for _, n in feeds],
                      keys.alias("keys"), "ok")
