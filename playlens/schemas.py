"""Schemas of the raw record, the processed record and the fetched responses."""

from __future__ import annotations

from pyspark.sql import types as T

FEED_TAGS = (
    "recently_played",
    "top_tracks_medium_term",
    "top_artists_medium_term",
    "followed_artists",
)
PLAYS = "recently_played"
TOP_TRACKS = "top_tracks_medium_term"
TOP_ARTISTS = "top_artists_medium_term"
FOLLOWED = "followed_artists"
PROFILE = "user_profile"
TRACK_FEEDS = (PLAYS, TOP_TRACKS)
ARTIST_FEEDS = (TOP_ARTISTS, FOLLOWED)

# Landing-file feed names: the tag without the "_medium_term" suffix.
FEED_FILE_NAMES = {
    PLAYS: "recently_played",
    TOP_TRACKS: "top_tracks",
    TOP_ARTISTS: "top_artists",
    FOLLOWED: "followed_artists",
}

_S = T.StringType()
_L = T.LongType()
_B = T.BooleanType()
_AS = T.ArrayType(T.StringType())

RAW_FIELDS = [
    ("source", _S),
    ("played_at", _S),
    ("snapshot_ts", _S),
    ("track_id", _S),
    ("track_name", _S),
    ("artist_name", _S),
    ("artist_id", _S),
    ("album_name", _S),
    ("album_id", _S),
    ("release_date", _S),
    ("track_popularity", _L),
    ("track_duration_ms", _L),
    ("track_explicit", _B),
    ("available_markets", _AS),
    ("user_country", _S),
    ("user_followers", _L),
    ("artist_popularity", _L),
    ("artist_followers", _L),
    ("artist_genres", _AS),
    ("user_id", _L),
    ("run_date", T.DateType()),
    ("lead_artist_name", _S),
]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

# Keys a landed NDJSON object may carry: the raw columns except run_date,
# which lives in the file's folder path.
LANDED_FIELDS = [(n, t) for n, t in RAW_FIELDS if n != "run_date"]

DERIVED_FIELDS = [
    ("dt", T.DateType()),
    ("region", _S),
    ("track_duration_minutes", T.DoubleType()),
    ("release_year", T.IntegerType()),
    ("is_explicit", _B),
    ("popularity_tier", _S),
    ("primary_genre", _S),
    ("genre_count", T.IntegerType()),
]
PROCESSED_FIELDS = [(n, t) for n, t in RAW_FIELDS if n != "available_markets"] + DERIVED_FIELDS
PROCESSED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PROCESSED_FIELDS])
PROCESSED_COLUMNS = [n for n, _ in PROCESSED_FIELDS]
PARTITION_KEYS = ("dt", "source", "region")

# Response bodies. Only the fields that reach the data or steer paging.
TRACK_SCHEMA = T.StructType([
    T.StructField("id", _S),
    T.StructField("name", _S),
    T.StructField("popularity", _L),
    T.StructField("duration_ms", _L),
    T.StructField("explicit", _B),
    T.StructField("available_markets", _AS),
    T.StructField("artists", T.ArrayType(T.StructType([
        T.StructField("id", _S), T.StructField("name", _S)]))),
    T.StructField("album", T.StructType([
        T.StructField("id", _S), T.StructField("name", _S), T.StructField("release_date", _S)])),
])
ARTIST_SCHEMA = T.StructType([
    T.StructField("id", _S),
    T.StructField("name", _S),
    T.StructField("popularity", _L),
    T.StructField("followers", T.StructType([T.StructField("total", _L)])),
    T.StructField("genres", _AS),
])
PLAYS_BODY = T.StructType([
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("played_at", _S), T.StructField("track", TRACK_SCHEMA)]))),
])
TOP_TRACKS_BODY = T.StructType([T.StructField("items", T.ArrayType(TRACK_SCHEMA))])
TOP_ARTISTS_BODY = T.StructType([T.StructField("items", T.ArrayType(ARTIST_SCHEMA))])
FOLLOWING_BODY = T.StructType([
    T.StructField("artists", T.StructType([
        T.StructField("items", T.ArrayType(ARTIST_SCHEMA)),
        T.StructField("next", _S),
    ])),
])
PROFILE_BODY = T.StructType([
    T.StructField("country", _S),
    T.StructField("followers", T.StructType([T.StructField("total", _L)])),
])

# Service endpoints of the daily fetch.
ENDPOINT_PLAYS = "/me/player/recently-played"
ENDPOINT_TOP_TRACKS = "/me/top/tracks"
ENDPOINT_TOP_ARTISTS = "/me/top/artists"
ENDPOINT_FOLLOWING = "/me/following"
ENDPOINT_PROFILE = "/me"
