"""Scalar Column expressions.

Every function returns a native Spark ``Column``; nothing here runs Python per
row. Instants are read as UTC, so callers run in a UTC session
(``playlens.session.build_session`` sets it).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "ISO_INSTANT_PATTERN", "RELEASE_DATE_PATTERN", "POPULARITY_TIERS", "RELEASE_DECADES",
    "as_col", "parse_instant", "utc_date", "event_instant", "event_date", "derive_region",
    "duration_minutes", "parsed_release_date", "release_year", "popularity_tier",
    "primary_genre", "genre_count", "release_decade", "genre_clean", "artist_credit",
    "lead_artist", "next_cursor", "snapshot_stamp", "landing_key", "rounded_mean",
    "week_start", "year_of",
]

# An ISO-8601 instant: date, 'T', time to the second, optional fraction and a
# zone that is either 'Z' or a numeric offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

# Release dates the service writes: YYYY, YYYY-MM or YYYY-MM-DD.
RELEASE_DATE_PATTERN = r"^\d{4}(-\d{2}(-\d{2})?)?$"

# Popularity tiers, highest first: (lower bound, name). Anything below the last
# bound, or NULL, is "Unknown".
POPULARITY_TIERS = ((80, "High"), (60, "Medium"), (40, "Low"))
UNKNOWN_TIER = "Unknown"

# Release decades, newest first: (first year, label). Earlier years are "Pre-1980s".
RELEASE_DECADES = ((2020, "2020s"), (2010, "2010s"), (2000, "2000s"), (1990, "1990s"), (1980, "1980s"))
EARLIEST_DECADE = "Pre-1980s"

MIN_RELEASE_YEAR = 1900


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text) -> Column:
    """Timestamp of an ISO-8601 instant written as text; NULL for anything else."""
    t = as_col(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), t.try_cast("timestamp"))


def utc_date(text) -> Column:
    """UTC calendar date of an ISO-8601 instant; NULL if the text is not one."""
    return F.to_date(parse_instant(text))


def event_instant(played_at="played_at", snapshot_ts="snapshot_ts") -> Column:
    """Instant of the first non-NULL of the play time and the snapshot time."""
    return parse_instant(F.coalesce(as_col(played_at), as_col(snapshot_ts)))


def event_date(played_at="played_at", snapshot_ts="snapshot_ts") -> Column:
    """``dt``: UTC date of the play, else of the snapshot. No fallback when the
    first non-NULL text does not parse."""
    return F.to_date(event_instant(played_at, snapshot_ts))


def derive_region(country="user_country", markets="available_markets") -> Column:
    """Listener country, else the track's first market, else NULL."""
    return F.coalesce(as_col(country), F.try_element_at(as_col(markets), F.lit(1)))


def duration_minutes(ms="track_duration_ms") -> Column:
    return as_col(ms).cast("double") / F.lit(60000.0)


def parsed_release_date(text="release_date") -> Column:
    """The release date as a real calendar date, or NULL.

    Accepts YYYY, YYYY-MM and YYYY-MM-DD (a partial date is read as its first
    day). Impossible days and year 0000 give NULL.
    """
    t = as_col(text)
    padded = (F.when(F.length(t) == 4, F.concat(t, F.lit("-01-01")))
              .when(F.length(t) == 7, F.concat(t, F.lit("-01")))
              .otherwise(t))
    d = F.try_to_date(padded, "yyyy-MM-dd")
    return F.when(t.rlike(RELEASE_DATE_PATTERN) & (F.substring(t, 1, 4) != "0000"), d)


def year_of(as_of) -> int:
    if isinstance(as_of, (_dt.date, _dt.datetime)):
        return as_of.year
    return int(str(as_of)[:4])


def release_year(text="release_date", as_of="2024-12-31", lo: int | None = MIN_RELEASE_YEAR) -> Column:
    """Year of a real release date lying in ``lo``..year(``as_of``); else NULL."""
    y = F.year(parsed_release_date(text))
    ok = y <= F.lit(year_of(as_of))
    if lo is not None:
        ok = ok & (y >= F.lit(lo))
    return F.when(ok, y).cast("int")


def popularity_tier(score="track_popularity") -> Column:
    s = as_col(score)
    expr = None
    for bound, name in POPULARITY_TIERS:
        expr = F.when(s >= bound, F.lit(name)) if expr is None else expr.when(s >= bound, F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN_TIER))


def primary_genre(genres="artist_genres") -> Column:
    return F.try_element_at(as_col(genres), F.lit(1))


def genre_count(genres="artist_genres", missing: int | None = -1) -> Column:
    """List length; 0 when empty; ``missing`` when the list is NULL."""
    n = F.array_size(as_col(genres))
    if missing is not None:
        n = F.coalesce(n, F.lit(missing))
    return n.cast("int")


def release_decade(year="release_year") -> Column:
    y = as_col(year)
    expr = None
    for first, label in RELEASE_DECADES:
        expr = F.when(y >= first, F.lit(label)) if expr is None else expr.when(y >= first, F.lit(label))
    return expr.otherwise(F.lit(EARLIEST_DECADE))


def genre_clean(genre="primary_genre") -> Column:
    return F.coalesce(as_col(genre), F.lit(UNKNOWN_TIER))


def artist_credit(artists) -> Column:
    """All credited names joined by ', ' (NULL names skipped); '' when none."""
    return F.coalesce(F.array_join(as_col(artists).getField("name"), ", "), F.lit(""))


def lead_artist(artists) -> Column:
    """The first credit (a struct of id and name), NULL when there is none."""
    return F.try_element_at(as_col(artists), F.lit(1))


def parse_json(text) -> Column:
    """The text as VARIANT, NULL unless all of it is one JSON value.

    The parser alone ignores what follows the first value; inside an array and
    inside an object, such a rest is an error.
    """
    value = F.col(text) if isinstance(text, str) else text
    whole = (F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}"))).isNotNull())
    return F.when(whole, F.try_parse_json(value))


def next_cursor(url) -> Column:
    """Text between 'after=' and the next '&' (or the end); NULL when absent or empty."""
    v = F.regexp_extract(as_col(url), r"after=([^&]*)", 1)
    return F.when(v != "", v)


def snapshot_stamp(ts) -> Column:
    """UTC time to whole seconds with a 'Z' suffix."""
    return F.date_format(as_col(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def landing_key(run_date, feed, user_id) -> Column:
    """raw/YYYY/MM/DD/{feed}_{YYYY-MM-DD}_{user_id}.jsonl"""
    d = as_col(run_date)
    return F.format_string(
        "raw/%s/%s_%s_%s.jsonl",
        F.date_format(d, "yyyy/MM/dd"), as_col(feed), F.date_format(d, "yyyy-MM-dd"),
        as_col(user_id).cast("string"))


def rounded_mean(total: str, count: str, divisor: int = 1, digits: int = 2) -> Column:
    """Mean ``total / (count * divisor)`` rounded half away from zero, exactly.

    ``total`` names an integer sum column and ``count`` the number of summed
    values; use it in a projection after the aggregate. The arithmetic is
    integral (decimal(38,0) with SQL ``div``), so a mean lying exactly on a
    half-way point rounds away from zero, which floating-point rounding of
    ``avg`` does not guarantee. NULL when ``count`` is 0.
    """
    scale = 10 ** digits
    s = f"cast(`{total}` as decimal(38,0))"
    n = f"(cast(`{count}` as decimal(38,0)) * {int(divisor)})"
    mag = f"((abs({s}) * {2 * scale} + {n}) div ({n} * 2))"
    return F.expr(
        f"case when `{count}` > 0 then cast(case when {s} < 0 then -{mag} else {mag} end as double) "
        f"/ {float(scale)} end")


def period_start(date, period: str) -> Column:
    """First day of the date's day, week (Monday), month or year."""
    return as_col(date) if period == "day" else F.trunc(as_col(date), period)


def week_start(date) -> Column:
    """Monday on or before the date."""
    return period_start(date, "week")
