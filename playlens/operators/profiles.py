"""Listener profile history: a versioned (type-2) table of each listener's country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ["user_id", "user_country", "valid_from", "valid_to", "is_current",
                   "followers_first", "followers_last"]


def daily_profiles(records: DataFrame) -> DataFrame:
    """One known profile per listener and fetch day: (user_id, run_date, user_country, user_followers).

    A day is known when some row carries a follower count; when rows of the
    day disagree the greatest follower count (then country) wins.
    """
    known = F.when(F.col("user_followers").isNotNull(), F.struct("user_followers", "user_country"))
    days = records.groupBy("user_id", "run_date").agg(F.max(known).alias("_p"))
    return days.where(F.col("_p").isNotNull()).select(
        "user_id", "run_date", F.col("_p.user_country").alias("user_country"),
        F.col("_p.user_followers").alias("user_followers"))


def profile_versions(days: DataFrame) -> DataFrame:
    """Versions from known profile days: consecutive days with the same country form one.

    The window runs over one row per listener-day. NULL country is a value of
    its own.
    """
    w = Window.partitionBy("user_id").orderBy("run_date")
    changed = ~F.lag("user_country").over(w).eqNullSafe(F.col("user_country"))
    marked = days.withColumn("_chg", F.when(F.lag("run_date").over(w).isNull() | changed, 1).otherwise(0))
    marked = marked.withColumn("_ver", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ver = marked.groupBy("user_id", "_ver").agg(
        F.min("run_date").alias("valid_from"),
        F.min_by("user_followers", "run_date").alias("followers_first"),
        F.max_by("user_followers", "run_date").alias("followers_last"),
        F.max_by("user_country", "run_date").alias("user_country"))
    wv = Window.partitionBy("user_id").orderBy("valid_from")
    ver = ver.withColumn("valid_to", F.lead("valid_from").over(wv))
    return ver.withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS)


def merge_profile_days(known: DataFrame, delivered: DataFrame) -> DataFrame:
    """Known profile days after a delivery; a day known from both keeps its greatest profile."""
    return known.unionByName(delivered).groupBy("user_id", "run_date").agg(
        F.max(F.struct("user_followers", "user_country")).alias("_p")).select(
        "user_id", "run_date", "_p.user_country", "_p.user_followers")


def merge_profile_history(history: DataFrame, known: DataFrame, delivered: DataFrame) -> DataFrame:
    """Bring the versions up to date with delivered profile days.

    ``known`` holds all known days, the delivered ones included. Only listeners
    with a delivered day are rebuilt, so days may come late, again or in any
    order; the versions of all others stay as they are.
    """
    touched = delivered.select("user_id").distinct()
    return history.join(touched, "user_id", "left_anti").unionByName(
        profile_versions(known.join(touched, "user_id", "left_semi")))
