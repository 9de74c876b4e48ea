"""Listening by the genre that an artist had at the time, not the one of today."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions import columns as C


def genre_periods(listings: DataFrame) -> DataFrame:
    """(artist_id, genre, since, until): the first listed genre of each artist, and when it held.

    A listing holds from its day until the next one that knows the artist's genres. An empty list
    counts as known, a NULL one does not.
    """
    known = (listings.where(F.col("artist_genres").isNotNull()).groupBy("artist_id", "listed_on")
             .agg(F.min("artist_genres").alias("artist_genres")))
    next_listing = F.lead("listed_on").over(Window.partitionBy("artist_id").orderBy("listed_on"))
    return known.select("artist_id", C.genre_clean(C.primary_genre()).alias("genre"),
                        F.col("listed_on").alias("since"), next_listing.alias("until"))


def monthly_genre_shares(plays: DataFrame, listings: DataFrame) -> DataFrame:
    """Per month and genre: plays, listeners, artists and the share of the month's plays.

    ``plays`` has (user_id, month, artist_id, plays), where repeated rows are copies. Artists without
    a genre on the first of the month count as Unknown.
    """
    plays = plays.groupBy("user_id", "month", "artist_id").agg(F.max("plays").alias("plays"))
    periods = genre_periods(listings).withColumnRenamed("artist_id", "listed_artist")
    # Each play meets one period at most, so the join adds no rows.
    at_the_time = ((F.col("artist_id") == F.col("listed_artist")) & (F.col("month") >= F.col("since"))
                   & (F.col("until").isNull() | (F.col("month") < F.col("until"))))
    counted = (plays.join(periods, at_the_time, "left").groupBy("month", C.genre_clean("genre").alias("genre"))
               .agg(F.sum("plays").alias("plays"), F.count_distinct("user_id").alias("listeners"),
                    F.count_distinct("artist_id").alias("artists")))
    all_plays = F.sum("plays").over(Window.partitionBy("month"))
    return counted.withColumn("share", F.try_divide(F.col("plays").cast("double"), all_plays))
