"""A stored daily listening summary that follows each delivery of records.

Late plays belong to earlier days. The rows behind the summary are kept by
delivery and day, so a delivery only recomputes the days it has rows for, and
one that is taken in again replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlens.operators.views import daily_listening
from playlens.schemas import PROCESSED_SCHEMA
from playlens.sources.versions import VersionedTable

# What the summary is computed from.
MEASURED = ["track_name", "artist_name", "track_popularity", "track_duration_ms", "is_explicit",
            "popularity_tier", "release_year", "region"]


class DailySummary:
    """The summary under ``root``; ``take_in`` updates it and ``read`` returns it.

    Both tables change by whole versions, so readers find the summary as it was until a delivery is taken in.
    """

    def __init__(self, spark: SparkSession, root: str):
        columns = StructType([PROCESSED_SCHEMA[name] for name in MEASURED]).add("delivery", "string").add(PROCESSED_SCHEMA["dt"])
        self.rows = VersionedTable(spark, f"{root}/rows", schema=columns, keys=("delivery", "dt"))
        self.summary = VersionedTable(spark, f"{root}/summary", schema=daily_listening(self.rows.read()).schema, keys=("dt",))

    def take_in(self, enriched: DataFrame, delivery: str) -> None:
        """Store the rows of one delivery and recompute the days they fall on."""
        self.rows.replace_partitions(enriched.select(*MEASURED, F.lit(delivery).alias("delivery"), "dt"))
        kept = self.rows.read()
        days = [day for day, in kept.where(F.col("delivery") == delivery).select("dt").distinct().collect()]
        if days:
            touched = F.col("dt").isin([day for day in days if day]) | (F.col("dt").isNull() & F.lit(None in days))
            self.summary.replace_partitions(daily_listening(kept.where(touched)))

    def read(self) -> DataFrame:
        return self.summary.read()
