"""playlens: Spark-native analytics for music-listening histories.

The package turns fetched service responses and landed NDJSON feeds into a
partitioned, enriched Parquet table, and answers questions about listening
(daily summaries, popularity, genres, albums, sessions, changing taste) with
DataFrame functions, SQL views and CSV extracts, for many listeners at once.

Layout:
    functions/  Column expressions (parsing, tiers, decades, exact rounding).
    operators/  DataFrame -> DataFrame transformations (enrich, dedupe, views,
                extracts, analyses, ingest decoding, landed-line validation).
    sources/    Readers and writers (tables, raw NDJSON zone, processed
                Parquet table, quoted CSV exports).
    plans/      Runnable jobs that take a Spark session and a directory of
                tables and return a DataFrame.
    streaming/  Structured Streaming jobs (incremental refresh, streaming
                dedupe, streaming daily counts, streaming ingest).
"""

__version__ = "0.1.0"
