"""Web archives (WARC): write pages as records, and read records of any archive back in parallel.

A record says how long it is, not where the next one starts, and a page may itself hold text
that looks like the start of a record. So an archive that many tasks read at once is first cut
at everything that looks like a start. Each such candidate names its successor, the place
where the next record must begin. Only those that the first record leads to, from successor
to successor, are records; the others are part of a payload and are put back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.texts import stored

MAGIC = "WARC/1."
BREAK = "\r\n"
GAP = BREAK * 2  # ends the fields of a record, and the record
# Spark cannot hold a longer value.
MOST_BYTES = 2**31 - 1
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32, as archives write it: five bytes make eight letters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", least_bytes: int = 0) -> None:
    """Write each page as a record; every task writes an archive of its own in the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest id
    holds the payload, and the others become revisit records that refer to it. A NULL
    payload is an empty one, and a NULL address is left out. Ids name the records, so they should
    not repeat; of equal pages with the same largest id, each holds its payload.
    """
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("content"))
    # Stored, so that Spark knows its size: where copies are few, the pages are not shuffled for them.
    copied = stored(rows.where(F.octet_length("payload") >= least_bytes).groupBy("content")
                    .agg(F.max("id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies"),
                    "archive-copies")
    rows = rows.join(copied, "content", "left")

    revisit = F.coalesce(F.col("id") != F.col("original"), F.lit(False))
    # An address must not end its line.
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
                    F.octet_length("payload"), F.lit(GAP))
    content = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.coalesce(name(F.col("id")), F.lit("<urn:page:>")),
        "WARC-Date": now,
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1(F.col("payload"))),
        "WARC-Refers-To": F.when(revisit, name(F.col("original"))),
        "WARC-Profile": F.when(revisit, SAME_PAYLOAD),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(content).cast("string"),
    }
    # A field without a value is NULL and falls away.
    lines = [F.concat(F.lit(f"{field}: "), value) for field, value in fields.items()]
    record = F.concat(F.concat_ws(BREAK, F.lit(f"{MAGIC}0"), *lines), F.lit(GAP), content)
    rows.select(record.alias("record")).write.option("lineSep", GAP).text(path)


def field(head: Column, name: str) -> Column:
    """The value of a field, NULL without one."""
    return F.nullif(F.regexp_extract(head, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def content_length(head: Column) -> Column:
    """The length that a record states, NULL if that is no length."""
    length = field(head, "Content-Length").try_cast("bigint")
    return F.when(length.between(0, MOST_BYTES), length)


def before_gap(text: Column) -> Column:
    return F.substring_index(text, GAP, 1)


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """Archives cut before everything that looks like the start of a record.

    ``place`` orders the pieces within a ``block``, the stretch of a file that one task
    reads; ``size`` is a piece's length with the start it was cut at, and ``span`` how long its record
    should be, going by its fields.
    """
    pieces = (spark.read.option("lineSep", MAGIC).text(path)
              .select(F.col("_metadata.file_path").alias("archive"), F.col("_metadata.file_block_start").alias("block"),
                      F.monotonically_increasing_id().alias("place"), F.col("value").alias("piece")))
    head = before_gap(F.col("piece"))
    fixed = len(MAGIC) + 2 * len(GAP)
    return stored(pieces.withColumns({"size": F.octet_length("piece").cast("bigint") + len(MAGIC),
                                      "span": F.octet_length(head) + fixed + content_length(head)}), "archive-pieces")


def exits(pieces: pd.DataFrame) -> pd.DataFrame:
    """For each candidate of a block, where its chain of successors leaves the block; -1 if it breaks off."""
    pieces = pieces.sort_values("place")
    position, after, end = positions(pieces)
    leaves = np.where(after >= end, after, -1)
    follower = np.searchsorted(position, after)
    for i in range(len(position) - 1, -1, -1):
        if after[i] < end and position[follower[i]] == after[i]:
            leaves[i] = leaves[follower[i]]
    return pd.DataFrame({"archive": pieces["archive"], "block": pieces["block"], "position": position, "next": leaves})


def positions(pieces: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Where each piece starts in its file, where its record should end, and where the block does."""
    ends = pieces["begin"].to_numpy() + pieces["size"].to_numpy().cumsum()
    position = ends - pieces["size"].to_numpy()
    # A piece that states no length leads nowhere.
    return position, np.where(pieces["span"].isna(), -1, position + pieces["span"].fillna(0).astype("int64")), ends[-1]


def misfits(pieces: pd.DataFrame) -> pd.DataFrame:
    """Pieces of a block that are not one whole record, with the end of the record that they are part of.

    The records are those from ``entry`` on, where the chain comes into the block. What stands before
    belongs to a record that ends there, or where the chain goes on (``later``) if it skips the block.
    """
    pieces = pieces.sort_values("place")
    position, after, end = positions(pieces)
    entry, later = pieces["entry"].iloc[0], pieces["later"].iloc[0]
    owner = np.full(len(position), -1 if pd.isna(entry) and pd.isna(later) else int(later if pd.isna(entry) else entry))
    whole = np.zeros(len(position), dtype=bool)
    at = -1 if pd.isna(entry) else int(entry)
    while 0 <= at < end:
        i = np.searchsorted(position, at)
        if position[i] != at:
            break
        owner[i:] = at = after[i]
        whole[i] = pieces["size"].iloc[i] == pieces["span"].iloc[i]
    return pd.DataFrame({"place": pieces["place"], "record_end": owner})[~whole]


def reached(links: DataFrame) -> DataFrame:
    """(archive, block, position) of the links that lead on from the start of each archive.

    By pointer jumping: each round follows links twice as long as the last, so the number of
    rounds is the logarithm of the number of blocks in a file.
    """
    # Only places that some chain comes to can be on the way.
    met = links.select("archive", F.col("next").alias("position")).distinct()
    nodes = stored(links.join(met, ["archive", "position"], "left_semi").union(links.where("position = 0")).distinct(),
                   "archive-links")
    # A place without a successor leads to itself.
    ahead = nodes.select("archive", F.col("position").alias("next"), F.col("position").alias("known"))
    jumps = (nodes.join(ahead, ["archive", "next"], "left")
             .select("archive", "position", F.coalesce("known", "position").alias("next")))
    found, count = nodes.where("position = 0").select("archive", "position"), 0
    while (now := found.count()) > count:
        count = now
        found = stored(found.join(jumps, ["archive", "position"]).select("archive", F.col("next").alias("position"))
                       .union(found).distinct(), "archive-reached")
        ahead = jumps.select("archive", F.col("position").alias("next"), F.col("next").alias("after_next"))
        jumps = stored(jumps.join(ahead, ["archive", "next"]).select("archive", "position", F.col("after_next").alias("next")),
                       "archive-jumps")
    return nodes.join(found, ["archive", "position"], "left_semi").select("archive", "block", "position")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the uncompressed archives under ``path``.

    Returns archive, record_type, record_id, refers_to, target_uri, payload_digest (as stated),
    stated_bytes (the length that the response gave) and payload, in bytes: the body of an HTTP response, or else the
    whole content. A revisit has an empty payload. Fields that a record lacks are NULL. What follows
    a damaged record is left out, as is a record that its file cuts off; a file that does not begin
    with a record has none.
    """
    pieces = candidates(spark, path)
    slim = pieces.select("archive", "block", "place", "size", "span")
    in_order = Window.partitionBy("archive").orderBy("block")
    before = F.sum("bytes").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # The first piece of a file is what stands before its first record.
    blocks = stored(slim.groupBy("archive", "block").agg(F.sum("size").alias("bytes"))
                    .select("archive", "block", (F.coalesce(before, F.lit(0)) - len(MAGIC)).alias("begin")), "archive-blocks")
    links = (slim.join(blocks, ["archive", "block"]).groupBy("archive", "block")
             .applyInPandas(exits, "archive string, block bigint, position bigint, next bigint"))
    entries = reached(stored(links, "archive-exits")).withColumnRenamed("position", "entry")
    later = F.min("entry").over(in_order.rowsBetween(1, Window.unboundedFollowing))
    blocks = blocks.join(entries, ["archive", "block"], "left").withColumn("later", later)
    apart = stored(slim.join(blocks, ["archive", "block"]).groupBy("archive", "block")
                   .applyInPandas(misfits, "place bigint, record_end bigint"), "archive-misfits")

    whole = pieces.join(apart, "place", "left_anti").select("archive", "piece")
    parts = F.array_sort(F.collect_list(F.struct("block", "place", "piece")))
    mended = (pieces.join(apart.where("record_end >= 0"), "place").groupBy("archive", "record_end")
              .agg(F.array_join(parts["piece"], MAGIC).alias("piece")).select("archive", "piece"))
    return records(whole.unionByName(mended))


def records(pieces: DataFrame) -> DataFrame:
    head, content = before_gap(F.col("piece")), F.col("content").cast("string")
    length = content_length(F.col("head")).cast("int")
    start = F.octet_length("head") + len(GAP) + 1
    is_http = F.coalesce(field(F.col("head"), "Content-Type").ilike("application/http%"), F.lit(False))
    http = F.when(is_http, before_gap(content))
    return (pieces.withColumn("head", head)
            .where(F.octet_length("piece") >= start - 1 + length)
            .withColumn("content", F.substring(F.col("piece").cast("binary"), start, length))
            .withColumn("http", http)
            .select("archive", field(F.col("head"), "WARC-Type").alias("record_type"),
                    field(F.col("head"), "WARC-Record-ID").alias("record_id"),
                    field(F.col("head"), "WARC-Refers-To").alias("refers_to"),
                    field(F.col("head"), "WARC-Target-URI").alias("target_uri"),
                    field(F.col("head"), "WARC-Payload-Digest").alias("payload_digest"),
                    field(F.col("http"), "Content-Length").try_cast("bigint").alias("stated_bytes"),
                    F.when(is_http, F.substring(F.col("content"), F.octet_length("http") + len(GAP) + 1, F.octet_length("content")))
                    .otherwise(F.col("content")).alias("payload")))
