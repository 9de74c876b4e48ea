"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.archives import base32_sha1, read_archives, write_archives
from playlens.llm.clustering import cluster_vectors
from playlens.llm.decontamination import find_leaks
from playlens.llm.dialogues import rotate_speakers
from playlens.llm.language_model import score_documents
from playlens.llm.licences import find_licences, known_licences
from playlens.llm.line_dedup import repeated_passages
from playlens.llm.line_quality import judge_documents
from playlens.llm.mixing import count_copies
from playlens.llm.personal_data import KINDS, find_personal_data, listed
from playlens.llm.secrets import secret_report
from playlens.llm.simhash import near_duplicates
from playlens.llm.texts import read_table
from playlens.llm.whitening import whiten
from playlens.session import scratch_path


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the share of each that the document holds."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).drop("row")


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat passages of earlier ones: the lines to cut and where they came from."""
    return repeated_passages(read_table(spark, tables_dir, "documents")).drop("row")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept."""
    return judge_documents(read_table(spark, tables_dir, "documents")).drop("row")


def speaker_dialogues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered once for each participant, with the stretches to train on."""
    return rotate_speakers(read_table(spark, tables_dir, "conversations"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict spans, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    counts = [F.size(F.filter("strict", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{name}")
              for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("strict")), 256).alias("base_sha256"),
                        listed(F.concat("strict", "added")).alias("spans"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical digest of every document, the licence it is, and the licences its notices name."""
    return find_licences(read_table(spark, tables_dir, "documents"), known_licences(spark)).drop("row")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under models of the nine tenths that are not held out."""
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10
    return score_documents(read_table(spark, tables_dir, "documents"), held_out=remainder == 0)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts, and all spans with a digest of the certain ones."""
    return (secret_report(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("certain_spans", 256).alias("base_sha256"), "spans"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).drop("row", "component")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return (count_copies(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 32 strongest uncorrelated components, one row for each."""
    rows = whiten(read_table(spark, tables_dir, "embeddings"))
    return (rows.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "one"))
            .select(F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), "n", "deviation",
                    "one.whitened", "one.explained", "identity_error"))


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with the inertia and a digest of the cluster's centroid."""
    vectors, clusters = cluster_vectors(read_table(spark, tables_dir, "embeddings"),
                                        first=F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256))
    inertia = F.sum("cluster_inertia").over(Window.partitionBy())
    clusters = clusters.select("cluster", "cluster_inertia", inertia.alias("inertia"),
                               F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return (vectors.join(F.broadcast(clusters), "cluster")
            .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its archive record gives it back: length and digest of the payload, and the page it repeats."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    page = lambda name: F.regexp_extract(name, "<urn:page:(.*)>", 1).try_cast("bigint")
    here = F.col("record_type") == "response"
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        F.when(here, F.octet_length("payload")).otherwise(F.col("stated_bytes")).cast("bigint").alias("payload_bytes"),
        F.when(here, base32_sha1(F.col("payload"))).otherwise(F.replace("payload_digest", F.lit("sha1:"), F.lit("")))
        .alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
