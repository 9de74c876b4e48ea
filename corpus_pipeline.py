"""From raw documents to a training mix, in five stages.

Quality rules reject poor documents and cut lines that a host repeats; passages
that an earlier document holds are cut; one document of each near-duplicate
group stays; documents with benchmark items go; what is left is mixed to the
sources' weights. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.decontamination import without_leaks
from playlens.llm.line_dedup import without_repeated_passages
from playlens.llm.line_quality import keep_good_documents
from playlens.llm.mixing import mix_sources
from playlens.llm.simhash import keep_one_of_each
from playlens.llm.texts import read_table, stored


def with_length(docs: DataFrame) -> DataFrame:
    """Bring the length column up to date after lines have been cut."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return with_length(keep_good_documents(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return with_length(without_repeated_passages(docs))


def simhash_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mix_sources(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the documents table: its columns and ``copies``, how often to read each."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
