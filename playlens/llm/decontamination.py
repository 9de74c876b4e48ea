"""Find test items inside documents, so that a model is not trained on its own exam.

An item leaks when a document holds enough of its word shingles. Items are
partitioned by size and each partition gets a MinHash sketch just large enough
that no leaking document can miss it; documents of any length are looked up
whole. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.texts import identity, let, packed, stored

# Sketches of up to this many rows (16 bytes each and an item key) are sent to every executor.
BROADCAST_ROWS = 1_000_000


def shingles(text: Column, width: int, combine: Callable[..., Column]) -> Column:
    """``combine`` of every run of ``width`` words, ignoring case and punctuation."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return let(words, lambda w: F.slice(
        F.transform(w, lambda word, i: combine(word, *[F.get(w, i + k) for k in range(1, width)])),
        1, F.greatest(F.size(w) - (width - 1), F.lit(0))))


def sketches(items: DataFrame, threshold: float) -> DataFrame:
    """(item, shingle): the smallest shingle hashes of each item.

    With n shingles, a document that holds ``threshold`` of them lacks at most
    (1 - threshold) * n, so one more than that always includes a shared one.
    Partitions double in size; the upper size sets the sketch of all members.
    """
    upper = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes"))))
    needed = (F.floor((1 - threshold) * upper + 1e-9) + 1).cast("int")
    return items.select("item", F.explode(F.slice(F.array_sort("hashes"), 1, needed)).alias("shingle"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """(row, doc_id, item_id, contained) for each test item that a document holds.

    ``contained`` is the exact share of the item's distinct ``width``-word
    shingles in the document, at least ``threshold``. ``docs`` has doc_id and
    text, ``benchmark`` item_id and text. Texts of under ``width`` words, NULL
    ones included, have no shingle: they leak nowhere and hold nothing.
    Repeated rows count once.
    """
    items = stored(benchmark.select(
        identity("item_id").alias("item"),
        F.array_distinct(shingles(F.col("text"), width, F.xxhash64)).alias("hashes"),
        F.array_distinct(shingles(F.col("text"), width, lambda *words: F.concat_ws(" ", *words))).alias("item_shingles"),
    ).where(F.size("hashes") > 0).dropDuplicates(["item"]), "benchmark-items")
    sketch = stored(sketches(items, threshold), "benchmark-sketch")
    if sketch.count() <= BROADCAST_ROWS:
        sketch = F.broadcast(sketch)
    looked_up = docs.select(identity().alias("row"), F.explode(shingles(F.col("text"), width, F.xxhash64)).alias("shingle"))
    candidates = stored(looked_up.join(sketch, "shingle").select("row", "item").distinct(), "leak-candidates")
    held = shingles(F.col("text"), width, lambda *words: F.concat_ws(" ", *words))
    texts = docs.select(identity().alias("row"), "text")
    suspects = texts.join(candidates.select("row").distinct(), "row", "left_semi").dropDuplicates(["row"])
    contained = F.size(F.array_intersect("item_shingles", "held")) / F.size("item_shingles")
    return (suspects.select("row", held.alias("held")).join(candidates, "row").join(items, "item")
            .select("row", "row.doc_id", F.col("item.doc_id").alias("item_id"), contained.alias("contained"))
            .where(F.col("contained") >= threshold))


def without_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents that hold no test item; all columns stay."""
    leaks = find_leaks(docs, benchmark, width, threshold).select("row").distinct()
    return packed(docs).join(leaks, "row", "left_anti").select("doc.*")
