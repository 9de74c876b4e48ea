"""Mix sources to target weights by fitting a word budget with whole documents.

Documents are counted by exact length. Most of a source's budget is spread over
its lengths in proportion; what remains is a bounded subset-sum problem, solved
by dynamic programming on the counts alone. The documents of each length are
then chosen by a seeded order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.llm.texts import WORD, identity, packed, stored

# Words left to the exact fit; the table of reachable sums has one entry for each.
EXACT_WORDS = 1 << 16


def knapsack(sizes: Sequence[int], counts: Sequence[int], budget: int) -> np.ndarray:
    """How many of each size to take so that the total is the largest one within the budget."""
    reached_by = np.full(budget + 1, -1)
    reached_by[0] = len(sizes)
    for k, (size, count) in enumerate(zip(sizes, counts)):
        sums = np.flatnonzero(reached_by >= 0)
        for _ in range(min(count, budget // size)):
            sums = sums[sums <= budget - size] + size
            sums = sums[reached_by[sums] < 0]
            if not len(sums):
                break
            reached_by[sums] = k
        if reached_by[budget] >= 0:
            break
    taken = np.zeros(len(sizes), np.int64)
    total = int(np.flatnonzero(reached_by >= 0)[-1])
    while total:
        taken[reached_by[total]] += 1
        total -= sizes[reached_by[total]]
    return taken


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size (rising, above 0) to take for ``budget`` words in all."""
    taken = np.floor(counts * min(1.0, budget / max(1, int(sizes @ counts)))).astype(np.int64)
    left = budget - int(sizes @ taken)
    for k in range(len(sizes) - 1, -1, -1):
        if taken[k] < counts[k] and left - sizes[k] >= EXACT_WORDS:
            taken[k] += 1
            left -= int(sizes[k])
    return taken + knapsack(sizes.tolist(), (counts - taken).tolist(), max(0, left))


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """Target words of each source: its share of the budget by weight, at most ``most`` times its words.

    What a full source cannot take is shared out again by weight. Sorted by the
    level at which they fill up, the sources before the first that does not
    take their limit, and the rest split the remaining budget. The table has
    one row for each source, and one task orders them.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    filling = Window.orderBy("full_at", "key")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0.0))
    total = lambda column: F.sum(column).over(everything)
    level = (budget * total("source_size") - so_far("limit")) / (total("weight") - so_far("weight"))
    return (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
            .withColumn("full_at", F.col("limit") / F.col("weight")).withColumn("level", level)
            .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
            .select("key", "source_size", "target"))


def count_copies(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5,
                 most: float = 2, seed: int = 0) -> DataFrame:
    """One row per row of ``docs`` (doc_id, source, text) with the number of ``copies`` the mix takes.

    Sources in code-point order, NULL last, get ``weights`` in turn and share
    ``budget`` times all words; none exceeds ``most`` times its own. A document
    is taken as often as its source is taken whole, and once more if it is
    chosen to fill the rest. Texts without words, NULL ones included, have size
    0 and are never chosen for the rest. The same rows and seed give the same
    mix; of repeated rows any may be the chosen one.
    """
    # Hash order within 256 shards, so that no task has to sort all documents of one length.
    order = F.xxhash64(F.lit(seed), "row")
    sized = stored(docs.select(
        identity().alias("row"), "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).withColumn("order", order).withColumn("shard", F.shiftrightunsigned("order", 56)), "mixing-sizes")
    targets = stored(source_targets(
        sized.groupBy("key", "source").agg(F.sum("size").alias("source_size")), weights, budget, most), "mixing-targets")
    by_shard = sized.groupBy("key", "size", "shard").agg(F.count("*").alias("documents"))
    by_size = by_shard.groupBy("key", "size").agg(F.sum("documents").alias("documents")).join(targets, "key")

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size", ignore_index=True)
        whole, rest = divmod(group.target[0], max(1, group.source_size[0]))
        real = group["size"] > 0
        group["chosen"] = 0
        group.loc[real, "chosen"] = fit_budget(group["size"][real].to_numpy(), group.documents[real].to_numpy(), round(rest))
        group["whole"] = int(whole)
        return group[["key", "size", "whole", "chosen"]]

    plan = by_size.groupBy("key").applyInPandas(choose, "key string, size long, whole long, chosen long")
    earlier = Window.partitionBy("key", "size").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (by_shard.withColumn("earlier", F.coalesce(F.sum("documents").over(earlier), F.lit(0)))
              .join(plan, ["key", "size"])
              .select("key", "size", "shard", "whole", (F.col("chosen") - F.col("earlier")).alias("quota")))
    rank = F.row_number().over(Window.partitionBy("key", "size", "shard").orderBy("order", "row"))
    return (sized.withColumn("rank", rank).join(quotas, ["key", "size", "shard"]).join(targets, "key")
            .select("row", "row.doc_id", "size", "source_size", "target",
                    (F.col("whole") + (F.col("rank") <= F.col("quota")).cast("long")).alias("copies")))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The documents the mix takes, with ``copies``: how often each is to be read."""
    # Repeated rows share their copies evenly enough: the largest number holds for each.
    copies = count_copies(docs, **options).groupBy("row").agg(F.max("copies").alias("copies")).where("copies > 0")
    return (packed(docs).join(copies, "row")
            .select(F.col("doc").withField("copies", F.col("copies")).alias("doc")).select("doc.*"))
