"""Genre propagation over the co-listening graph.

The graph is bipartite: listeners on one side, artists on the other, one
edge per (listener, artist) weighted by the listener's deduplicated plays of
that artist. Two artists are close when the same listeners play them, so
genres spread artist -> listener -> artist without ever pairing artists:

1. each listener takes the genre they played most among artists whose genre
   is known (ties: the smaller genre);
2. each artist with no genre takes the genre with the greatest play weight
   among its listeners' genres (ties: the smaller genre), its ``support``
   being that weight over the weight of all its voting listeners.

Artists with a known genre keep it; filled artists keep theirs too, and vote
in the next round. Rounds repeat until a round fills nothing. Every round
reads the edge table once and writes at most one row per artist, so work per
round grows with the edges, and the number of rounds with the graph's depth.
The label table is checkpointed after every round, so lineage stays one
round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions import columns as C
from playlens.operators.views import latest_artist_genres


def listener_artist_edges(plays: DataFrame) -> DataFrame:
    """One row per (user_id, artist_id) with ``weight``, the plays between them."""
    return (plays.where(F.col("artist_id").isNotNull())
            .groupBy("user_id", "artist_id").agg(F.count(F.lit(1)).alias("weight")))


def known_primary_genres(records: DataFrame) -> DataFrame:
    """``artist_id, genre``: the first genre of each artist's latest known genre
    list; artists whose latest list is empty have none and are left out."""
    genres = latest_artist_genres(records)
    return (genres.select("artist_id", C.primary_genre("_genres").alias("genre"))
            .where(F.col("genre").isNotNull()))


def _top_choice(weighted: DataFrame, key: str) -> DataFrame:
    """Per ``key``: the genre with the greatest weight, the smaller genre on ties,
    with that weight (``_best``) and the key's total weight (``_total``)."""
    best = F.min(F.struct((-F.col("_w")).alias("neg"), F.col("genre").alias("genre")))
    return (weighted.groupBy(key).agg(best.alias("_b"), F.sum("_w").alias("_total"))
            .select(key, F.col("_b.genre").alias("genre"), (-F.col("_b.neg")).alias("_best"), "_total"))


def propagate_genres(edges: DataFrame, seeds: DataFrame, artists: DataFrame) -> DataFrame:
    """Fill genres through ``edges`` (user_id, artist_id, weight) from ``seeds``
    (artist_id, genre) until nothing changes.

    Returns one row per artist of ``artists`` (artist_id): its ``genre``,
    ``filled_round`` (0 for a known genre, the round it was filled in, NULL when
    no path reaches a known genre) and ``support`` (1.0 for a known genre).
    """
    labels = (seeds.select("artist_id", "genre", F.lit(0).alias("filled_round"),
                           F.lit(1.0).alias("support"))
              .checkpoint())
    edges = edges.select("user_id", "artist_id", F.col("weight").cast("double").alias("_w")).checkpoint()
    round_no = 0
    while True:
        round_no += 1
        labelled = labels.select("artist_id", "genre")
        votes = _top_choice(edges.join(labelled, "artist_id").groupBy("user_id", "genre")
                            .agg(F.sum("_w").alias("_w")), "user_id").select("user_id", "genre")
        open_edges = edges.join(labelled, "artist_id", "left_anti")
        chosen = _top_choice(open_edges.join(votes, "user_id").groupBy("artist_id", "genre")
                             .agg(F.sum("_w").alias("_w")), "artist_id")
        filled = chosen.select("artist_id", "genre", F.lit(round_no).alias("filled_round"),
                               (F.col("_best") / F.col("_total")).alias("support")).checkpoint()
        if filled.isEmpty():
            break
        labels = labels.unionByName(filled).checkpoint()
    nodes = artists.select("artist_id").where(F.col("artist_id").isNotNull()).distinct()
    return nodes.join(labels, "artist_id", "left").select(
        "artist_id", "genre", F.col("filled_round").cast("int").alias("filled_round"), "support")


def artist_nodes(records: DataFrame, plays: DataFrame) -> DataFrame:
    """Every artist that is played or appears in an artist feed."""
    genres = latest_artist_genres(records).select("artist_id")
    return plays.select("artist_id").unionByName(genres).where(F.col("artist_id").isNotNull()).distinct()


def genre_propagation(records: DataFrame, plays: DataFrame) -> DataFrame:
    """Known genres of ``records``' artist feeds spread over ``plays``."""
    return propagate_genres(listener_artist_edges(plays), known_primary_genres(records),
                            artist_nodes(records, plays))
