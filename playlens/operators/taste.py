"""Listener taste groups and learned genres, on Spark ML.

Both jobs turn the play history into fixed-width feature vectors with
DataFrame aggregations (one row per listener, or per artist) and fit a Spark
ML model over them, so training is distributed like any other stage. Every
known genre has a slot in the vectors; where a caller asks for fewer, the
others are pooled into one extra slot. Genres stay in a table and slots in
arrays, so plans do not grow with the number of genres.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.numbering import numbered

MAINSTREAM_POPULARITY = 60


def genre_slots(plays_with_genre: DataFrame, size: int | None = None, weight: str | None = None) -> DataFrame:
    """(genre, slot): all known genres, most played first (ties: the smaller genre), or the first ``size``.

    Each row counts once, or ``weight`` plays.
    """
    plays = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counted = plays_with_genre.where(F.col("genre").isNotNull()).groupBy("genre").agg(plays.alias("count"))
    slots = numbered(counted.orderBy(F.desc("count"), "genre"), "slot").select("genre", "slot")
    return slots if size is None else slots.where(F.col("slot") < size)


def with_slot(rows: DataFrame, slots: DataFrame, others: int) -> DataFrame:
    """Rows with the ``slot`` of their genre: ``others`` when it has none of its own, NULL without a genre."""
    return (rows.join(slots, "genre", "left")
            .withColumn("slot", F.when(F.col("genre").isNotNull(), F.coalesce("slot", F.lit(others)))))


def slot_counts(rows: DataFrame, others: int, weight: F.Column) -> DataFrame:
    """(user_id, counts): each listener's plays per genre slot, the last one for ``others``."""
    counts = rows.where(F.col("slot").isNotNull()).groupBy("user_id", "slot").agg(F.sum(weight).cast("double").alias("n"))
    return (counts.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("_m"))
            .select("user_id", F.transform(F.sequence(F.lit(0), F.lit(others)),
                                           lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0))).alias("counts")))


def as_shares(counts: F.Column, total: F.Column) -> F.Column:
    """Counts as shares of their total, all 0 when that is 0."""
    return F.transform(counts, lambda n: F.when(total > 0, n / total).otherwise(F.lit(0.0)))


def total_of(counts: F.Column) -> F.Column:
    return F.aggregate(counts, F.lit(0.0), lambda so_far, n: so_far + n)


def listener_features(plays: DataFrame, genres: DataFrame, slots: DataFrame) -> DataFrame:
    """One row per listener: ``plays``, ``shares`` of plays per genre slot (plays of
    artists with no known genre left out), ``avg_popularity``,
    ``mainstream_share`` and ``explicit_share``."""
    others = slots.count()
    rows = with_slot(plays.join(genres, "artist_id", "left"), slots, others)
    summary = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.avg("track_popularity").alias("avg_popularity"),
        F.avg(F.when(F.col("track_popularity").isNotNull(),
                     (F.col("track_popularity") >= MAINSTREAM_POPULARITY).cast("double"))).alias("mainstream_share"),
        F.avg(F.col("track_explicit").cast("double")).alias("explicit_share"))
    shares = (slot_counts(rows, others, F.lit(1)).withColumn("total", total_of(F.col("counts")))
              .select("user_id", as_shares(F.col("counts"), F.col("total")).alias("shares")))
    return (summary.join(shares, "user_id", "left")
            .withColumn("shares", F.coalesce("shares", F.array_repeat(F.lit(0.0), others + 1))))


def listener_taste_clusters(plays: DataFrame, genres: DataFrame, k: int = 4, vocabulary: int | None = None,
                            seed: int = 7) -> DataFrame:
    """Cluster listeners with k-means over their genre shares and popularity mix.

    ``genres`` is ``artist_id, genre``. Returns one row per listener:
    ``user_id, cluster, plays, top_genre, avg_popularity, mainstream_share,
    explicit_share``; ``top_genre`` is the genre of most plays (ties: the
    smaller genre), NULL when none of the listener's artists has a known genre.
    """
    rows = plays.join(genres, "artist_id", "left")
    feats = listener_features(plays, genres, genre_slots(rows, vocabulary))
    mix = F.array(F.coalesce("avg_popularity", F.lit(0.0)) / 100.0, F.coalesce("mainstream_share", F.lit(0.0)),
                  F.coalesce("explicit_share", F.lit(0.0)))
    prepared = feats.withColumn("features", array_to_vector(F.concat("shares", mix))).checkpoint()
    # The block solver fails when there are fewer different listeners than groups.
    model = KMeans(k=k, seed=seed, solver="row", featuresCol="features", predictionCol="cluster").fit(prepared)
    clustered = model.transform(prepared)
    top = (rows.where(F.col("genre").isNotNull()).groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("_n"))
           .groupBy("user_id").agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col("genre").alias("g")))
                                   .getField("g").alias("top_genre")))
    return clustered.join(top, "user_id", "left").select(
        "user_id", F.col("cluster").cast("int").alias("cluster"), F.col("plays").cast("bigint").alias("plays"),
        "top_genre", "avg_popularity", "mainstream_share", "explicit_share")


def play_edges(plays: DataFrame) -> DataFrame:
    """One row per (user_id, artist_id): ``weight`` (plays) and the sums behind the
    artist's average popularity and explicit share. Everything the learned
    genre features need from the plays, in one aggregation."""
    return (plays.where(F.col("artist_id").isNotNull()).groupBy("user_id", "artist_id").agg(
        F.count(F.lit(1)).alias("weight"),
        F.sum("track_popularity").alias("_pop_sum"), F.count("track_popularity").alias("_pop_n"),
        F.sum(F.col("track_explicit").cast("int")).alias("_expl_sum"),
        F.count("track_explicit").alias("_expl_n")))


def artist_features(edges: DataFrame, genres: DataFrame, slots: DataFrame) -> DataFrame:
    """(artist_id, plays, features) per played artist: its listeners' genre mix and its plays' popularity.

    The mix is the share, over the artist's plays, of each genre slot among the other plays of the same listener: for a play of artist a by
    listener u, u's plays per known genre with a's own plays taken out. The
    artist's own genre therefore never leaks into its features. The other
    features (average track popularity, explicit share, play volume) come from
    the plays too, so artists with and without a known genre are described
    alike. Rows per stage stay at one per (listener, artist) edge.
    """
    others = slots.count()
    labelled = with_slot(edges.join(genres, "artist_id", "left"), slots, others)
    own = F.col("slot")
    # Each edge takes its own artist's plays out of the listener's counts.
    per_edge = labelled.join(slot_counts(labelled, others, F.col("weight")), "user_id").select(
        "artist_id", "weight", F.transform(
            "counts", lambda n, i: n - F.when(i == own, F.col("weight")).otherwise(F.lit(0))).alias("rest"))
    shares = per_edge.withColumn("total", total_of(F.col("rest"))).select(
        "artist_id", "weight", array_to_vector(as_shares(F.col("rest"), F.col("total"))).alias("shares"))
    mix = shares.groupBy("artist_id").agg(
        F.sum("weight").alias("plays"), Summarizer.mean(F.col("shares"), F.col("weight").cast("double")).alias("mix"))
    own_plays = edges.groupBy("artist_id").agg(
        (F.sum("_pop_sum") / F.sum("_pop_n")).alias("_avg_pop"), (F.sum("_expl_sum") / F.sum("_expl_n")).alias("_expl"))
    traits = F.array(F.coalesce("_avg_pop", F.lit(0.0)) / 100.0, F.coalesce("_expl", F.lit(0.0)),
                     F.log1p(F.col("plays").cast("double")) / 10.0)
    return mix.join(own_plays, "artist_id", "left").select(
        "artist_id", "plays", array_to_vector(F.concat(vector_to_array("mix"), traits)).alias("features"))


def fit_genre_model(train: DataFrame, reg: float = 0.01, iterations: int = 100,
                    tol: float = 1e-6):
    """Multinomial logistic regression from artist features to the slot of the genre.
    Each solver iteration is one distributed pass over the training artists."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            regParam=reg, maxIter=iterations, tol=tol)
    return lr.fit(train)


def _predict(model, artists: DataFrame, slots: DataFrame) -> DataFrame:
    named = slots.select(F.col("slot").cast("double").alias("prediction"), F.col("genre").alias("predicted_genre"))
    return (model.transform(artists).withColumn("confidence", F.array_max(vector_to_array("probability")))
            .join(named, "prediction", "left"))


def _training_frame(plays: DataFrame, genres: DataFrame, vocabulary: int | None) -> tuple[DataFrame, DataFrame]:
    """Artist features with their class (``label``, NULL for genres without a slot), and the genre slots.

    The play edges are checkpointed so the play history is read and deduplicated once.
    """
    edges = play_edges(plays).checkpoint()
    slots = genre_slots(edges.join(genres, "artist_id"), vocabulary, weight="weight")
    known = genres.join(slots, "genre", "left").select("artist_id", "genre", F.col("slot").cast("double").alias("label"))
    return artist_features(edges, genres, slots).join(known, "artist_id", "left"), slots


def genre_imputation(plays: DataFrame, genres: DataFrame, vocabulary: int | None = None) -> DataFrame:
    """Predict a primary genre for every played artist with no known genre.

    Trained on all played artists with a known genre, or on those with one of
    the ``vocabulary`` most played genres where that is given. Returns ``artist_id, plays, predicted_genre, confidence``
    (the predicted genre's probability).
    """
    feats, slots = _training_frame(plays, genres, vocabulary)
    feats = feats.persist()
    try:
        model = fit_genre_model(feats.where(F.col("label").isNotNull()))
        unknown = feats.where(F.col("genre").isNull())
        return _predict(model, unknown, slots).select(
            "artist_id", F.col("plays").cast("bigint").alias("plays"), "predicted_genre", "confidence").checkpoint()
    finally:
        feats.unpersist()


def held_out_accuracy(plays: DataFrame, genres: DataFrame, vocabulary: int | None = None,
                      test_share: float = 0.25, seed: int = 11) -> float:
    """Accuracy on known artists held out of training, split by a hash of the
    artist id so the split is the same on every run."""
    feats, slots = _training_frame(plays, genres, vocabulary)
    known = feats.where(F.col("label").isNotNull()).withColumn(
        "_test", (F.abs(F.xxhash64("artist_id", F.lit(seed))) % 1000) < int(test_share * 1000)).persist()
    try:
        model = fit_genre_model(known.where(~F.col("_test")))
        scored = _predict(model, known.where(F.col("_test")), slots)
        row = scored.agg(F.avg((F.col("predicted_genre") == F.col("genre")).cast("double"))).first()
        return float(row[0]) if row[0] is not None else float("nan")
    finally:
        known.unpersist()
