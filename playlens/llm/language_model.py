"""Score text with a bitwise language model of mixed contexts, beside a word-frequency baseline.

The model reads UTF-8 bytes and predicts each bit from the bytes before it. One
predictor for each context length looks up how often the bit was set after
that context in the training text. A logistic mixer weighs the predictions, with weights
chosen by how often its longest contexts have been seen, and learns online as it passes over
the training text. A last step refines the mix by how such predictions came true.

A bit's probability depends only on the last bytes, so each distinct run of bytes in the
corpus is scored once. The runs are a table that grows with the corpus. Spark deals them out by the hash
of their nearest bytes, which brings all runs of a context into one task, so contexts are counted exactly
however many there are. The baseline adds the log frequency of each word. Frequent words and
runs are looked up in memory and all others by a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playlens.llm.texts import stored

# Bytes of context that any predictor looks at.
ORDER = 5
PREDICTORS = ORDER + 1
# Where the mixer starts: longer contexts know more, the longest are seldom seen.
FIRST_WEIGHTS = np.array([0.0, 0.1, 0.2, 0.3, 0.3, 0.2])
# Starts and ends each text; this byte never occurs in UTF-8.
EDGE = b"\xff"
# Gates: the bit, and how often its two longest contexts have been seen.
SEEN_TIMES = (1, 3, 10, 40, 200)
GATES = 8 * (len(SEEN_TIMES) + 1) ** 2
BUCKETS = 33
TEXT_AT_ONCE = 8_000_000
KEYS_AT_ONCE = 2_000_000
# Runs that agree in the NEAR bytes before their last are in one task. What follows fewer bytes is known to all.
NEAR = 3
RUNS_A_TASK = 1_000_000


class Frequent(NamedTuple):
    """The most frequent words or runs, by key in order, with a value for each."""

    keys: np.ndarray
    values: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is known, and its value or 0."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys))
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[place] == keys
        return known, np.where(known, self.values[place], 0)


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with about TEXT_AT_ONCE bytes, and their texts with A-Z in lower case."""
    for batch in batches:
        texts = [(text or "").encode().lower() for text in batch.column("text").to_pylist()]
        start = size = 0
        for i, text in enumerate(texts, 1):
            size += len(text)
            if size >= TEXT_AT_ONCE or i == len(texts):
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0


def runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ORDER bytes before it, as one number, and where each text starts."""
    stream = np.frombuffer(b"".join(EDGE * ORDER + text + EDGE for text in texts), np.uint8)
    lengths = np.array([len(text) + 1 for text in texts])
    keys = np.zeros(len(stream) - ORDER, np.int64)
    for i in range(ORDER + 1):
        keys <<= 8
        keys |= stream[i:len(keys) + i]
    starts = np.cumsum(lengths + ORDER) - lengths - ORDER
    inside = np.ones(len(keys), bool)
    inside[np.add.outer(starts[1:] - ORDER, np.arange(ORDER)).ravel()] = False
    return keys[inside], np.cumsum(lengths) - lengths


def word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, with an end token after each text, and the number of tokens of each text."""
    words = [[*text.split(), EDGE] for text in texts]
    lengths = np.array([len(line) for line in words], dtype=np.int64)
    hashes = np.fromiter(map(xxh64_intdigest, chain.from_iterable(words)), np.uint64, lengths.sum())
    return hashes.view(np.int64), lengths


def total(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with their summed counts."""
    codes, distinct = pd.factorize(np.concatenate(keys))
    return distinct, np.bincount(codes, np.concatenate(counts), len(distinct)).astype(np.int64)


def count_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, key, count) of the words and byte runs of a partition, summed as far as memory allows.

    Held-out text is not counted, but its runs are listed, with count 0 if no other text has them.
    """
    held: dict[bool, tuple[list, list]] = {True: ([], []), False: ([], [])}

    def emit(word: bool) -> Iterator[pa.RecordBatch]:
        keys, counts = total(*held[word])
        held[word] = ([], [])
        for i in range(0, len(keys), 100_000):
            part = slice(i, i + 100_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys[part]), word)), pa.array(keys[part]), pa.array(counts[part])],
                ["word", "key", "count"])

    for part, texts in chunks(batches):
        learned = ~part.column("held_out").to_numpy(zero_copy_only=False)
        words = word_keys([text for text, learn in zip(texts, learned) if learn])[0]
        of_runs = np.repeat(learned, [len(text) + 1 for text in texts])
        for word, found, each in ((True, words, np.ones(len(words))), (False, runs(texts)[0], of_runs)):
            keys, counts = total([found], [each])
            held[word][0].append(keys)
            held[word][1].append(counts)
            if sum(map(len, held[word][0])) > KEYS_AT_ONCE:
                keys, counts = total(*held[word])
                held[word] = ([keys], [counts])
                if len(keys) > KEYS_AT_ONCE // 2:
                    yield from emit(word)
    for word in held:
        if held[word][0]:
            yield from emit(word)


def contexts(keys: np.ndarray) -> list[np.ndarray]:
    """What each predictor sees of the bytes before: the last 1 to ORDER, and the word so far.

    The word so far takes in what stands before it. It is cut at ORDER bytes, and at least NEAR bytes long.
    """
    before = keys >> 8
    word, within = before & ((1 << 8 * NEAR) - 1), np.ones(len(keys), bool)
    for i in range(ORDER):
        byte = before >> 8 * i & 255
        if i >= NEAR:
            word |= np.where(within, byte, 0) << 8 * i
        within &= (byte != 32) & ((byte < 9) | (byte > 13)) & (byte != EDGE[0])
    return [before & ((1 << 8 * length) - 1) for length in range(1, ORDER + 1)] + [word]


def followed(context: np.ndarray, keys: np.ndarray, counts: np.ndarray, bit: int) -> np.ndarray:
    """For each run, how often a 0 and a 1 came at ``bit`` after its context and the bits before."""
    so_far = (keys & 255 | 256) >> (8 - bit)
    codes, distinct = pd.factorize(context << 8 | so_far)
    ones = np.bincount(codes, counts * (keys >> (7 - bit) & 1), len(distinct))
    return np.stack([np.bincount(codes, counts, len(distinct)) - ones, ones])[:, codes]


def evidence(keys: np.ndarray, counts: np.ndarray, short: Frequent) -> Iterator[np.ndarray]:
    """For each bit, what each predictor knows of each run: (0 or 1, predictor, run).

    ``keys`` has all runs of each context of NEAR bytes or more, ``short`` all runs of NEAR bytes.
    """
    seen_before, short_before = contexts(keys), contexts(short.keys)
    place = np.searchsorted(short.keys, keys & ((1 << 8 * NEAR) - 1))
    for bit in range(8):
        yield np.stack([followed(short_before[i], short.keys, short.values, bit)[:, place] if i < NEAR - 1
                        else followed(seen_before[i], keys, counts, bit) for i in range(PREDICTORS)], axis=1)


def log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + 0.02) / (zeros + 0.02))


def gates(seen: np.ndarray, bit: int) -> np.ndarray:
    """The set of mixing weights for each run, by how often its two longest contexts have been seen."""
    often = np.digitize(seen.sum(axis=0)[-2:], SEEN_TIMES)
    return 8 * (often[-2] * (len(SEEN_TIMES) + 1) + often[-1]) + bit


def bucket(odds: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(2 * odds) + BUCKETS // 2, 0, BUCKETS - 1).astype(np.int64)


def mix(weights: np.ndarray, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
    return np.clip(np.einsum("kn,nk->n", odds, weights[gate]), -12, 12)


def log_probability(keys: np.ndarray, counts: np.ndarray, short: Frequent, weights: np.ndarray, refined: np.ndarray) -> np.ndarray:
    """log10 of the probability of each run's last byte after the bytes before it."""
    probability = np.ones(len(keys))
    for bit, seen in enumerate(evidence(keys, counts, short)):
        gate = gates(seen, bit)
        mixed = mix(weights, log_odds(*seen), gate)
        is_set = (1 / (1 + np.exp(-mixed)) + refined[gate, bucket(mixed)]) / 2
        probability *= np.where(keys >> (7 - bit) & 1, is_set, 1 - is_set)
    return np.log10(probability)


def learn_online(weights: np.ndarray, outcomes: np.ndarray, keys: np.ndarray, counts: np.ndarray, short: Frequent,
                 rate: float = 0.05, step: int = 2048) -> None:
    """Pass over the training runs once, correcting weights after each step and tallying how predictions came true."""
    order = np.random.default_rng(len(keys)).permutation(np.flatnonzero(counts))
    for bit, every in enumerate(evidence(keys, counts, short)):
        for start in range(0, len(order), step):
            now = order[start:start + step]
            value, own = keys[now] >> (7 - bit) & 1, counts[now]
            # One occurrence less, so that no byte is predicted from itself.
            seen = np.maximum(every[:, :, now] - np.stack([1 - value, value])[:, None], 0)
            odds, gate = log_odds(*seen), gates(seen, bit)
            mixed = mix(weights, odds, gate)
            np.add.at(outcomes.reshape(-1), 2 * (BUCKETS * gate + bucket(mixed)) + value, own.astype(float))
            error = own * (value - 1 / (1 + np.exp(-mixed)))
            share = np.bincount(gate, own, GATES)[gate]
            for predictor, change in enumerate(rate * error / share * odds):
                weights[:, predictor] += np.bincount(gate, change, GATES)


def whole(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """All runs of a partition and their counts, in order, so that the result does not depend on how they came."""
    parts = [(batch.column("key").to_numpy(), batch.column("count").to_numpy()) for batch in batches]
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys)
    return keys[order], counts[order]


def learn_mixer(grams: DataFrame, short: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the predictors, averaged over the partitions that learn them, and the refinement."""
    def mixers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, outcomes = np.tile(FIRST_WEIGHTS, (GATES, 1)), np.zeros((GATES, BUCKETS, 2))
        keys, counts = whole(batches)
        if counts.any():
            learn_online(weights, outcomes, keys, counts, short.value)
            yield pa.RecordBatch.from_arrays(
                [pa.array([np.count_nonzero(counts)]), pa.array([weights.ravel().tolist()]), pa.array([outcomes.ravel().tolist()])],
                ["learned", "weights", "outcomes"])

    parts = grams.mapInArrow(mixers, "learned long, weights array<double>, outcomes array<double>")
    summed = (parts.select("learned", F.posexplode(F.concat(F.transform("weights", lambda w: w * F.col("learned")), "outcomes")))
              .groupBy("pos").agg(F.sum("col").alias("value"), F.sum("learned").alias("learned")).toPandas().sort_values("pos"))
    values = summed["value"].to_numpy()
    split = GATES * PREDICTORS
    if not len(values):
        values, learned = np.zeros(split + GATES * BUCKETS * 2), 1
    else:
        learned = summed["learned"].iloc[0]
    outcomes = values[split:].reshape(GATES, BUCKETS, 2)
    expected = 1 / (1 + np.exp(-(np.arange(BUCKETS) - BUCKETS // 2) / 2))
    refined = (outcomes[..., 1] + 2 * expected) / (outcomes.sum(axis=-1) + 2)
    return (values[:split] / learned).reshape(GATES, PREDICTORS), refined


def score_runs(grams: DataFrame) -> DataFrame:
    """(key, count, log_probability) of every byte run of the corpus (key, count)."""
    near = (1 << 8 * NEAR) - 1
    # At most 2 ** 24 runs of three bytes exist, and text has far fewer.
    short = grams.groupBy(F.col("key").bitwiseAND(near).alias("key")).agg(F.sum("count").alias("value"))
    short = grams.sparkSession.sparkContext.broadcast(in_memory(short))
    tasks = grams.count() // RUNS_A_TASK + 1
    grams = grams.repartition(max(tasks, 12), F.shiftright("key", 8).bitwiseAND(near))
    weights, refined = learn_mixer(grams, short)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = whole(batches)
        if len(keys):
            logs = log_probability(keys, counts, short.value, weights, refined)
            for i in range(0, len(keys), 100_000):
                part = slice(i, i + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(keys[part]), pa.array(counts[part]), pa.array(logs[part])],
                                                 ["key", "count", "log_probability"])

    return stored(grams.mapInArrow(score, "key long, count long, log_probability double"), "language-runs")


def in_memory(table: DataFrame) -> Frequent:
    """A table of bounded size (key, value) on the driver."""
    rows = table.toArrow().sort_by("key")
    return Frequent(*(rows[name].to_numpy() for name in ("key", "value")))


def most_frequent(table: DataFrame, value: Column, size: int) -> Frequent:
    return in_memory(table.orderBy(F.desc("count"), "key").limit(size).select("key", value.alias("value")))


def score_documents(docs: DataFrame, held_out, frequent_words: int = 100_000, frequent_runs: int = 1_000_000) -> DataFrame:
    """Score every document with models learned from those for which ``held_out`` is false.

    ``docs`` has doc_id and text. Tokens are the words of the text with A-Z in
    lower case, then one end token. ``base_score`` sums the log10 of each
    token's smoothed training frequency; ``score`` is the context model's log10
    probability of the text's bytes and its end, ``bits_per_byte`` the same as
    a rate. NULL texts are empty. Repeated rows are scored each. Without
    training text all tokens are unknown and all bits even.
    """
    spark = docs.sparkSession
    marked = docs.select("doc_id", "text", held_out.alias("held_out"))
    counted = stored(marked.select("text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
                     .mapInArrow(count_keys, "word boolean, key long, count long")
                     .groupBy("word", "key").agg(F.sum("count").alias("count")), "language-counts")
    words, grams = counted.where("word").select("key", "count"), counted.where("not word").select("key", "count")
    tokens, kinds = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    scored_runs = score_runs(grams)
    frequent = spark.sparkContext.broadcast((most_frequent(words, F.log10(F.col("count") + 0.1), frequent_words),
                                             most_frequent(scored_runs, F.col("log_probability"), frequent_runs)))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, known_runs = frequent.value
        for batch, texts in chunks(batches):
            keys, starts = runs(texts)
            codes, distinct = pd.factorize(keys)
            found, values = known_runs.look_up(distinct)
            scores, rare_run = np.add.reduceat(values[codes], starts), ~found[codes]
            rare_runs = np.append(0, np.cumsum(np.add.reduceat(rare_run.astype(np.int64), starts))).astype(np.int32)
            tokens, lengths = word_keys(texts)
            ends = np.cumsum(lengths)
            known, logs = known_words.look_up(tokens)
            rare = np.concatenate([[0], np.cumsum(~known)[ends - 1]]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array([len(text) for text in texts]),
                 pa.array(lengths), pa.array(np.add.reduceat(known.astype(np.int64), ends - lengths)),
                 pa.array(np.add.reduceat(logs, ends - lengths)), pa.array(scores),
                 pa.ListArray.from_arrays(pa.array(rare), pa.array(tokens[~known])),
                 pa.ListArray.from_arrays(pa.array(rare_runs), pa.array(keys[rare_run]))],
                ["doc_id", "held_out", "n_bytes", "n_tokens", "n_frequent", "frequent_logs", "score", "rare", "rare_runs"])

    scored = stored(marked.mapInArrow(score, """doc_id long, held_out boolean, n_bytes long, n_tokens long,
        n_frequent long, frequent_logs double, score double, rare array<long>, rare_runs array<long>""")
        .withColumn("place", F.monotonically_increasing_id()), "language-scores")
    rare = (scored.select("place", F.explode("rare").alias("key")).join(words, "key")
            .groupBy("place").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("count") + 0.1)).alias("rare_logs")))
    rare_runs = (scored.select(F.col("place").alias("place_of_runs"), F.explode("rare_runs").alias("key")).join(scored_runs, "key")
                 .groupBy("place_of_runs").agg(F.sum("log_probability").alias("rare_score")))
    all_score = F.col("score") + F.coalesce("rare_score", F.lit(0.0))
    n_known = F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))
    unknown = (F.col("n_tokens") - n_known) * float(np.log10(0.1))
    logs = F.col("frequent_logs") + F.coalesce("rare_logs", F.lit(0.0)) + unknown
    per_token = float(np.log10(tokens + 0.1 * (kinds + 1)))
    return scored.join(rare, "place", "left").join(rare_runs, F.col("place") == F.col("place_of_runs"), "left").select(
        "doc_id", "held_out", "n_tokens", n_known.alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * per_token).alias("base_score"), all_score.alias("score"),
        (-all_score / float(np.log10(2)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))
