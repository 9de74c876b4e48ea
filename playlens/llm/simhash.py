"""Near-duplicate documents by SimHash, searched through a hierarchical index in Gray order.

Fingerprints that differ in few bits agree on most of their blocks of bits. The
upper nodes of the index are these shared patterns: a mask and the bits under
it. Spark groups fingerprints by upper node; within a node they are sorted by
Gray rank, so that neighbours differ in few bits, and summed up in a tree whose
nodes hold the bits that all members share. Two tree nodes whose shared bits
already differ too much are skipped with all their members.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playlens.llm.components import connected_components
from playlens.llm.texts import map_rows, packed, stored

SEED = 42
FANOUT = 8
PAIRS_AT_ONCE = 1 << 15
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, width: int) -> int:
    """Majority of the bits of the hashes of all runs of ``width`` words, as a signed 64-bit number.

    A-Z count as lower case. A text with fewer words has one run; one without
    words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(min(width, len(words))))))
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), ">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        octets = hashes[start:start + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, where successive codes differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of the components of a[i] and b[i]; ``root`` names each member's smallest fellow."""
    while not np.array_equal(root[a], root[b]):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def links_within(members: list[int], distance: int) -> list[tuple[int, int]]:
    """Links that join all members connected by steps of at most ``distance`` bits.

    Each linked member is tied to one fellow, so the output is linear in the
    size of the group. Tree nodes that are already joined are skipped.
    """
    codes = np.array(members, np.int64).view(np.uint64)
    codes = codes[np.argsort(gray_rank(codes))]
    levels = [(codes, codes)]
    while len(levels[-1][0]) > 1:
        starts = np.arange(0, len(levels[-1][0]), FANOUT)
        levels.append((np.bitwise_and.reduceat(levels[-1][0], starts), np.bitwise_or.reduceat(levels[-1][1], starts)))
    root = np.arange(len(codes))
    top = np.zeros(1, np.int64)
    waiting = [(len(levels) - 1, top, top)]
    while waiting:
        level, left, right = waiting.pop()
        if len(left) > PAIRS_AT_ONCE:
            half = len(left) // 2
            waiting += [(level, left[half:], right[half:]), (level, left[:half], right[:half])]
            continue
        all_set, any_set = levels[level]
        apart = np.bitwise_count((all_set[left] & ~any_set[right]) | (all_set[right] & ~any_set[left]))
        starts = np.arange(0, len(codes), FANOUT ** level)
        low, high = np.minimum.reduceat(root, starts), np.maximum.reduceat(root, starts)
        joined = (low[left] == high[right]) & (low[right] == high[left]) & (low[left] == low[right])
        left, right = (side[(apart <= distance) & ~joined] for side in (left, right))
        if not level:
            root = merge(root, left, right)
        elif len(left):
            step = np.arange(FANOUT)
            a = np.repeat(left * FANOUT, FANOUT ** 2) + np.tile(np.repeat(step, FANOUT), len(left))
            b = np.repeat(right * FANOUT, FANOUT ** 2) + np.tile(step, FANOUT * len(right))
            real = (a <= b) & (b < len(levels[level - 1][0]))
            waiting.append((level - 1, a[real], b[real]))
    tied = np.flatnonzero(root != np.arange(len(codes)))
    signed = codes.view(np.int64)
    return list(zip(signed[tied].tolist(), signed[root[tied]].tolist()))


def masks(blocks: int, kept: int) -> list[int]:
    """All masks that keep ``kept`` of ``blocks`` blocks of the 64 bits, as signed numbers."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [int.from_bytes(sum(chosen).to_bytes(8, "big"), "big", signed=True) for chosen in combinations(parts, kept)]


def upper_nodes(codes: DataFrame, blocks: int, distance: int) -> DataFrame:
    """Each code under every pattern it could share with a near one.

    ``distance`` differing bits touch at most as many blocks, so near codes
    agree on all the others and meet in at least one node.
    """
    patterns = F.array(*[F.col("code").bitwiseAND(F.lit(mask)) for mask in masks(blocks, blocks - distance)])
    return codes.select("code", F.posexplode(patterns).alias("mask", "pattern"))


def near_links(codes: DataFrame, distance: int, crowded: int = 1 << 16) -> DataFrame:
    """Links (a, b) that connect all codes within ``distance`` bits of each other.

    Nodes are wide at first: all but ``distance`` of ``distance + 2`` blocks
    agree. Where over ``crowded`` codes meet, as in a mass of slightly edited
    copies, they are dealt out again by finer patterns that leave few free
    bits, which bounds the number of codes in any node.
    """
    wide = upper_nodes(codes, distance + 2, distance)
    full = wide.groupBy("mask", "pattern").count().where(F.col("count") > crowded).select("mask", "pattern")
    full = stored(full, "simhash-crowded")
    dense = wide.join(full, ["mask", "pattern"], "left_semi").select("code").distinct()
    nodes = (wide.join(full, ["mask", "pattern"], "left_anti")
             .union(upper_nodes(dense, distance + 5, distance).withColumn("mask", F.col("mask") + 1000)))
    groups = nodes.groupBy("mask", "pattern").agg(F.collect_list("code").alias("codes")).where(F.size("codes") > 1)
    return map_rows(groups.select("codes"), lambda codes: links_within(codes, distance), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): fingerprint and ``component_id``.

    The component holds all documents reachable by steps of at most
    ``distance`` differing bits and is named by its smallest ``doc_id`` (NULL if
    none has one). Texts without words, NULL ones included, share fingerprint
    zero. Identical fingerprints are searched once, however many copies there are.
    """
    marked = stored(map_rows(docs.select("doc_id", F.xxhash64("text"), "text"),
                             lambda doc_id, content, text: [(doc_id, content, simhash(text, width))],
                             "doc_id long, content long, code long"), "simhash")
    codes = stored(marked.groupBy("code").agg(F.min("doc_id").alias("first_id")), "simhash-codes")
    components = connected_components(near_links(codes.select("code"), distance))
    labelled = (codes.join(components, codes.code == components.node, "left")
                .select("code", "first_id", F.coalesce("component", "code").alias("component")))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(smallest, "component").select("code", "component", "component_id")
    return marked.join(named, "code").select(
        F.struct("doc_id", "content").alias("row"), "doc_id",
        F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id", "component")


def keep_one_of_each(docs: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """One document of every component: the one with the smallest id, then content; columns stay.

    A document without an id is kept only where none of its component has one.
    """
    by_id = F.struct(F.col("doc_id").isNull(), "row")
    kept = (near_duplicates(docs, width, distance).groupBy("component")
            .agg(F.min_by("row", by_id).alias("row")).select("row"))
    return packed(docs).join(kept, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
