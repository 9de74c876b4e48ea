"""Delete passages that a document repeats from an earlier one.

Documents that overlap are found through the rarest lines they share and aligned
line by line with patience diff. Common blocks are cut from the later document. A
passage goes on over a single changed line, so an edited copy leaves no scraps
behind. Passages that alignment cannot place, because they have moved or occur
several times, are looked up.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playlens.llm.line_quality import cut_from
from playlens.llm.texts import map_rows, packed, stored, words_of

ROW = "struct<doc_id: long, content: long>"
PRIME, BASE = 2**61 - 1, 0x1D8AF066F4A7C15


def line_hashes(text: str | None) -> tuple[list[int], list[int]]:
    """Hash and word count of each line; a line without words has hash 0."""
    lines = [words_of(line) for line in (text or "").split("\n")]
    return ([xxh64_intdigest(b" ".join(words)) - 2**63 if words else 0 for words in lines],
            [len(words) for words in lines])


def line_runs(lines: list[int], words: list[int], min_words: int) -> list[tuple[int, int, int]]:
    """(hash, start, end) of the shortest runs of ``min_words`` words or more from and up to each line.

    Every block of at least ``min_words`` words is covered by such runs inside
    it, so two documents share the runs of each block they share.
    """
    before = [0, *accumulate(words)]
    if before[-1] < min_words:
        return []
    places = set()
    for i, line in enumerate(lines):
        if line:
            end = bisect_left(before, before[i] + min_words)
            if end <= len(lines):
                places.add((i, end))
            if before[i + 1] >= min_words:
                places.add((bisect_right(before, before[i + 1] - min_words) - 1, i + 1))
    hashes = [*accumulate(lines, lambda so_far, line: (so_far * BASE + line + 2**63 + 1) % PRIME, initial=0)]
    powers = [*accumulate(range(max(end - start for start, end in places)), lambda power, _: power * BASE % PRIME, initial=1)]
    return [((hashes[end] - hashes[start] * powers[end - start]) % PRIME, start, end) for start, end in places]


def rare_runs(lines: list[int], words: list[int], holders: dict[int, int], min_words: int) -> set[tuple[int, int]]:
    """(rarest line, run) for each run that other documents may hold too.

    ``holders`` counts the documents with a line, for lines that several have.
    """
    held = [(holders.get(line, 1), line) if line else (float("inf"), 0) for line in lines]
    rarest = ((min(held[start:end]), run) for run, start, end in line_runs(lines, words, min_words))
    return {(line, run) for (count, line), run in rarest if count > 1}


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """A longest run of pairs, sorted by their first part, in which the second part rises."""
    tops: list[int] = []
    ends: list[int] = []
    before = []
    for k, (_, place) in enumerate(pairs):
        at = bisect_left(tops, place)
        before.append(ends[at - 1] if at else None)
        tops[at:at + 1], ends[at:at + 1] = [place], [k]
    chain, k = [], ends[-1] if ends else None
    while k is not None:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


def patience_matches(old: list[int], new: list[int]) -> list[tuple[int, int]]:
    """Positions (in old, in new) of equal lines, aligned by patience diff.

    Equal lines at both ends of a stretch are matched first; then lines that
    occur once in either side and keep their order split it into smaller ones.
    """
    matches = []
    stretches = [(0, len(old), 0, len(new))]
    while stretches:
        a, a_end, b, b_end = stretches.pop()
        while a < a_end and b < b_end and old[a] == new[b]:
            matches.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and old[a_end - 1] == new[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        in_old, in_new = Counter(old[a:a_end]), Counter(new[b:b_end])
        place = {line: i for i, line in enumerate(old[a:a_end], a) if in_old[line] == 1}
        unique = [(j, place[line]) for j, line in enumerate(new[b:b_end], b) if in_new[line] == 1 and line in place]
        for j, i in rising(unique):
            stretches.append((a, i, b, j))
            a, b = i, j
        if unique:
            stretches.append((a, a_end, b, b_end))
    return sorted(matches)


def aligned_blocks(old: list[int], new: list[int], new_words: list[int], min_words: int) -> set[int]:
    """Lines of ``new`` in aligned passages of at least ``min_words`` common words.

    A passage goes on where at most one line on either side was changed, added or left out.
    """
    cut, passage, words, last = set(), [], 0, (-1, -1)
    for i, j in [*patience_matches(old, new), (len(old) + 2, len(new) + 2)]:
        if max(i - last[0], j - last[1]) > 2:
            if words >= min_words:
                cut.update(passage)
            passage, words = [], 0
        if j < len(new):
            passage.append(j)
            words += new_words[j]
        last = (i, j)
    return cut


def common_blocks(old: list[int], new: list[int], new_words: list[int], min_words: int) -> list[int]:
    """Lines of ``new`` in blocks of at least ``min_words`` words that ``old`` holds too.

    When alignment leaves lines that both have, equal runs are looked up
    wherever they stand.
    """
    cut = aligned_blocks(old, new, new_words, min_words)
    length = {line: words for line, words in zip(new, new_words) if line}
    held = length.keys() & set(old)
    if any(line in held and j not in cut for j, line in enumerate(new)):
        length[0] = 0
        # A line that is not in ``new`` ends any run, which then matches nothing.
        known = {run for run, *_ in line_runs(old, [length.get(line, min_words) for line in old], min_words)}
        change = [0] * (len(new) + 1)
        for run, start, end in line_runs(new, new_words, min_words):
            if run in known:
                change[start] += 1
                change[end] -= 1
        cut.update(j for j, depth in enumerate(accumulate(change)) if depth)
    return sorted(cut)


def overlapping_documents(texts: DataFrame, min_words: int) -> DataFrame:
    """(row, source): each document and the earlier ones that hold passages of it.

    Lines that one document alone holds rule out every run across them. Each run
    left is filed under its rarest line and leads to the first document with
    the whole run. The counts are stored, so that Spark can split the documents
    of a very common line over several tasks.
    """
    held = texts.select("row", F.explode(F.array_distinct(F.array_remove("lines", F.lit(0)))).alias("line"))
    holders = stored(held.groupBy("line").agg(F.count("*").alias("holders")).where("holders > 1"), "line-dedup-holders")
    shared = held.join(holders, "line").groupBy("row").agg(F.collect_list(F.struct("line", "holders")).alias("shared"))

    def file_runs(row, lines, words, shared):
        for line, run in rare_runs(lines, words, {s["line"]: s["holders"] for s in shared}, min_words):
            yield row, line, run

    runs = stored(map_rows(texts.join(shared, "row").select("row", "lines", "words", "shared"), file_runs,
                           f"row {ROW}, line long, run long"), "line-dedup-runs")
    first = stored(runs.groupBy("line", "run").agg(F.min("row").alias("source"), F.max("row").alias("last"))
                   .where("source != last").drop("last"), "line-dedup-first")
    return runs.join(first, ["line", "run"]).where("row != source").select("row", "source").distinct()


def repeated_passages(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """(row, doc_id, cut_lines, cut_words, n_words, sources) for each document that repeats a passage.

    A passage is a block of whole lines with ``min_words`` words or more that
    an earlier document (smaller ``doc_id``, then content; NULL ids come first)
    holds in the same order. Each run of lines that just reaches ``min_words``
    leads to the first document with the whole run and to no other, so a
    passage that a third of all documents share costs one link each. Lines that
    alignment finds next to a passage, past a single changed line, are cut too.
    ``sources`` lists the ids of the earlier documents. Repeated rows are one
    document and keep their text; NULL and empty texts repeat nothing.
    """
    def measure(doc_id, content, text):
        yield {"doc_id": doc_id, "content": content}, *line_hashes(text)

    def align(row, lines, words, source, source_lines):
        cut = common_blocks(source_lines, lines, words, min_words)
        if cut:
            yield row, words, source["doc_id"], cut

    # Stored, so that Spark can split the many links to one source.
    texts = stored(map_rows(docs.select("doc_id", F.xxhash64("text"), "text"), measure,
                            f"row {ROW}, lines array<long>, words array<int>").dropDuplicates(["row"]), "line-dedup")
    links = overlapping_documents(texts, min_words)
    sources = texts.select(F.col("row").alias("source"), F.col("lines").alias("source_lines"))
    blocks = map_rows(links.join(texts, "row").join(sources, "source").select("row", "lines", "words", "source", "source_lines"),
                      align, f"row {ROW}, words array<int>, source_id long, cut array<int>")
    total = lambda lengths: F.aggregate(lengths, F.lit(0), lambda n, x: n + x)
    return (blocks.groupBy("row").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("cut")))).alias("cut_lines"),
                                      F.first("words").alias("words"),
                                      F.array_sort(F.collect_set("source_id")).alias("sources"))
            .select("row", "row.doc_id", "cut_lines",
                    total(F.transform("cut_lines", lambda i: F.get("words", i))).alias("cut_words"),
                    total(F.col("words")).alias("n_words"), "sources"))


def without_repeated_passages(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """The documents without passages that an earlier one holds; other columns stay.

    Documents of which nothing is left are dropped.
    """
    cuts = repeated_passages(docs, min_words).select("row", "cut_lines", F.expr("cut_words = n_words").alias("emptied"))
    return (packed(docs).join(cuts, "row", "left").where(~F.coalesce("emptied", F.lit(False)))
            .select(cut_from(F.col("doc"), F.col("cut_lines")).alias("doc")).select("doc.*"))
