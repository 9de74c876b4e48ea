"""Quality rules on a document's own words and on lines its host repeats.

A line that many documents of one host share is a menu, banner or footer. Such
lines are counted over the whole corpus and removed; a document with too little
left is rejected, as is one that is too short or repeats itself.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playlens.llm.texts import let, map_rows, packed, stored, words_of

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

MEASURES = """doc_id long, content long, host string, n_words long, word_chars long, n_symbols long,
    n_dup_lines long, n_repeat_words long, lines array<struct<line: long, words: int, places: array<int>>>"""


def repeated_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """Number of words that lie in a window of ``width`` words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    count, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if count[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def measure(doc_id, content, host, text):
    """Counts of one document, with hash, word count and places of each different line.

    Lines are compared in lower case with white space evened out; those
    without words are left out.
    """
    text = text or ""
    words, lines = words_of(text), text.split("\n")
    seen: set[str] = set()
    repeated, places = 0, {}
    for place, line in enumerate(lines):
        in_line = words_of(line.lower())
        repeated += bool(in_line) and line in seen
        seen.add(line)
        if in_line:
            places.setdefault((xxh64_intdigest(b" ".join(in_line)) - 2**63, len(in_line)), []).append(place)
    yield (doc_id, content, host, len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")),
           sum(map(text.count, SYMBOLS)), repeated, repeated_words(words),
           [{"line": line, "words": length, "places": at} for (line, length), at in places.items()])


def judge_documents(docs: DataFrame, min_words: int = 10, max_repeated_percent: int = 20,
                    host_share: float = 0.05, min_documents: int = 20,
                    min_left: float = 0.2) -> DataFrame:
    """One verdict per row of ``docs`` (doc_id, source, text; ``source`` is the host).

    ``base_failed`` marks documents with under ``min_words`` words or more than
    ``max_repeated_percent`` of them in repeated windows. A line is boilerplate when at
    least ``min_documents`` documents of its host, and ``host_share`` of them,
    hold it; documents with the same text count once, so a widely copied text is
    not mistaken for a banner. ``cut_lines`` gives the positions of such lines, and
    ``kept`` is false when fewer than ``min_words`` words or less than
    ``min_left`` of the text remain without them.

    NULL and empty texts have no words and fail. Documents without a host form
    a host of their own. Repeated rows get the same verdict each.
    """
    measured = stored(map_rows(
        docs.select("doc_id", F.xxhash64("text"), "source", "text"), measure, MEASURES,
    ).withColumn("host", F.struct("host")), "line-quality")
    lines = measured.select("doc_id", "content", "host", F.inline("lines"))
    hosts = measured.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("host_documents"))
    boilerplate = (lines.select("host", "line", "content").distinct()
                   .groupBy("host", "line").agg(F.count("*").alias("documents"))
                   .where(F.col("documents") >= min_documents)
                   .join(hosts, "host").where(F.col("documents") >= host_share * F.col("host_documents"))
                   .select("host", "line"))
    row = F.struct("doc_id", "content")
    found = (lines.join(boilerplate, ["host", "line"])
             .groupBy(row.alias("row")).agg(F.collect_set(F.struct("words", "places")).alias("boilerplate")))
    cut = F.array_sort(F.flatten("boilerplate.places"))
    cut_words = F.aggregate("boilerplate", F.lit(0).cast("long"), lambda n, line: n + line["words"] * F.size(line["places"]))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    return (measured.withColumn("row", row).join(found, "row", "left")
            .withColumn("cut_lines", F.coalesce(cut, F.array().cast("array<int>")))
            .withColumn("words_left", F.col("n_words") - F.coalesce(cut_words, F.lit(0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("words_left") >= min_words)
                        & (F.col("words_left") >= min_left * F.col("n_words")))
            .select("row", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "words_left", "cut_lines"))


def without_lines(text, cut_lines):
    """The text without the lines at the given positions, which rise."""
    def stretch(lines, cut):
        """The lines between a cut line and the one before it."""
        begin = F.coalesce(F.get(cut_lines, cut - 1) + 1, F.lit(0))
        return F.slice(lines, begin + 1, F.coalesce(F.get(cut_lines, cut), F.size(lines)) - begin)

    return let(F.split(text, "\n", -1), lambda lines: F.array_join(F.flatten(
        F.transform(F.sequence(F.lit(0), F.size(cut_lines)), lambda cut: stretch(lines, cut))), "\n"))


def cut_from(doc, cut_lines):
    """The packed document with those lines gone from its text; NULL cuts nothing."""
    return F.when(F.size(cut_lines) > 0, doc.withField("text", without_lines(doc["text"], cut_lines))).otherwise(doc)


def keep_good_documents(docs: DataFrame, **limits) -> DataFrame:
    """The documents that pass, without their boilerplate lines; other columns stay."""
    verdicts = judge_documents(docs, **limits).where("kept").select("row", "cut_lines").dropDuplicates(["row"])
    return (packed(docs).join(verdicts, "row")
            .select(cut_from(F.col("doc"), F.col("cut_lines")).alias("doc")).select("doc.*"))
