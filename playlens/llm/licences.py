"""Recognise licence texts and notices by the digest of their canonical form.

Two copies of a licence rarely agree to the letter: names, years, line breaks,
quotes and British or American spelling differ. These are evened out, and the
digest of the whole text is looked up among known ones. Only DataFrame
functions are used.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.texts import identity

# A copyright line: the mark or word, then a year, a name or a placeholder.
MARKS = r"[^\p{L}\p{N}\n]*"
COPYRIGHT_LINE = (rf"(?m)^{MARKS}(?:copyright[^\S\n]*(?:\(c\)|©|[0-9<\[{{])|\(c\)|©).*$"
                  rf"|^{MARKS}all rights reserved{MARKS}$")

# The clause on endorsement names whoever holds the rights.
ENDORSER = r"neither the name of .{1,100}? nor the names of"

# Spellings that count as the same word.
EQUIVALENT = [
    ("licence", "license"),
    ("authoris", "authoriz"),
    ("organis", "organiz"),
    ("recognis", "recogniz"),
    ("favour", "favor"),
    ("fulfil ", "fulfill "),
    ("judgement", "judgment"),
    ("merchantibility", "merchantability"),
    ("non commercial", "noncommercial"),
    ("sub license", "sublicense"),
    ("copyright owner", "copyright holder"),
]

# Titles that often stand above a licence whose own text has none.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'],
}
# What follows is advice on using the licence, which many copies leave out.
TERMS_END = "END OF TERMS AND CONDITIONS"

# One-line notices that put a text under a licence.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under the MIT License.": "MIT",
    "Released under the MIT License.": "MIT",
    "Licensed under the BSD 3-Clause License.": "BSD-3-Clause",
    "Licensed under the Mozilla Public License, Version 2.0.": "MPL-2.0",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC0 1.0.": "CC0-1.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
}


def canonical(text: Column) -> Column:
    """The text in lower case without copyright lines and punctuation, in one spelling."""
    words = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " "), r"[^\p{L}\p{N}]+", " ")
    for variant, usual in EQUIVALENT:
        words = F.replace(words, F.lit(variant), F.lit(usual))
    return F.trim(F.regexp_replace(words, ENDORSER, "neither the name of the copyright holder nor the names of"))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def usual_forms(name: str, text: str) -> list[str]:
    """The text as it is, under its usual titles, with bullets for numbers, and without the advice after its terms."""
    forms = [text]
    if TERMS_END in text:
        terms = text.split(TERMS_END)[0]
        forms += [terms, terms + TERMS_END]
    if name in TITLES:
        forms += [form for form in [re.sub(r"(?m)^\d\. ", "* ", text)] if form != text]
        forms += [f"{title}\n\n{form}" for title in TITLES[name] for form in forms]
    return forms


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text) of the licence texts and notices that come with the library."""
    texts = [(name, form) for path in files(__package__).joinpath("licence_texts").iterdir()
             for name in [path.name.removesuffix(".txt")] for form in usual_forms(name, path.read_text())]
    return spark.createDataFrame(texts + [(name, notice) for notice, name in NOTICES.items()], "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its digest and the licences it holds.

    ``licence`` is set when the entire text is a known one. ``notices`` lists
    the licences whose known text is an entire line of the document, in
    alphabetical order. ``known`` has licence and text. NULL texts have no
    digest; texts without words match nothing.
    """
    digests = (known.where(canonical(F.col("text")) != "").select(digest(F.col("text")).alias("digest"), "licence")
               .groupBy("digest").agg(F.min("licence").alias("licence")))
    row = identity().alias("row")
    whole = docs.select(row, digest(F.col("text")).alias("digest"))
    lines = docs.select(row, F.explode(F.split("text", "\n", -1)).alias("line")).where(F.trim("line") != "")
    notices = (lines.select("row", digest(F.col("line")).alias("digest")).join(digests, "digest")
               .groupBy("row").agg(F.array_sort(F.collect_set("licence")).alias("notices")))
    return (whole.join(digests, "digest", "left").join(notices, "row", "left")
            .select("row", "row.doc_id", "digest", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
