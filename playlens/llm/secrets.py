"""Find credentials in text, and link the parts of those that come in several.

Some secrets give themselves away: an assignment to ``password``, an access key
with a known prefix, a long hexadecimal string. Others are only suspicious
together: a user name, a random-looking string and a server address mean little
alone but are a login when they stand in one paragraph or side by side. Such weak
candidates are reported only with a part that completes them. Only DataFrame functions are used.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.llm.texts import identity, let


class Kind(NamedTuple):
    name: str
    pattern: str
    value_group: int
    """The group that holds the secret itself."""
    min_length: int
    """Shorter values are dropped."""
    part: str
    """Which part of a login it is: an identifier, a secret or an endpoint."""
    certain: bool


# In the order in which spans with the same start are listed.
KINDS = [
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 6, "secret", True),
    Kind("access", "AKIA[A-Z0-9]+", 0, 20, "identifier", True),
    Kind("hex", "[0-9a-f]{24,}", 0, 24, "secret", True),
    Kind("identifier", r"""(?i:client_?id|user_?name|user|login|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""",
         1, 3, "identifier", False),
    Kind("random", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9a-z+/_-]*[A-Z])(?=[0-9A-Z+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}={0,2}",
         0, 20, "secret", False),
    Kind("endpoint", r"""(?<![a-z0-9+])[a-z][a-z0-9+]*://[^\s"'<>|]+""", 0, 8, "endpoint", False),
]

# Blank lines end a paragraph. No kind matches a line break, so these lie between matches.
PARAGRAPH_END = r"\n\s*\n"


def find_candidates(docs: DataFrame) -> DataFrame:
    """(row, kind, paragraph, start, end) of every match, in code points, end exclusive.

    Matches do not overlap within a kind and are found from the left. Start
    positions are the summed lengths of the matches and of the text between
    them; ``paragraph`` counts the blank stretches before a match.
    """
    text = F.col("text")

    def matches(number: int, kind: Kind):
        pattern = F.lit(kind.pattern)
        between = F.split(text, kind.pattern, -1)
        values = F.regexp_extract_all(text, pattern, F.lit(kind.value_group))
        zipped = lambda found: F.arrays_zip(
            F.transform(between, lambda gap: F.struct(
                F.length(gap).alias("length"), (F.size(F.split(gap, PARAGRAPH_END, -1)) - 1).alias("breaks"))).alias("gap"),
            F.transform(found, F.length).alias("length"),
            F.transform(values, F.length).alias("value"))
        return let(F.regexp_extract_all(text, pattern, F.lit(0)),
                   lambda found: F.when(F.size(found) > 0, F.struct(F.lit(number).alias("kind"), zipped(found).alias("found"))))

    every = F.array(*[matches(number, kind) for number, kind in enumerate(KINDS)])
    place = Window.partitionBy("row", "kind").orderBy("place")
    shortest = F.get(F.array(*[F.lit(kind.min_length) for kind in KINDS]), F.col("kind"))
    return (docs.select(identity().alias("row"), F.explode(F.filter(every, lambda kind: kind.isNotNull())).alias("match"))
            .select("row", "match.kind", F.posexplode("match.found").alias("place", "found")).distinct()
            .select("row", "kind", F.col("found.value").alias("value"), F.col("found.length").alias("length"),
                    F.sum("found.gap.breaks").over(place).alias("paragraph"),
                    F.sum(F.expr("found.gap.length + coalesce(found.length, 0)")).over(place).alias("end"))
            .where(F.col("length").isNotNull() & (F.col("value") >= shortest))
            .select("row", "kind", "paragraph", (F.col("end") - F.col("length")).alias("start"), "end"))


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """(row, kind, name, start, end, certain) for each secret in ``docs`` (doc_id, text).

    Certain kinds are always reported. A weak identifier or endpoint needs a
    secret, and a weak secret one of those, in the same paragraph or with at most
    ``reach`` characters between the two; what overlaps a certain span is part of it and not reported
    again. NULL and empty texts hold nothing; repeated rows count once.
    """
    named = lambda field: F.get(F.array(*[F.lit(getattr(kind, field)) for kind in KINDS]), F.col("kind"))
    document = Window.partitionBy("row")
    before = document.orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = document.orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    last_end = lambda wanted: F.max(F.when(wanted, F.col("end"))).over(before)
    next_start = lambda wanted: F.min(F.when(wanted, F.col("start"))).over(after)
    certain_end, certain_start = last_end(F.col("certain")), next_start(F.col("certain"))

    def part_nearby(secret: bool) -> Column:
        wanted = (F.col("part") == "secret") == F.lit(secret)
        return (F.max(wanted).over(Window.partitionBy("row", "paragraph"))
                | F.coalesce(F.col("start") - last_end(wanted) <= reach, F.lit(False))
                | F.coalesce(next_start(wanted) - F.col("end") <= reach, F.lit(False)))

    completed = F.when(F.col("part") == "secret", part_nearby(False)).otherwise(part_nearby(True))
    covered = (F.coalesce(certain_end > F.col("start"), F.lit(False))
               | F.coalesce(certain_start < F.col("end"), F.lit(False)))
    return (find_candidates(docs)
            .withColumns({field: named(field) for field in ("name", "part", "certain")})
            .withColumn("reported", F.col("certain") | (completed & ~covered))
            .where("reported").select("row", "kind", "name", "start", "end", "certain"))


def secret_report(docs: DataFrame, reach: int = 200) -> DataFrame:
    """One row per row of ``docs``: counts of the certain kinds and all spans as ``name:start:end``.

    Spans are ordered by start, then kind. ``certain_spans`` leaves out linked weak parts.
    """
    listed = lambda spans: F.array_join(F.transform(
        F.array_sort(spans), lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")
    span = F.struct("start", "kind", "name", "end")
    certain = [kind.name for kind in KINDS if kind.certain]
    found = find_secrets(docs, reach).groupBy("row").agg(
        *[F.count_if(F.col("name") == name).alias(f"n_{name}") for name in certain],
        listed(F.collect_list(F.when(F.col("certain"), span))).alias("certain_spans"),
        listed(F.collect_list(span)).alias("spans"))
    nothing = {f"n_{name}": 0 for name in certain} | {"certain_spans": "", "spans": ""}
    return docs.select(identity().alias("row")).join(found, "row", "left").fillna(nothing).select("row", "row.doc_id", *nothing)
