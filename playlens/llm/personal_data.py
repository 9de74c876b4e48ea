"""Find personal data: strict patterns first, then what weak labelers agree on.

Strict patterns find e-mail and IP addresses, card and phone numbers. People
also write these in ways no strict pattern covers: a phone number without its
country code, an address with "at" for the sign. Such candidates are labelled
by several weak voters: number formats, lists of known prefixes and domains,
and the words before. Expectation maximisation estimates from their agreement
over the whole corpus how reliable each voter is, and the resulting labels
train the classifier that decides on each span. It does not see the votes but how the span
is written and what stands around it, so it also learns signs that no voter knows.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from playlens.llm.texts import map_rows, stored

# In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# What could be personal data but is not written strictly.
LOOSE_NUMBER = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}")
LOOSE_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+ ?(?:\(at\)|\[at\]| at ) ?[A-Za-z0-9-]+ ?(?:\.|\(dot\)|\[dot\]| dot ) ?[A-Za-z]{2,}")

PHONE_FORMAT = re.compile(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|0[0-9]{2,4}[ /-][0-9 -]{5,}")
CARD_FORMAT = re.compile(r"[0-9]{4}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}")
DATE_OR_AMOUNT = re.compile(r"(?:19|20)[0-9]{2}[.-][0-9]{1,2}[.-][0-9]{1,2}.*|[0-9]{1,3}(?:\.[0-9]{3})+")
# First digits of the card networks, and of national phone numbers: a trunk prefix or a North American area code.
CARD_PREFIX = re.compile(r"4|5[1-5]|2(?:22[1-9]|2[3-9]|[3-6]|7[01]|720)|3[47]|3(?:0[0-5]|[68])|35(?:2[89]|[3-8])|6(?:011|4[4-9]|5)")
PHONE_PREFIX = re.compile(r"\(?0|1?[ .-]?\(?[2-9][0-8][0-9]")
MAIL_DOMAINS = frozenset("""com org net edu gov info biz name io dev app me tv co ai eu
    ar at au be br ca ch cl cn cz de dk es fi fr gr hu ie il in it jp kr mx nl no nz pl pt ro ru se sg tr ua uk us za""".split())
PERSONAL_CONTEXT = re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax|mail|contact|write to|reach|card|visa|mastercard|account)\W{0,3}(?:\w+\W+)?\Z")
OTHER_CONTEXT = re.compile(r"(?i)(?:\b(?:isbn|version|page|no|id|order|part|serial|total|price)\W{0,3}|[$€£#=/]\s?)\Z")
CONTEXT_CHARS = 40
FEATURES = 1 << 12

# Voters, each of which can say yes, no or nothing about a candidate.
VOTERS = ("format", "gazetteer", "context", "length")


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right counts double."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Spans of e-mail addresses. Each sign is looked at once, from the left."""
    found, done, sign = [], 0, text.find("@")
    while sign >= 0:
        domain = DOMAIN.match(text, sign + 1)
        start = sign
        while start > done and LOCAL_PART.match(text[start - 1]):
            start -= 1
        if domain and start < sign:
            found.append((start, domain.end()))
            done = domain.end()
        sign = text.find("@", max(done, sign + 1))
    return found


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all strict matches, by kind and start."""
    digits = lambda match: re.sub("[^0-9]", "", match[0])
    ips = [m for m in IP.finditer(text) if all(int(part.lstrip("0")[:4] or 0) <= 255 for part in m[0].split("."))]
    cards = [m for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    phones = [m for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return ([(0, *span) for span in emails(text)]
            + [(kind, *m.span()) for kind, matches in enumerate((ips, cards, phones), 1) for m in matches])


def vote(text: str, kind: int, start: int, end: int) -> tuple[int, ...]:
    """1, -1 or 0 from each of VOTERS on whether text[start:end] is personal data of that kind."""
    value, before = text[start:end], text[max(0, start - CONTEXT_CHARS):start]
    length = sum(map(str.isdigit, value))
    if kind == 0:
        ending = value.rsplit(".", 1)[-1].split()[-1].lower()
        form, listed, fits = 1 if "@" in value or "(" in value or "[" in value else 0, ending in MAIL_DOMAINS, len(value) < 60
    elif kind == 1:
        form, listed, fits = 0, not value.startswith("0"), True
    else:
        pattern, prefix = (CARD_FORMAT, CARD_PREFIX) if kind == 2 else (PHONE_FORMAT, PHONE_PREFIX)
        form = -1 if DATE_OR_AMOUNT.fullmatch(value) else int(bool(pattern.fullmatch(value.lstrip("+")))) or -(kind == 3)
        listed = prefix.match(value.lstrip("+")) and not DATE_OR_AMOUNT.fullmatch(value)
        fits = length in (15, 16) if kind == 2 else 9 <= length <= 12
    context = 1 if PERSONAL_CONTEXT.search(before) else -1 if OTHER_CONTEXT.search(before) else 0
    return form, 1 if listed else -1, context, 1 if fits else -1


def loose_spans(text: str, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(kind, start, end) of loosely written candidates that touch no strict span."""
    found = [(0, *m.span()) for m in LOOSE_EMAIL.finditer(text)] if " at " in text or "at)" in text or "at]" in text else []
    for m in LOOSE_NUMBER.finditer(text):
        found.append((2 if sum(map(str.isdigit, m[0])) >= 13 else 3, *m.span()))
    if not found or not strict:
        return found
    taken = sorted((start, end) for _, start, end in strict)
    begins, ends = np.array([s for s, _ in taken]), np.maximum.accumulate([e for _, e in taken])
    free = lambda start, end: (k := np.searchsorted(begins, end)) == 0 or ends[k - 1] <= start
    return [span for span in found if free(*span[1:])]


def pattern_of(kind: int, votes: tuple[int, ...]) -> int:
    """Kind and votes as one number below 4 * 3 ** len(VOTERS)."""
    for answer in votes:
        kind = 3 * kind + answer + 1
    return kind


def features(text: str, kind: int, start: int, end: int) -> list[int]:
    """How a span is written and what stands around it, hashed to places below FEATURES."""
    value = text[start:end]
    shape = re.sub("[a-z]+", "a", re.sub("[0-9]", "9", value.lower()))
    digits = re.sub("[^0-9]", "", value)
    before, after = text[max(0, start - CONTEXT_CHARS):start].lower(), text[end:end + CONTEXT_CHARS].lower()
    words = re.findall(r"\w+", before)[-2:] + [""] * 2
    signs = [f"shape {shape[:30]}", f"marks {re.sub('[9a]', '', shape)[:12]}", f"digits {len(digits)}", f"first {digits[:2]}",
             f"word {words[0] if not words[1] else words[1]}", f"words {words[:2]}", f"next {''.join(re.findall(r'[a-z]+', after)[:1])}",
             f"left {before[-1:]}", f"right {after[:1]}", ""]
    return sorted({xxh32_intdigest(f"{kind} {sign}") % FEATURES for sign in signs})


def scan(doc_id, content, text):
    """Strict spans of one text, and all candidates with their vote pattern."""
    text = text or ""
    strict = strict_spans(text)
    loose = loose_spans(text, strict)
    candidate = lambda span: {"pattern": pattern_of(span[0], vote(text, *span)), "features": features(text, *span)}
    named = lambda span: dict(zip(("kind", "start", "end"), span))
    yield (doc_id, content, [named(span) for span in strict], [named(span) | candidate(span) for span in loose],
           [candidate(span) for span in strict])


def label_by_agreement(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that candidates with each row of votes are personal data.

    Expectation maximisation with voters that answer independently once the
    truth is known; it starts from the majority. Each voter's reliability is
    the chance of each of its three answers for either truth.
    """
    truth = 1 / (1 + np.exp(-votes.sum(axis=1).astype(float)))
    for _ in range(rounds):
        odds = np.log((truth @ counts + 1) / ((1 - truth) @ counts + 1))
        odds = np.full(len(votes), odds)
        for voter in votes.T:
            for answer in (-1, 0, 1):
                said = voter == answer
                yes = (truth[said] @ counts[said] + 1) / (truth @ counts + 3)
                no = ((1 - truth[said]) @ counts[said] + 1) / ((1 - truth) @ counts + 3)
                odds[said] += np.log(yes / no)
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


def train_classifier(spans: list[list[int]], truth: np.ndarray, steps: int = 300, rate: float = 0.3) -> np.ndarray:
    """Weight of each feature in a logistic regression on soft labels, with a small penalty."""
    weights, squares = np.zeros(FEATURES), np.full(FEATURES, 1e-12)
    if not spans:
        return weights
    row, feature = np.repeat(np.arange(len(spans)), [len(span) for span in spans]), np.concatenate(spans)
    for _ in range(steps):
        error = truth - 1 / (1 + np.exp(-np.bincount(row, weights[feature], len(spans))))
        slope = np.bincount(feature, error[row], FEATURES) / len(spans) - 1e-5 * weights
        squares += slope**2
        weights += rate * slope / np.sqrt(squares)
    return weights


def labels(patterns: list[tuple[int, int]]) -> dict[int, float]:
    """For each vote pattern (with how often it occurs), the probability that such candidates are personal data."""
    if not patterns:
        return {}
    codes, counts = np.array(patterns).T
    votes = np.array([codes // 3 ** i % 3 - 1 for i in range(len(VOTERS) - 1, -1, -1)]).T
    return dict(zip(codes.tolist(), label_by_agreement(votes, counts.astype(float)).tolist()))


def find_personal_data(docs: DataFrame, training_spans: int = 50_000) -> DataFrame:
    """(row, doc_id, strict, added): spans of personal data for each row of ``docs`` (doc_id, text).

    Spans are structs of kind (a place in KINDS), start and end in code points,
    end exclusive. ``strict`` holds all strict matches, ``added`` those loosely
    written candidates that the classifier accepts. The voters' reliability comes from all
    candidates of the corpus, strict ones included, by the counts of the at most 324 vote patterns.
    The classifier is trained on at most ``training_spans`` of them, drawn by hash.
    NULL and empty texts hold nothing.
    """
    span = "kind: int, start: int, end: int"
    scanned = stored(map_rows(docs.select("doc_id", F.xxhash64("text"), "text"), scan,
                              f"doc_id long, content long, strict array<struct<{span}>>, "
                              f"loose array<struct<{span}, pattern: int, features: array<int>>>, "
                              "strict_signs array<struct<pattern: int, features: array<int>>>"), "personal-data")
    candidates = scanned.select("content", F.posexplode(F.concat("strict_signs", F.transform(
        "loose", lambda s: F.struct(s["pattern"].alias("pattern"), s["features"].alias("features"))))).alias("place", "span"))
    truth = labels([tuple(row) for row in candidates.groupBy("span.pattern").count().orderBy("pattern").collect()])
    drawn = candidates.orderBy(F.xxhash64("content", "place"), "span").limit(training_spans).select("span.*").collect()
    weights = F.lit(train_classifier([row["features"] for row in drawn], np.array([truth[row["pattern"]] for row in drawn])))
    total = lambda s: F.aggregate(s["features"], F.lit(0.0), lambda so_far, feature: so_far + F.get(weights, feature))
    added = F.transform(F.filter("loose", lambda s: total(s) > 0), lambda s: s.dropFields("pattern", "features"))
    return scanned.select(F.struct("doc_id", "content").alias("row"), "doc_id", "strict", added.alias("added"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind and start, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
