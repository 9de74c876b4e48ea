"""The document operators against plain versions of the same rules, on made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import time

import pytest
import regex
import xxhash

from playlens.llm import queries
from playlens.llm.decontamination import find_leaks, without_leaks
from playlens.llm.language_model import score_documents
from playlens.llm.licences import EQUIVALENT, find_licences, known_licences
from playlens.llm.line_dedup import common_blocks, patience_matches, repeated_passages, without_repeated_passages
from playlens.llm.line_quality import judge_documents, keep_good_documents
from playlens.llm.mixing import count_copies, fit_budget, knapsack, mix_sources
from playlens.llm.personal_data import find_personal_data, loose_spans, vote
from playlens.llm.queries import document_personal_data
from playlens.llm.secrets import KINDS, secret_report
from playlens.llm.simhash import keep_one_of_each, links_within, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, source string"
LETTERS = random.Random(5)


def sentence(n: int, seed: int) -> str:
    """n made-up words that hardly recur elsewhere."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=7)) for _ in range(n))


ODD_TEXTS = [None, "", " \n\t ", "one", "one two", "é" * 50, "x" * 100_000, "a b c d e " * 3000, "A\x00b   c\r\nd\n\n"]


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary and odd texts, copies, repeated rows, NULL ids, and columns that clash with working names."""
    texts = ODD_TEXTS + [sentence(60, i) + "\n" + sentence(40, i + 100) for i in range(12)]
    texts += [texts[-1], texts[-1] + " more", texts[-2].upper()]
    rows = [(i, text, ["a", "b", None, ""][i % 4]) for i, text in enumerate(texts)]
    rows += [rows[-1], rows[-1], (None, texts[12], "a"), (None, None, None), (3, texts[12], "b")]
    return spark.createDataFrame([(*row, 1, "x", 2, 3) for row in rows],
                                 COLUMNS + ", row int, doc string, cut_lines int, copies int")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words, lines = WORD.findall(text), text.split("\n")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    twice = {w for w, group in itertools.groupby(sorted(windows)) if len(list(group)) > 1}
    covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines)), len(covered),
            len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_quality_measures_equal_a_plain_count(docs):
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    got = sorted((str(r["doc_id"]), *(r[c] for c in columns)) for r in judge_documents(docs).collect())
    assert got == sorted((str(r["doc_id"]), *plain_measures(r["text"])) for r in docs.collect())


def test_lines_that_a_host_repeats_are_cut_but_copies_are_no_boilerplate(spark):
    banner, hollow = "home news sport weather contact", "home news sport weather contact\nabout terms privacy imprint help"
    rows = [(i, f"{banner}\n{sentence(30, i)}\nabout terms privacy imprint help", "news") for i in range(40)]
    rows += [(100, hollow + "\nthree own words", "news")]
    rows += [(200 + i, sentence(30, 7000) + "\n" + sentence(30, 7001), "copies") for i in range(60)]
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = {r["doc_id"]: r["text"] for r in keep_good_documents(docs).collect()}
    assert kept[3] == sentence(30, 3)
    assert 100 not in kept
    assert kept[259] == rows[-1][1] and len(kept) == 100


def test_long_menus_are_cut_whatever_share_of_a_page_they_are(spark):
    menu = "\n".join(sentence(2, 8000 + i) for i in range(20))
    docs = spark.createDataFrame([(i, f"{menu}\n{sentence(60, i)}", "shop") for i in range(40)], COLUMNS)
    assert {r["doc_id"]: r["text"] for r in keep_good_documents(docs).collect()} == {i: sentence(60, i) for i in range(40)}


def plain_simhash(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(codes: list[int], distance: int) -> list[int]:
    """Smallest place reachable from each code, by comparing all pairs until nothing changes."""
    label = list(range(len(codes)))
    near = [(i, j) for i, j in itertools.combinations(range(len(codes)), 2) if (codes[i] ^ codes[j]).bit_count() <= distance]
    while any(label[i] != label[j] for i, j in near):
        for i, j in near:
            label[i] = label[j] = min(label[i], label[j])
    return label


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs):
    rows = [r for r in docs.collect()]
    codes = [plain_simhash(r["text"]) for r in rows]
    label = plain_components(codes, 3)
    smallest = lambda group: min((r["doc_id"] for r, g in zip(rows, label) if g == group and r["doc_id"] is not None), default=None)
    expected = sorted(str((r["doc_id"], f"{code:016x}", smallest(group))) for r, code, group in zip(rows, codes, label))
    got = near_duplicates(docs).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(str(tuple(r)) for r in got) == expected
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(label))


def test_the_index_joins_all_near_codes_in_dense_and_sparse_groups():
    pick = random.Random(1)
    center = pick.getrandbits(64)
    dense = {center ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 5))) for _ in range(700)}
    codes = sorted(dense | {pick.getrandbits(64) for _ in range(300)})
    signed = {c: c - (1 << 64) * (c >> 63) for c in codes}
    label = dict(zip(signed.values(), plain_components(codes, 3)))
    found = {c: c for c in label}

    def top(c):
        while found[c] != c:
            c = found[c]
        return c

    for a, b in links_within(list(signed.values()), 3):
        assert label[a] == label[b]
        found[top(a)] = top(b)
    assert len({top(c) for c in label}) == len(set(label.values()))


def test_patience_alignment_keeps_order_and_finds_moved_context():
    old, new = [1, 2, 3, 4, 5, 6, 9, 9], [7, 2, 3, 8, 5, 6, 1, 9, 9]
    matches = patience_matches(old, new)
    assert matches == [(1, 1), (2, 2), (4, 4), (5, 5), (6, 7), (7, 8)]
    assert common_blocks(old, new, [10] * len(new), 20) == [1, 2, 4, 5, 7, 8]
    assert common_blocks([1, 2], [3, 4], [9, 9], 1) == []


def test_repeated_passages_go_from_the_later_document_only(spark, docs, no_docs):
    shared = "\n".join(sentence(20, 900 + i) for i in range(3))
    rows = [(1, sentence(40, 1) + "\n" + shared, "a"), (2, shared + "\n" + sentence(40, 2), "a"),
            (3, "short line\n" + sentence(40, 3), "a"), (4, "short line\n" + sentence(40, 4), "a"), (5, shared, "a")]
    table = spark.createDataFrame(rows, COLUMNS)
    left = {r["doc_id"]: r["text"] for r in without_repeated_passages(table).collect()}
    assert left == {1: rows[0][1], 2: sentence(40, 2), 3: rows[2][1], 4: rows[3][1]}
    assert {(r["doc_id"], tuple(r["sources"])) for r in repeated_passages(table).collect()} == {(2, (1,)), (5, (1,))}
    assert without_repeated_passages(docs).columns == docs.columns
    assert without_repeated_passages(no_docs).count() == 0


def test_passages_held_twice_or_moved_are_found():
    passage, long = [1, 2, 3], [10] * 20
    assert common_blocks([7, *passage, 8, *passage, 9], [4, *passage, 5], long[:5], 30) == [1, 2, 3]
    assert common_blocks(passage, [4, *passage, 5, *passage, 6], long[:9], 30) == [1, 2, 3, 5, 6, 7]
    assert common_blocks([*passage, 4, 5, 6], [4, 5, 6, *passage], long[:6], 30) == [0, 1, 2, 3, 4, 5]


def test_a_passage_goes_on_past_one_changed_line():
    ten = [10] * 7
    assert common_blocks([1, 2, 3, 4, 5, 6, 7], [1, 2, 3, 40, 5, 6, 9], ten, 30) == [0, 1, 2, 4, 5]
    assert common_blocks([1, 2, 3, 4, 5, 6, 7], [1, 2, 3, 40, 41, 6, 7], ten, 30) == [0, 1, 2]
    assert common_blocks([1, 2, 3, 4, 5, 6, 7], [1, 20, 30, 4, 50, 60, 7], ten, 30) == []


def test_every_repeated_passage_is_found(spark):
    # Made-up pages of few distinct lines, so that passages repeat, move and overlap by chance.
    pick = random.Random(5)
    choices = ["", *(f"{word} " * 6 for word in "abcdefghijklmnopqrst")]
    pages = [pick.choices(choices, k=pick.randrange(30)) for _ in range(150)]
    table = spark.createDataFrame([(i, "\n".join(page)) for i, page in enumerate(pages)], "doc_id long, text string")
    cut = {r["doc_id"]: set(r["cut_lines"]) for r in repeated_passages(table, 18).collect()}

    earlier, passages, lines = set(), {}, set()
    for i, page in enumerate(pages):
        blocks = [(a, b) for a in range(len(page)) for b in range(a + 1, len(page) + 1)
                  if page[a] and page[b - 1] and sum(map(bool, page[a:b])) >= 3]
        repeated = {j for a, b in blocks if tuple(page[a:b]) in earlier for j in range(a, b)}
        if repeated:
            passages[i] = repeated
        assert all(page[j] in lines for j in cut.get(i, ()) if page[j])
        earlier |= {tuple(page[a:b]) for a, b in blocks}
        lines |= set(page)
    assert len(passages) > 20 and all(passages[i] <= cut.get(i, set()) for i in passages)


def test_a_passage_leads_to_the_first_document_with_all_of_it(spark):
    a, b = sentence(18, 601), sentence(18, 602)
    texts = [a, b, f"{a}\n{b}", f"{sentence(9, 603)}\n{a}\n{b}", f"{a}\n{sentence(9, 604)}\n{b}"]
    table = spark.createDataFrame([(i, text, "a") for i, text in enumerate(texts)], COLUMNS)
    assert [(r["doc_id"], r["cut_lines"], r["sources"]) for r in repeated_passages(table).collect()] == [(3, [1, 2], [2])]


def test_leaks_equal_exact_containment_in_every_pair(spark, docs, no_docs):
    items = [sentence(14, 500 + i) for i in range(8)] + ["too short", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    pick = random.Random(3)
    texts = []
    for i in range(60):
        words = items[i % 8].split()
        for _ in range(i % 3):
            words[pick.choice((0, 5, 13))] = "changed"
        texts.append(f"{sentence(pick.randint(0, 900), i)} {' '.join(words).upper()}, {sentence(30, i + 99)}")
    table = spark.createDataFrame([(i, text, "a") for i, text in enumerate(texts)], COLUMNS)
    runs = lambda text: {tuple(w[i:i + 5]) for w in [re.findall(r"\w+", (text or "").lower())] for i in range(len(w) - 4)}
    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
                if runs(item) and len(runs(item) & runs(text)) / len(runs(item)) >= 0.8}
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(table, benchmark).collect()} == expected and expected
    clean = without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert without_leaks(no_docs, benchmark).count() == 0 and without_leaks(table, benchmark.limit(0)).count() == 60


def test_knapsack_reaches_the_best_total():
    pick = random.Random(2)
    for _ in range(40):
        sizes = sorted(pick.sample(range(2, 40), 4))
        counts = [pick.randint(0, 3) for _ in sizes]
        budget = pick.randint(0, 150)
        totals = (sum(s * n for s, n in zip(sizes, take)) for take in itertools.product(*[range(c + 1) for c in counts]))
        taken = knapsack(sizes, counts, budget)
        assert all(taken <= counts) and taken @ sizes == max(t for t in totals if t <= budget)


def test_large_budgets_are_met_to_the_word():
    import numpy as np
    sizes = np.arange(1, 3000)
    counts = np.full(len(sizes), 7)
    taken = fit_budget(sizes, counts, 12_345_678)
    assert (taken <= counts).all() and taken @ sizes == 12_345_678


def test_mix_meets_its_targets_and_repeats(spark, docs, no_docs):
    rows = [(i, sentence(1 + i % 50, i), ["a", "b", "b", "c", "c", "c", None][i % 7]) for i in range(700)]
    table = spark.createDataFrame(rows, COLUMNS)
    got = count_copies(table).collect()
    sizes, taken, targets = {}, {}, {}
    for r in got:
        source = rows[r["doc_id"]][2]
        sizes[source] = sizes.get(source, 0) + r["size"]
        taken[source] = taken.get(source, 0) + r["size"] * r["copies"]
        targets[source] = r["target"]
        assert r["copies"] <= 2 and r["size"] == len(rows[r["doc_id"]][1].split())
    weights, share = {"a": 3, "b": 1, "c": 2, None: 3}, {}
    budget, open_sources = 1.5 * sum(sizes.values()), set(sizes)
    while True:  # share out, fix those above their limit, share out the excess
        level = (budget - sum(share.values())) / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * level > 2 * sizes[s]}
        if not full:
            break
        share |= {s: 2 * sizes[s] for s in full}
        open_sources -= full
    share |= {s: weights[s] * level for s in open_sources}
    assert targets == pytest.approx(share) and taken == pytest.approx(share, abs=1)
    assert sorted(map(str, got)) == sorted(map(str, count_copies(table.repartition(5)).collect()))
    assert count_copies(docs).count() == docs.count() and mix_sources(docs).columns == docs.columns
    assert mix_sources(no_docs).count() == 0


def plain_secrets(text: str | None) -> list[str]:
    spans = []
    for number, kind in enumerate(k for k in KINDS if k.certain):
        for m in re.finditer(kind.pattern.replace("{24,}", "+"), text or ""):
            if len(m[kind.value_group]) >= kind.min_length:
                spans.append((m.start(), number, f"{kind.name}:{m.start()}:{m.end()}"))
    return [span for *_, span in sorted(spans)]


def test_secrets_equal_plain_matches_and_link_weak_parts(spark, docs):
    # All credentials here are made up for the test.
    texts = ODD_TEXTS + [
        'é password = "hunter22" token:abc API_KEY=token=abcdefg "', "AKIA" + "A1" * 10 + " AKIA12 " + "0af3" * 9,
        "password=token: abcdef secret='" + "f" * 30, "login: maria and Xk3mPq9vTz2LwR8sYb4N at ssh://host.example/",
        "Xk3mPq9vTz2LwR8sYb4N alone", "login: maria alone", "ssh://host.example/ alone"]
    table = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], COLUMNS)
    got = {r["doc_id"]: r for r in secret_report(table).collect()}
    for i, text in enumerate(texts):
        assert got[i]["certain_spans"] == ",".join(plain_secrets(text))
    linked = [span.split(":")[0] for span in got[len(texts) - 4]["spans"].split(",")]
    assert linked == ["identifier", "random", "endpoint"]
    assert [got[i]["spans"] for i in range(len(texts) - 3, len(texts))] == ["", "", ""]
    assert secret_report(docs).count() == docs.count()


def test_parts_of_a_login_are_linked_across_a_paragraph_and_past_long_values(spark):
    # All credentials here are made up for the test.
    key, filler = "Xk3mPq9vTz2LwR8sYb4N", "\n".join(["colour = blue"] * 40)
    texts = [f"ssh://host.example/\n{filler}\n{key}", f"https://host.example/{'a/' * 150}\n\n{key}",
             f"ssh://host.example/\n\n{filler}\n\n{key}"]
    table = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], COLUMNS)
    got = {r["doc_id"]: re.findall("[a-z]+", r["spans"]) for r in secret_report(table).collect()}
    assert got == {0: ["endpoint", "random"], 1: ["endpoint", "random"], 2: []}


def plain_personal(text: str | None) -> list[tuple[int, int, int]]:
    text, digits = text or "", lambda s: re.sub(r"\D", "", s)

    def luhn(s):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(s[::-1])) % 10 == 0

    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return [(kind, *m.span()) for kind, (pattern, check) in enumerate(checks) for m in re.finditer(pattern, text) if check(m[0])]


def test_personal_data_equals_plain_matches_and_adds_agreed_ones(spark, docs):
    # All addresses and numbers here are made up for the test.
    texts = ODD_TEXTS + [
        "é a@b@c.de x.y+z@mail-1.example.com. @no.name me@@you.org", "1.2.3.4.5 256.1.1.1 010.0.0.255",
        "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "+1 (961) 555-6946 and +12 and +4930123456789012345",
        "phone (212) 555-0142", "call 212-555-0143", "part no. 2024-10-11 000"] + ["tel +1 212 555 0144, card 4111111111111111"] * 20
    table = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], COLUMNS)
    got = {r["doc_id"]: r for r in find_personal_data(table).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in got[i]["strict"]] == plain_personal(text)
    at = len(ODD_TEXTS) + 4
    assert [tuple(s) for s in got[at]["added"]] == [(3, 6, 20)] and got[at + 1]["added"] and not got[at + 2]["added"]
    assert find_personal_data(docs).count() == docs.count()


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # All addresses and numbers here are made up for the test.
    texts = ["1.2.3.4 or 5.6.7.8", "card 4111 1111 1111 1111", "a@b.de, c@d.de, +49 301 234567", None]
    spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert got == {0: (0, 2, 0, 0), 1: (0, 0, 1, 0), 2: (2, 0, 0, 1), 3: (0, 0, 0, 0)}


def test_span_classifier_beats_plain_voting(spark):
    """Phone numbers after a word that no voter knows, and part numbers in the same formats after another."""
    # All numbers here are made up for the test.
    pick, texts, truth = random.Random(8), [], []
    for i in range(600):
        digits = [pick.randint(200, 989), pick.randint(200, 999), pick.randint(1000, 9999)]
        personal = i % 2 == 0
        known = pick.random() < 0.5  # half of them also carry a sign that the voters know
        form = "{}-{}-{}" if pick.random() < (0.7 if personal else 0.3) else "{}{}{}"
        sign = ("phone " if personal else "serial ") if known else ""
        texts.append(f"{sentence(3, i)} {sign}{'handy' if personal else 'gizmo'} {form.format(*digits)} end")
        truth.append(personal)
    got = {r["doc_id"]: bool(r["added"]) for r in
           find_personal_data(spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], COLUMNS)).collect()}
    voted = [any(sum(vote(text, *span)) > 0 for span in loose_spans(text, [])) for text in texts]
    right = lambda answers: sum(answer == true for answer, true in zip(answers, truth)) / len(truth)
    assert right([got[i] for i in range(len(texts))]) > max(0.75, right(voted) + 0.2)


@pytest.mark.parametrize("run", ["7", "a", "-", "A1b", "\n-", "1.", "user "])
def test_long_runs_of_one_sign_are_read_once(spark, run):
    table = spark.createDataFrame([(1, run * (400_000 // len(run)), "a")], COLUMNS)
    began = time.monotonic()
    for found in (find_personal_data(table), secret_report(table), find_licences(table, known_licences(spark))):
        assert found.count() == 1 and found.collect()
    assert time.monotonic() - began < 60


def test_foreign_text_before_a_licence_counts(spark):
    mit = next(r["text"] for r in known_licences(spark).collect() if r["licence"] == "MIT" and len(r["text"]) > 100)
    rows = [(1, "这是一个文本\n© 2020\n" + mit, "a"), (2, "-- © 2020 某人\n" + mit, "a")]
    got = find_licences(spark.createDataFrame(rows, COLUMNS), known_licences(spark)).collect()
    assert {r["doc_id"]: r["licence"] for r in got} == {1: None, 2: "MIT"}


def test_licences_match_whatever_their_form(spark, docs):
    mit = next(r["text"] for r in known_licences(spark).collect() if r["licence"] == "MIT" and len(r["text"]) > 100)
    disguised = "(c) 2020 Someone\n" + mit.split("\n", 1)[1].replace('"', "''").replace("sublicense", "sub-licence").upper()
    rows = [(1, disguised, "a"), (2, "text\nlicensed under the  MIT licence\nend", "a"), (3, mit + " but", "a"), (4, None, "a"), (5, "", "a")]
    got = {r["doc_id"]: r for r in find_licences(spark.createDataFrame(rows, COLUMNS), known_licences(spark)).collect()}
    assert [got[i]["licence"] for i in range(1, 6)] == ["MIT", None, None, None, None]
    assert got[2]["notices"] == ["MIT"] and got[3]["notices"] == [] and got[4]["digest"] is None
    assert find_licences(docs, known_licences(spark)).count() == docs.count()


def test_common_licences_are_known_with_and_without_titles(spark):
    known = known_licences(spark)
    texts = {}
    for r in known.collect():
        texts.setdefault(r["licence"], r["text"])
    apache = texts["Apache-2.0"].split("APPENDIX")[0]
    rows = [("MIT", "MIT License\n\n" + texts["MIT"].replace("<year>", "2021")), ("Apache-2.0", apache), ("GPL-3.0", texts["GPL-3.0"]),
            ("BSD-3-Clause", "BSD 3-Clause License\n\n" + texts["BSD-3-Clause"].replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")
             .replace("name of the copyright holder", "name of Example Works")),
            ("MPL-2.0", texts["MPL-2.0"]), ("CC0-1.0", texts["CC0-1.0"]), ("CC-BY-SA-4.0", texts["CC-BY-SA-4.0"])]
    docs = spark.createDataFrame([(i, text, "a") for i, (_, text) in enumerate(rows)], COLUMNS)
    assert {r["doc_id"]: r["licence"] for r in find_licences(docs, known).collect()} == {i: name for i, (name, _) in enumerate(rows)}


def plain_canonical(text: str) -> str:
    lines = []
    for line in text.lower().split("\n"):
        bare = regex.sub(r"^[^\p{L}\p{N}]*", "", line)
        marked = "(c)" in line[:len(line) - len(bare) + 2] or "©" in line[:len(line) - len(bare)]
        if not (marked or regex.match(r"copyright\s*(\(c\)|©|[0-9<\[{])", bare) or regex.fullmatch(r"all rights reserved[^\p{L}\p{N}]*", bare)):
            lines.append(line)
    words = " ".join(regex.findall(r"[\p{L}\p{N}]+", "\n".join(lines)))
    for variant, usual in EQUIVALENT:
        words = words.replace(variant, usual)
    return words


def test_licences_equal_a_comparison_with_every_known_text(spark):
    known = spark.createDataFrame([("A", "You may copy, share\nand organise this work."), ("B", "No warranty; use it."),
                                   ("C", "© 2001 Nobody"), ("D", "You may copy it")], "licence string, text string")
    pick = random.Random(11)
    parts = ["You may copy, share", "you MAY copy share", "and organize this work", "And organise, this work!", "no warranty -- use it",
             "No warranty; use it.", "Copyright 2020 Some One", "  (C) Some One", "-- © 1999", "All rights reserved.", "", "you may copy it", "文"]
    texts = ["\n".join(pick.choices(parts, k=pick.randint(1, 4))) for _ in range(400)]
    forms = {plain_canonical(r["text"]): r["licence"] for r in known.collect() if plain_canonical(r["text"])}
    got = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), known).collect()
    assert len(got) == len(texts) and len({r["licence"] for r in got}) == 4
    for r in got:
        text = texts[r["doc_id"]]
        assert r["licence"] == forms.get(plain_canonical(text))
        assert r["notices"] == sorted({forms[line] for line in map(plain_canonical, text.split("\n")) if line in forms})


def test_no_documents_give_no_rows(spark, no_docs):
    for found in (judge_documents(no_docs), keep_good_documents(no_docs), find_personal_data(no_docs), secret_report(no_docs),
                  find_licences(no_docs, known_licences(spark)), near_duplicates(no_docs), keep_one_of_each(no_docs), count_copies(no_docs),
                  score_documents(no_docs, no_docs["doc_id"] % 10 == 0)):
        assert found.count() == 0


def test_texts_of_very_many_lines_lose_a_common_line(spark):
    """Half a million lines, half of them a banner of the host."""
    # Invented pages.
    long = "\n".join(f"a{i} b{i} c{i} d{i}\nread our terms" for i in range(250_000))
    rows = [(i, f"{sentence(30, i)}\nread our terms", "a") for i in range(30)] + [(99, long, "a")]
    began = time.monotonic()
    left = {r["doc_id"]: r["text"] for r in keep_good_documents(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert left == {i: text.replace("\nread our terms", "") for i, text, _ in rows}
    assert time.monotonic() - began < 60


def test_every_query_runs_on_odd_tables(spark, data_root):
    for name in ("benchmark_leaks", "repeated_document_passages", "document_quality", "document_secrets",
                 "document_personal_data", "document_licences", "near_duplicate_documents", "source_mix", "speaker_dialogues",
                 "document_likelihood"):
        assert getattr(queries, name)(spark, f"{data_root}/odd").count() > 0, name


def test_secret_digest_covers_certain_spans(spark, data_root):
    got = queries.document_secrets(spark, f"{data_root}/sf0.001").collect()
    texts = {r["doc_id"]: r["text"] for r in queries.read_table(spark, f"{data_root}/sf0.001", "documents").collect()}
    for r in got:
        assert r["base_sha256"] == hashlib.sha256(",".join(plain_secrets(texts[r["doc_id"]])).encode()).hexdigest()
