"""Speaker rotation, language-model scores and the pipeline."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playlens.llm.dialogues import rotate_speakers
from playlens.llm.language_model import score_documents

# Invented chat turns.
TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "Ann", "hello <|im_end|>"), (1, 2, "Bob", "héllo"), (1, 3, "Ann", "bye"),
    (1, 3, "Ann", "bye"), (2, 0, "system", "alone"), (3, None, None, None), (None, 0, "Ann", "lost"), (1, 600, "Bob", "late"),
]


def test_each_speaker_is_the_assistant_once(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    got = {(r["conv_id"], r["part"], r["speaker"]): r for r in rotate_speakers(turns).collect()}
    assert set(got) == {(1, 0, "Ann"), (1, 0, "Bob"), (1, 1, "Ann"), (1, 1, "Bob"), (3, 0, "unknown"), (None, 0, "Ann")}
    ann = got[1, 0, "Ann"]
    assert ann["text"].startswith("<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>assistant\nhello")
    assert "<|im_start|>user name=Bob\nhéllo<|im_end|>\n" in ann["text"]
    assert [ann["text"][m["start"]:m["end"]] for m in ann["mask"]] == ["hello <| im_end|><|im_end|>", "bye<|im_end|>"]
    bob = got[1, 0, "Bob"]
    assert [bob["text"][m["start"]:m["end"]] for m in bob["mask"]] == ["héllo<|im_end|>"]
    assert rotate_speakers(turns.limit(0)).count() == 0


def plain_rendering(turns: list[tuple], speaker: str) -> tuple[str, list[tuple[int, int]]]:
    text, mask = "", []
    for _, role, said in sorted(turns):
        name = re.sub(r"[^\w.-]", "_", role)
        text += "<|im_start|>" + {"system": "system", speaker: "assistant"}.get(role, f"user name={name}") + "\n"
        start, text = len(text), text + said + "<|im_end|>"
        mask += [(start, len(text))] if role == speaker else []
        text += "\n"
    return text, mask


def test_renderings_equal_plain_ones(spark):
    # Invented chat turns.
    pick = random.Random(3)
    turns = [(pick.randint(1, 60), pick.randint(0, 9), pick.choice(["system", "Ann", "Bob B", "Zoé", "a|b"]),
              "".join(pick.choices("ab é\n𝄞", k=pick.randint(0, 12)))) for _ in range(400)]
    dialogues: dict[int, set[tuple]] = {}
    for conversation, *turn in turns + turns[:50]:
        dialogues.setdefault(conversation, set()).add(tuple(turn))
    want = {(i, speaker): plain_rendering(list(said), speaker) for i, said in dialogues.items()
            for speaker in {role for _, role, _ in said} - {"system"}}
    rows = rotate_speakers(spark.createDataFrame(turns + turns[:50], "conv_id long, turn int, role string, text string")).collect()
    assert len(rows) == len(want)
    assert {(r["conv_id"], r["speaker"]): (r["text"], [tuple(m) for m in r["mask"]]) for r in rows} == want


def test_parts_join_to_the_whole_rendering(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    whole = {(r["conv_id"], r["speaker"]): r for r in rotate_speakers(turns, turns_per_part=1000).collect()}
    joined, masks = {}, {}
    for r in sorted(rotate_speakers(turns, turns_per_part=2).collect(), key=lambda r: r["part"]):
        key = r["conv_id"], r["speaker"]
        assert r["offset"] == len(joined.get(key, ""))
        joined[key] = joined.get(key, "") + r["text"]
        masks[key] = masks.get(key, []) + [(r["offset"] + m["start"], r["offset"] + m["end"]) for m in r["mask"]]
    assert joined == {key: r["text"] for key, r in whole.items()}
    assert masks == {key: [tuple(m) for m in r["mask"]] for key, r in whole.items()}


@pytest.fixture(scope="module")
def scored(spark):
    pick = random.Random(4)
    syllables = ["ka", "lo", "mi", "tu", "re", "shen"]
    text = lambda: " ".join("".join(pick.choices(syllables, k=pick.randint(4, 6))) for _ in range(pick.randint(1, 200)))
    rows = [(i, text().capitalize()) for i in range(300)] + [(300, None), (301, ""), (302, "zzz ZZZ\n"), (302, "zzz ZZZ\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return rows, score_documents(docs, F.col("doc_id") % 10 == 0, frequent_words=50, frequent_runs=500).collect()


def test_word_baseline_equals_a_plain_count(scored):
    rows, got = scored
    tokens = lambda text: re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + [None]
    count = Counter(token for i, text in rows if i % 10 for token in tokens(text))
    total, kinds = sum(count.values()), len(count)
    plain = sorted((i, len(tokens(t)), sum(count[w] > 0 for w in tokens(t)),
                    round(sum(math.log10((count[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in tokens(t)), 6)) for i, t in rows)
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in got) == plain
    assert {r["train_tokens"] for r in got} == {total}


def test_model_comes_near_the_entropy_of_held_out_text(scored):
    # A word has 4 to 6 of 6 syllables, each as likely; a syllable has 14 / 6 letters on average.
    entropy = (math.log2(3) + 5 * math.log2(6)) / (5 * 14 / 6 + 1)
    held_out = [r["bits_per_byte"] for r in scored[1] if r["held_out"] and r["n_tokens"] > 20]
    assert held_out and entropy * 0.95 < np.mean(held_out) < entropy * 1.2


def test_pipeline_hands_documents_from_stage_to_stage(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert left.columns == docs.columns and 0 < left.count() <= docs.count()
        docs = left
    assert corpus_pipeline.run(spark, folder).where("copies < 1").count() == 0
