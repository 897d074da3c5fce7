"""Scoring steps on empty tables and clashing columns, and the lexicon against a plain search."""

from __future__ import annotations

import random
from tillwise.llm import chat, toxicity

CLASHING = "doc_id long, text string, weight string, words string, score string, hits string, `a.b` string"
#: Harmless stand-ins for the words of a real lexicon.
LEXICON = toxicity.Lexicon({"blorp": 2.0, "blo": 0.5, "quux": 1.0}, frozenset({"blorp fish", "old quux"}))


def plain_weight(folded: str) -> float:
    words, total = folded.split(), 0.0
    for i, word in enumerate(words):
        excused = any(words[i - at:i - at + 2] == phrase.split() for phrase in LEXICON.exceptions for at in (0, 1) if i >= at)
        total += 0 if excused else max((w for entry, w in LEXICON.weights.items() if word.startswith(entry)), default=0)
    return total


def test_lexicon_hits_equal_a_plain_search():
    rng = random.Random(29)
    for _ in range(2000):
        folded = toxicity.fold(" ".join(rng.choices(["blorp", "blorps", "BL0RP", "blob", "fish", "old", "quux", "quuxes", "a", "xblorp"], k=rng.randint(0, 9))))
        assert sum(LEXICON.hits(folded).values()) == plain_weight(folded), folded


def test_clashing_columns_and_a_very_long_text(spark):
    rows = [(1, "a blorp"), (1, "a blorp"), (2, None), (3, "calm words " * 300_000), (None, "quux")]
    docs = spark.createDataFrame([(*r, "w", "x", "y", "z", "b") for r in rows], CLASHING)
    scores = sorted((str(r["doc_id"]), r["score"] > 0) for r in toxicity.toxicity(docs, LEXICON).collect())
    assert scores == [("1", True), ("1", True), ("2", False), ("3", False), ("None", True)]
    # Made-up turns, one of them very long.
    turns = spark.createDataFrame([(1, 1, "user", "hi " * 500_000, "s", "t"), (1, 2, "assistant", None, "s", "t")],
                                  "conv_id long, turn long, role string, text string, segments string, turns string")
    found = chat.format_conversations(turns).select(chat.read_turns(chat.formatted_text("segments")).alias("turns")).collect()
    assert [(t["role"], len(t["text"])) for t in found[0]["turns"]] == [("user", 1_500_000), ("assistant", 0)]
