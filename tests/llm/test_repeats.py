"""Removal of repeated passages against a plain version on made-up documents."""

from __future__ import annotations

import random

import pytest

from tillwise.llm import repeats

SCHEMA = "doc_id long, text string, runs string, start string, spans string"


def plain(rows: list[tuple], window: int) -> list[tuple]:
    first, out = {}, []
    words = [(k, (t or "").encode().split()) for k, t in rows]
    windows = lambda w: ((i, tuple(w[i:i + window])) for i in range(len(w) - window + 1))
    for k, w in words:
        for _, passage in windows(w) if k is not None else ():
            first[passage] = min(first.get(passage, k), k)
    for k, w in words:
        gone = {j for i, p in windows(w) if k is not None and first[p] < k for j in range(i, i + window)}
        out.append((k, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return sorted(out, key=str)


def found(spark, rows: list[tuple], folder: str, window: int) -> list[tuple]:
    docs = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA).repartition(3)
    left = repeats.without_repeats(docs, repeats.repeated_spans(docs, folder, window))
    return sorted([(r["row"]["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in left.collect()], key=str)


@pytest.mark.parametrize("window", [50, 20, 7, 2])
def test_equals_brute_force(spark, scratch_dir, window):
    rng = random.Random(window)
    passages = [[f"{rng.choice('abcdef')}{rng.randint(0, window)}" for _ in range(rng.randint(5, 90))] for _ in range(8)] + [["x"] * 70]
    rows = []
    for k in range(120):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(passages)[rng.choice([0, 0, 3]):] if rng.random() < 0.8 else [f"u{rng.randint(0, 9999)}" for _ in range(rng.randint(1, 40))]
        if words and rng.random() < 0.2:
            words[rng.randrange(len(words))] = "edit"
        rows.append((k if rng.random() > 0.03 else None, " ".join(words)))
    # A repeated row, an id with two texts, and texts without words.
    rows += [rows[3], (rows[5][0], rows[7][1]), (900, None), (901, " \n\t ")]
    expected = plain(rows, window)
    assert found(spark, rows, f"{scratch_dir}/spans", window) == expected
    assert sum(r[2] for r in expected) > 1000


def test_one_text_copied_many_times_and_a_very_long_one(spark, scratch_dir):
    text = " ".join(f"w{k}" for k in range(80))
    long = " ".join(f"v{k % 7919}" for k in range(300_000))
    rows = [(k, text) for k in range(300)] + [(1000, long), (1001, f"before {long[:3000]} after {text}")]
    assert found(spark, rows, f"{scratch_dir}/spans", 50) == plain(rows, 50)


def test_no_documents(spark, scratch_dir):
    assert found(spark, [], f"{scratch_dir}/spans", 50) == []
