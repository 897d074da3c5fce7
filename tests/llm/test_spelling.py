"""Spelling variants against a comparison of all pairs of made-up words."""

from __future__ import annotations

import random

import pytest

from tillwise.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def plain(n: dict[str, int]) -> set[tuple]:
    near = {a: [b for b in n if one_edit(a, b)] for a in n}
    best = {a: min(bs, key=lambda b: (-n[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in best.items() if n[b] >= 2 * n[a]}

    def root(a):
        while a in form:
            a = form[a]
        return a

    return {(a, form.get(a), root(a), n[a], len(near[a]), n[form[a]] if a in form else None) for a in n}


@pytest.mark.parametrize("cell,leaf", [(4_000, 96), (60, 4)])
def test_equals_comparison_of_all_pairs(spark, scratch_dir, monkeypatch, cell, leaf):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf)
    rng, n = random.Random(cell), {"å" * 30: 5, "å" * 31: 20, "abcde": 1, "abcdf": 2, "abcff": 4, "abfff": 8, "affff": 16}
    for _ in range(700):
        word = "".join(rng.choice("abeéñz") for _ in range(rng.randint(1, 9)))
        n[word] = rng.randint(1, 40)
    words = spark.createDataFrame(list(n.items()), "word string, n long").repartition(3)
    assert {tuple(r) for r in spelling.variants(words, f"{scratch_dir}/words").collect()} == plain(n)


def test_words_of_odd_texts(spark, scratch_dir):
    rows = [(None,), ("",), ("12 --",), ("Straße STRASSE straße",), ("ÉTUDE étude Étude",), ("don't " * 300_000,)]
    docs = spark.createDataFrame([(*r, 1, "a") for r in rows], "text string, n int, word string")
    assert {tuple(r) for r in spelling.word_counts(docs, 3, 1).collect()} == {
        ("straße", 2), ("strasse", 1), ("Étude", 2), ("étude", 1), ("don", 300_000)}
    none = spelling.word_counts(docs.limit(0), 3, 1)
    assert spelling.variants(none, f"{scratch_dir}/words").count() == 0
