"""Grouping spelling variants of words: typos under the word they stand for.

One inserted, deleted or replaced letter changes how often letters occur by two at
most. Words are therefore placed in k-d trees over their letter counts, one for each
group of lengths. A search enters only the boxes that its word can reach by one edit,
first among the cells that Spark deals out, then inside a cell, and compares the order
of letters with what it finds there. Words of one length are searched for replaced
letters, words one letter longer for inserted ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.text import col, slices

#: Words are runs of these letters; only A-Z are lower-cased.
LETTERS = "A-Za-zÀ-ÿ"
PIECES = re.compile(rf"[\s\S]{{1,1000000}}[{LETTERS}]*")
COUNTED = 200_000
CELL_WORDS, SAMPLE_WORDS, LEAF_WORDS, PAIRS = 4_000, 100_000, 96, 1 << 21
#: Column of each letter's count: a-z, then one for all others. A count is held as two bits: at least one, at least two.
OTHERS = 26
COLUMN = np.full(256, OTHERS)
COLUMN[ord("a"):ord("z") + 1] = np.arange(26)
BITS = [np.uint64(1 << k) for k in range(2 * OTHERS + 2)]
NEAR = "word string, n long, n_near long, form_n long, form string"


def word_counts(docs: DataFrame, letters: int, least: int, text_col: str = "text") -> DataFrame:
    """(word, n): how often each word of at least ``letters`` letters occurs, if ``least`` times or more.

    A null text has no words. Repeated rows count again.
    """
    word = re.compile(rf"[{LETTERS}]{{{letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        as_batch = lambda: pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])
        for batch in slices(batches):
            for text in batch.column("text"):
                for piece in PIECES.finditer((text.as_py() or "").encode().lower().decode()):
                    found.update(word.findall(piece[0]))
                    if len(found) > COUNTED:
                        yield as_batch()
                        found.clear()
        yield as_batch()

    counted = docs.select(col(text_col).cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class Words(NamedTuple):
    """Letters of words, one row each and padded with zeros, their lengths, and their letter counts as bits."""

    letters: np.ndarray
    length: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, words: pa.Array) -> Words:
        plain = [w.encode("latin-1") for w in words.to_pylist()]
        length = np.fromiter(map(len, plain), np.int64, len(plain))
        width = int(length.max(initial=1))
        letters = np.array(plain, dtype=f"S{width}").view(np.uint8).reshape(len(plain), width)
        times = np.zeros((len(plain), OTHERS + 1), np.int64)
        for column in letters.T:
            rows = np.flatnonzero(column)
            times[rows, COLUMN[column[rows]]] += 1
        counts = np.zeros(len(plain), np.uint64)
        for k in range(OTHERS + 1):
            counts |= (times[:, k] > 0) * BITS[2 * k] | (times[:, k] > 1) * BITS[2 * k + 1]
        return cls(letters, length, counts)


def even_bit(counts: np.ndarray) -> tuple[np.uint64, float]:
    """The bit that splits the words most evenly, and the share of the smaller half."""
    share = np.array([np.count_nonzero(counts & b) for b in BITS]) / len(counts)
    best = np.argmin(abs(share - 0.5))
    return BITS[best], min(share[best], 1 - share[best])


class Cells:
    """The upper part of the trees: which cell a word lies in, and which ones an edit of it can reach."""

    def __init__(self, sample: Words, cell_share: float):
        self.groups, self.n = [], 0
        lengths, at = np.sort(sample.length), 0
        while at < len(lengths) or not self.groups:
            end = np.searchsorted(lengths, lengths[min(len(lengths) - 1, int(at + cell_share * len(lengths)))], "right") if len(lengths) else 0
            last = (len(lengths) - end) < cell_share * len(lengths) / 2 or end >= len(lengths)
            top = np.inf if last else lengths[end - 1]
            low = self.groups[-1][0] if self.groups else -1
            inside = sample.counts[(sample.length > low) & (sample.length <= top)]
            self.groups.append((top, self.split(inside, cell_share * len(lengths))))
            if last:
                break
            at = end

    def split(self, counts: np.ndarray, most: float):
        if len(counts) > max(most, 8):
            bit, share = even_bit(counts)
            if share > 0.05:
                has = counts & bit > 0
                return bit, self.split(counts[~has], most), self.split(counts[has], most)
        self.n += 1
        return self.n - 1

    def reach(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word, cell, home) for every cell that holds the word or may hold a near one."""
        found, low = [], -1
        for top, tree in self.groups:
            same = (words.length > low) & (words.length <= top)
            longer = (words.length + 1 > low) & (words.length + 1 <= top) & ~same
            rows = np.flatnonzero(same | longer)
            stack = [(tree, rows, np.ones(len(rows), int), same[rows].astype(int))]
            while stack:
                node, at, up, down = stack.pop()
                if not len(at):
                    continue
                if isinstance(node, int):
                    found.append((at, np.full(len(at), node), same[at] & (up == 1) & (down == 1)))
                    continue
                for branch, *rest in branches(node[0], words.counts[at], up, down):
                    stack.append((node[1 + branch], at[rest[0]], *rest[1:]))
            low = top
        return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, int),) * 3


def branches(bit: np.uint64, counts: np.ndarray, up: np.ndarray, down: np.ndarray) -> Iterator[tuple]:
    """Who goes on to the half without the bit and to that with it, and the changes they have left.

    ``up`` and ``down`` are how many letters may still be added and taken away.
    """
    has = counts & bit > 0
    for branch, stay, left in ((0, ~has, down), (1, has, up)):
        go = np.flatnonzero(stay | (left > 0))
        spent = ~stay[go]
        yield branch, go, up[go] - (spent if branch else 0), down[go] - (0 if branch else spent)


def candidates(words: Words, data: np.ndarray, asked: np.ndarray, down: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (asked, data) whose letter counts differ by one added letter and up to ``down`` taken away."""
    stack = [(data, asked, np.ones(len(asked), int), np.full(len(asked), down))]
    while stack:
        data, asked, up, taken = stack.pop()
        if not len(data) or not len(asked):
            continue
        if len(data) > LEAF_WORDS:
            bit, share = even_bit(words.counts[data])
            if share > 0.02:
                has = words.counts[data] & bit > 0
                for branch, go, *rest in branches(bit, words.counts[asked], up, taken):
                    stack.append((data[has] if branch else data[~has], asked[go], *rest))
                continue
        step = max(1, PAIRS // len(data))
        for at in range(0, len(asked), step):
            some = asked[at:at + step]
            a, b = np.nonzero(np.bitwise_count(words.counts[some][:, None] ^ words.counts[data][None]) <= 1 + down)
            yield some[a], data[b]


def one_edit(words: Words, a: np.ndarray, b: np.ndarray, length: int, longer: bool) -> np.ndarray:
    """Whether each pair differs by one replaced letter or, if ``b`` is longer, by one inserted letter."""
    one, other = words.letters[a, :length], words.letters[b, :length + longer]
    if not longer:
        return np.count_nonzero(one != other, axis=1) == 1
    head = np.logical_and.accumulate(one == other[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((one == other[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= length


def near_words(cell: pa.Table) -> pa.Table:
    """For each word of a cell, how many words near to it were found there, and the most frequent one."""
    cell = cell.take(pc.sort_indices(cell, [("word", "ascending")]))
    words, n, home = Words.read(cell["word"]), np.asarray(cell["n"]), np.asarray(cell["home"])
    pairs = [(np.zeros(0, int),) * 2]
    for length in np.unique(words.length).tolist():
        asked = np.flatnonzero(words.length == length)
        for longer in (False, True):
            data = np.flatnonzero((words.length == length + longer) & home)
            for a, b in candidates(words, data, asked, 0 if longer else 1):
                near = one_edit(words, a, b, length, longer)
                pairs.append((a[near], b[near]))
                if longer:
                    pairs.append((b[near], a[near]))
    word, other = map(np.concatenate, zip(*pairs))
    order = np.lexsort((other, -n[other], word))
    word, first, times = np.unique(word[order], return_index=True, return_counts=True)
    form = other[order][first]
    alone = np.setdiff1d(np.flatnonzero(home), word)
    none = pa.nulls(len(alone), pa.int64())
    rows, best = pa.array(np.concatenate([word, alone])), pa.concat_arrays([pa.array(form, pa.int64()), none])
    return pa.table({"word": cell["word"].take(rows), "n": cell["n"].take(rows),
                     "n_near": pa.array(np.concatenate([times, np.zeros(len(alone), int)])),
                     "form_n": cell["n"].take(best), "form": cell["word"].take(best)})


def variants(words: DataFrame, folder: str, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words``, which has each ``word`` once with its ``n``.

    ``form`` is the most frequent word one edit away, the first in code-point order
    among equals, if it occurs at least ``ratio`` times as often; ``root`` is where
    following the forms ends. Words must consist of Latin-1 letters. The trees' cells are
    learned from a sample of about 100,000 words; all words are placed and searched.
    Words with the same letter counts share a cell. ``folder`` is a new one that all
    executors share.
    """
    spark = words.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    words = stored(words, "words")
    total = max(1, words.count())
    part = int(min(1, SAMPLE_WORDS / total) * (1 << 30))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < part).select("word").toArrow()["word"]
    cells = Cells(Words.read(sample), CELL_WORDS / total)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cell, home = cells.reach(Words.read(batch.column("word")))
            taken = batch.take(pa.array(rows))
            yield pa.record_batch([*taken.columns, pa.array(cell, pa.int32()), pa.array(home, pa.bool_())], names=["word", "n", "cell", "home"])

    placed = words.mapInArrow(place, "word string, n long, cell int, home boolean")
    near = placed.groupBy("cell").applyInArrow(near_words, NEAR)
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("n"), "form")))
    grouped = near.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    own = -F.col("best.n") >= ratio * F.col("n")
    found = stored(grouped.select("word", F.when(own, F.col("best.form")).alias("form"), "n", "n_near", F.when(own, -F.col("best.n")).alias("form_n")), "forms")
    roots, step = found.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        # Each step follows twice as many forms as the one before.
        step += 1
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{step}")
        roots = jumped.select("word", "root")
        if jumped.where("moved").isEmpty():
            return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
