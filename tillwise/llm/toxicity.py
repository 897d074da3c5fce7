"""Toxicity by a weighted lexicon that is matched in folded text.

Folding undoes disguises: letters of other scripts that look Latin, digits and signs
that stand for letters, and invisible characters. An Aho-Corasick automaton then finds
all lexicon entries, which are beginnings of words, in one pass over a text. Entries
inside an exception phrase do not count. The summed weights are divided by the
logarithm of the text's length.

The lexicon is learned from labelled texts: entries are word beginnings far more
frequent in toxic texts, and seen between enough different neighbours, so that the
words of one text with many copies do not enter.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from zlib import crc32

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.text import batch_of, keyed_text, slices

#: Cyrillic, Greek and digits, each above the Latin letter that it resembles.
LOOKALIKES = str.maketrans(
    "авекмнорстухіјѕһԁ" "αβεικνορτυχ" "013457",
    "abekmhopctyxijshd" "abeikvoptux" "oieast",
    "​‌‍⁠﻿­")
SIGNS = {"@": "a", "$": "s", "!": "i", "|": "i"}
SIGN_IN_WORD = re.compile(r"(?<=\w)[@$!|](?=\w)")
ACCENTS = re.compile("[\u0300-\u036F]+")
BETWEEN_WORDS = re.compile(r"[\W_]+")
SHORTEST, LONGEST = 4, 12
WORDS_AT_ONCE = 30_000
SCORES = pa.schema([("doc_id", pa.int64()), ("weight", pa.float64()), ("words", pa.int64())])


def fold(text: str | None) -> str:
    """The text's words in plain small letters, with one space around each."""
    text = text or ""
    if not text.isascii():
        # First apart from their accents and out of styled alphabets, then into small letters.
        text = ACCENTS.sub("", unicodedata.normalize("NFKD", text))
    text = text.lower()
    text = SIGN_IN_WORD.sub(lambda m: SIGNS[m[0]], text.translate(LOOKALIKES))
    return " " + BETWEEN_WORDS.sub(" ", text).strip() + " "


@dataclass(frozen=True)
class Lexicon:
    """Weights of word beginnings, and phrases of whole words in which they are harmless.

    ``even`` is the length-normalised weight at which a text is as likely toxic as not.
    """

    weights: dict[str, float]
    exceptions: frozenset[str] = field(default_factory=frozenset)
    even: float = 1.0

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(f" {entry}", (len(entry), weight, ()))
        for phrase in self.exceptions:
            words, at, harmless = phrase.split(), 0, []
            for word in words:
                if any(word[:k] in self.weights for k in range(1, len(word) + 1)):
                    harmless.append(at)
                at += len(word) + 1
            found.add_word(f" {phrase} ", (len(phrase) + 1, 0.0, tuple(harmless)))
        if len(found):
            found.make_automaton()
        return found

    def hits(self, folded: str) -> dict[int, float]:
        """Weight by the place of the space before each word that counts."""
        if not len(self.automaton):
            return {}
        hits: dict[int, float] = {}
        excused = set()
        for end, (length, weight, harmless) in self.automaton.iter(folded):
            if weight:
                hits[end - length] = max(weight, hits.get(end - length, 0.0))
            excused.update(end - length + at for at in harmless)
        return {at: weight for at, weight in hits.items() if at not in excused}


def normalised(weight, words):
    return weight / F.log2(words + 2)


def weigh(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, weight, words): summed weights and number of words of each whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                folded = fold(text.as_py())
                rows.append((doc_id, float(sum(lexicon.hits(folded).values())), folded.count(" ") - 1))
            yield batch_of(rows, SCORES)

    return docs.mapInArrow(run, "doc_id long, weight double, words long")


def toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every row; 0.5 and more means toxic.

    A null or empty text, and one without lexicon entries, has 0. Repeated rows and
    null ids are scored like others, an empty table gives no rows, and other columns are
    left behind.
    """
    x = normalised(F.col("weight"), F.col("words"))
    return weigh(keyed_text(docs, id_col, text_col), lexicon).select("doc_id", (x / (x + lexicon.even)).alias("score"))


def tallies(sample: DataFrame, of_text: Callable[[str], Iterable[set[str]]], least: int) -> DataFrame:
    """(entry, toxic, clean): numbers of texts for which ``of_text`` names the entry.

    ``of_text`` gives its entries in sets without a common one, so that those of a long
    text can be passed on in parts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("entry", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())])
        seen = (Counter(), Counter())
        as_batch = lambda: batch_of([(e, seen[1][e], seen[0][e]) for e in seen[0].keys() | seen[1].keys()], schema)
        for batch in slices(batches):
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                for entries in of_text(fold(text.as_py())):
                    seen[label == 1].update(entries)
                    if len(seen[0]) + len(seen[1]) > 300_000:
                        yield as_batch()
                        seen = (Counter(), Counter())
        yield as_batch()

    return sample.select("text", "label").mapInArrow(run, "entry string, toxic long, clean long").groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.greatest("toxic", "clean") >= least)


def beginnings(folded: str) -> Iterator[set[str]]:
    """Beginnings of the text's words; words that begin alike are in one set."""
    groups, words = defaultdict(list), set(folded.split())
    parts = 1 + len(words) // WORDS_AT_ONCE
    for word in words:
        groups[parts > 1 and crc32(word[:SHORTEST].encode()) % parts].append(word)
    for group in groups.values():
        yield {word[:k] for word in group for k in range(min(SHORTEST, len(word)), min(LONGEST, len(word)) + 1)}


def neighbours(entries: frozenset[str]) -> Callable[[str], Iterable[set[str]]]:
    """Entries of a text, each with a checksum of the words beside it."""
    def of_text(folded: str) -> list[set[str]]:
        words = folded.split()
        return [{f"{start} {crc32(' '.join(words[max(0, i - 1):i] + words[i + 1:i + 2]).encode())}"
                for i, word in enumerate(words)
                for k in range(min(SHORTEST, len(word)), min(LONGEST, len(word)) + 1) if (start := word[:k]) in entries}]
    return of_text


def phrases(lexicon: Lexicon) -> Callable[[str], Iterable[set[str]]]:
    """Two-word phrases around the lexicon's entries."""
    def of_text(folded: str) -> list[set[str]]:
        found = set()
        for at in lexicon.hits(folded):
            before, after = folded[max(0, at - 80):at].split()[-1:], folded[at:at + 160].split()[:2]
            found |= {" ".join(after), " ".join(before + after[:1])}
        return [{p for p in found if " " in p}]
    return of_text


def most_telling(support: dict[str, int]) -> list[str]:
    """Of entries that begin one another, the shortest, made longer while its texts stay."""
    chosen: dict[str, None] = {}
    longer_by_one: dict[str, list[str]] = defaultdict(list)
    for entry in support:
        longer_by_one[entry[:-1]].append(entry)
    for entry in sorted(support, key=lambda e: (len(e), e)):
        if not any(entry[:k] in chosen for k in range(1, len(entry) + 1)):
            while longer := [e for e in longer_by_one.get(entry, []) if support[e] >= 0.9 * support[entry]]:
                entry = longer[0]
            chosen[entry] = None
    return list(chosen)


def learn_lexicon(sample: DataFrame, support: int = 8, odds: float = 30.0) -> Lexicon:
    """A lexicon from (text, label) rows, label 1 for toxic; the sample is read several times.

    Entries have at least ``support`` different pairs of neighbours in toxic texts and
    are ``odds`` times as frequent there. All that qualify are looked at: their number
    is bounded by the sample. Without toxic or without clean texts the lexicon is empty
    and all scores are 0.
    """
    toxic, clean = sample.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not toxic or not clean:
        return Lexicon({})
    ratio = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    found = tallies(sample, beginnings, support).where((F.col("toxic") >= support) & (ratio >= odds)).withColumn(
        "ratio", ratio).collect()
    ratios, texts = {r["entry"]: r["ratio"] for r in found}, {r["entry"]: r["toxic"] for r in found}
    varied = tallies(sample.where("label = 1"), neighbours(frozenset(ratios)), 1).groupBy(
        F.split("entry", " ")[0].alias("entry")).count().where(F.col("count") >= support).collect()
    # Copies of one text repeat its neighbours; words in use have new ones in most texts.
    entries = most_telling({r["entry"]: texts[r["entry"]] for r in varied if r["count"] >= 0.5 * texts[r["entry"]]})
    lexicon = Lexicon({e: math.log(ratios[e]) for e in entries})
    harmless = tallies(sample, phrases(lexicon), 3).where((F.col("clean") >= 3) & (ratio < 1)).collect()
    lexicon = Lexicon(lexicon.weights, frozenset(r["entry"] for r in harmless))
    return Lexicon(lexicon.weights, lexicon.exceptions, even_weight(sample, lexicon))


def even_weight(sample: DataFrame, lexicon: Lexicon) -> float:
    """The normalised weight that parts toxic from clean texts with the fewest errors."""
    weighed = weigh(sample.select(F.col("label").cast("long").alias("doc_id"), "text"), lexicon)
    counts = weighed.groupBy(F.round(normalised(F.col("weight"), F.col("words")), 2).alias("x")).agg(
        F.count_if(F.col("doc_id") == 1).alias("toxic"), F.count_if(F.col("doc_id") == 0).alias("clean")).orderBy("x").collect()
    errors = sum(r["clean"] for r in counts)
    best, even = errors, 0.01
    for here, after in zip(counts, [*counts[1:], None]):
        errors += here["toxic"] - here["clean"]
        if errors < best:
            best, even = errors, (here["x"] + (after["x"] if after else here["x"] + 1)) / 2
    return max(even, 0.01)
