"""Benchmark items inside documents, by the smallest hashes of their shingles.

A document that holds a share t of an item's n shingles lacks at most (1 - t) n of
them, so it has at least one of any (1 - t) n + 1. Items are grouped by size; each
group keeps that many of an item's smallest hashes, counted for the group's largest
size. A document with one of them is a candidate, however long it is. Only candidates
pass on the shingles that they have in common with any item, and a join counts those of
each item. No true match is lost, and the items stay in a table: tasks know them by bits
that their hashes set, of a number that is limited.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.repeats import versioned
from tillwise.llm.text import batch_of, slices, without_ids, word_runs

FACTOR, INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
#: At most 16 MB of bits in each task, whatever the number of items.
MOST_BITS = 27
ITEMS = pa.schema([("item_id", pa.int64()), ("item_version", pa.int64()), ("width", pa.int32()), ("shingles", pa.int64()),
                   ("shingle", pa.binary()), ("hash", pa.int64()), ("least", pa.bool_())])
COMMON = pa.schema([("doc_id", pa.int64()), ("version", pa.int64()), ("shingle", pa.binary())])


@cache
def powers(factor: int, count: int) -> np.ndarray:
    out = np.full(count, factor, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A polynomial hash of every window of ``size`` words, joined by spaces."""
    data = np.frombuffer(b" ".join(words), dtype=np.uint8)
    room = 1 << len(data).bit_length()
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(FACTOR, room)[:len(data)], out=total[1:])
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    first, last = (ends - lengths)[:len(words) - size + 1], ends[size - 1:]
    hashes = (total[last] - total[first]) * powers(INVERSE, room)[first]
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(FACTOR)
    return hashes ^ hashes >> np.uint64(29)


def shingles_in(words: list[bytes], size: int) -> Iterator[bytes]:
    return map(b" ".join, zip(*(words[k:] for k in range(size))))


def item_shingles(items: DataFrame, size: int, share: float) -> DataFrame:
    """The different shingles of each item, with their hashes and whether these are in its signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for item_id, version, text in zip(*(batch.column(c) for c in ("doc_id", "version", "text"))):
                if words := text.as_py().encode().lower().split():
                    width = min(size, len(words))
                    hashes = dict(zip(shingles_in(words, width), shingle_hashes(words, width).tolist()))
                    largest = 1 << (len(hashes) - 1).bit_length()
                    least = set(sorted(hashes.values())[:largest - math.ceil(share * largest) + 1])
                    rows += [(item_id.as_py(), version.as_py(), width, len(hashes), s, h - (h >> 63 << 64), h in least) for s, h in hashes.items()]
            yield batch_of(rows, ITEMS)

    return items.mapInArrow(run, "item_id long, item_version long, width int, shingles long, shingle binary, hash long, least boolean")


class Marks:
    """A bit for the beginning of each hash; other hashes may share one."""

    def __init__(self, hashes: DataFrame):
        self.bits = min(MOST_BITS, max(16, (64 * hashes.count()).bit_length()))
        place = F.call_function("shiftrightunsigned", F.col("hash"), F.lit(64 - self.bits))
        words = hashes.select(F.shiftright(place, 6).alias("at"), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int")).alias("bit")).groupBy(
            "at").agg(F.bit_or("bit").alias("bits")).toArrow()
        self.words = np.zeros(1 << (self.bits - 6), np.int64)
        self.words[np.asarray(words["at"])] = np.asarray(words["bits"])

    def found(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - self.bits)
        return (self.words.view(np.uint64)[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def common_shingles(text: str, widths: list[int], least: Marks, every: Marks) -> set[bytes]:
    """The text's shingles that items may have too, if it has a hash of a signature."""
    found: set[bytes] = set()
    for width in widths:
        runs = lambda: (words for words in word_runs(text, width - 1) if len(words) >= width)
        if any(least.found(shingle_hashes(words, width)).any() for words in runs()):
            for words in runs():
                found.update(compress(shingles_in(words, width), every.found(shingle_hashes(words, width)).tolist()))
    return found


def contained_items(docs: DataFrame, items: DataFrame, size: int = 5, share: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, shared, shingles): documents holding ``share`` of an item's shingles.

    Shingles have ``size`` words; a shorter item is one shingle, and one without words
    matches nothing, as does a null text. Rows equal in id and text count once, and
    null ids match like others. Without documents or items there are no rows.
    """
    known = item_shingles(versioned(items, item_col, item_text_col), size, share)
    widths = [r[0] for r in known.select("width").distinct().collect()]
    least, every = Marks(known.where("least").select("hash")), Marks(known.select("hash"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(doc_id.as_py(), version.as_py(), s) for doc_id, version, text in zip(*(batch.column(c) for c in ("doc_id", "version", "text")))
                    for s in common_shingles(text.as_py(), widths, least, every)]
            yield batch_of(rows, COMMON)

    common = versioned(docs, id_col, text_col).mapInArrow(run, "doc_id long, version long, shingle binary")
    pairs = common.distinct().join(known.drop("hash", "width").distinct(), "shingle").groupBy("doc_id", "version", "item_id", "item_version").agg(
        F.count("*").alias("shared"), F.max("shingles").alias("shingles"), F.max("least").alias("candidate"))
    return pairs.where(F.col("candidate") & (F.col("shared") >= share * F.col("shingles"))).select("doc_id", "item_id", "shared", "shingles")


def without_items(docs: DataFrame, matches: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of documents that contain no item; all columns stay."""
    return without_ids(docs, matches.select("doc_id"), id_col)
