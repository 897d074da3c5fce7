"""Removing long passages that an earlier document has already.

Runs of words are the edges of a De Bruijn graph. Keeping every run would take as many
rows as there are words, so each document keeps the runs that start where the hash of a
few words is smallest nearby. The choice depends on those words only: a passage of
``window`` words that two documents share holds the same chosen run in both, and chosen
runs overlap their neighbours.

1. Runs found in several documents are joined to the place where they first occur.
2. Runs that follow each other both here and there join into one path. A path of
   ``window`` words or more is a repeat, as its coordinates show.
3. Where paths branch or end, windows with the same run are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillwise.llm.text import SPACE, col, slices, whole_row

#: Words whose hash decides which runs are kept.
LEAD = 4
CUT_BYTES = 1 << 20
KEY = ["doc_id", "version"]
RUNS = "run binary, doc_id long, version long, start int, n_words int"
SPANS = "doc_id long, version long, start int, stop int, run binary"
WINDOWS = "passage binary, doc_id long, version long, start int"


def words_of(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in lists, each from about a megabyte."""
    data, at = (text or "").encode(), 0
    while at < len(data):
        cut = SPACE.search(data, at + CUT_BYTES)
        end = cut.start() if cut else len(data)
        yield data[at:end].split()
        at = end


def all_words(text: str | None) -> list[bytes]:
    return [w for part in words_of(text) for w in part]


def chosen_starts(words: list[bytes], window: int) -> np.ndarray:
    """For every window, the start of the run chosen in it: the leftmost with the smallest hash."""
    steps = window - window // 2
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    lead, n = min(LEAD, window // 2 + 1), len(words) - window // 2
    mixed = np.zeros(n, np.uint64)
    for k in range(lead):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    return np.lib.stride_tricks.sliding_window_view(mixed, steps).argmin(axis=1) + np.arange(n - steps + 1)


def digests(words: list[bytes], starts: np.ndarray, length: int) -> list[bytes]:
    return [xxh3_128_digest(b" ".join(words[s:s + length])) for s in starts.tolist()]


def versioned(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id and text of every row, with a hash that tells texts of one id apart."""
    return docs.select(col(id_col).cast("long").alias("doc_id"), F.coalesce(col(text_col).cast("string"), F.lit("")).alias("text")).select(
        "doc_id", F.xxhash64("text").alias("version"), "text")


def chosen_runs(docs: DataFrame, window: int) -> DataFrame:
    """The kept runs of all documents of at least ``window`` words, the first and the last run included."""
    length = window // 2 + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs, rows, starts, sizes = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                words = all_words(text.as_py())
                if len(words) >= window:
                    found = np.unique([0, *chosen_starts(words, window), len(words) - length])
                    runs += digests(words, found, length)
                    starts.append(found)
                    rows.append(np.full(len(found), row))
                    sizes.append(np.full(len(found), len(words)))
            if runs:
                rows = pa.array(np.concatenate(rows))
                yield pa.record_batch([pa.array(runs, pa.binary()), *(batch.column(c).take(rows) for c in KEY),
                                       *(pa.array(np.concatenate(x), pa.int32()) for x in (starts, sizes))], names=["run", *KEY, "start", "n_words"])

    return docs.where("doc_id is not null").mapInArrow(run, RUNS)


def first_places(found: DataFrame, key: str, place: list[str]) -> DataFrame:
    """(key, first): the first place of each key that has more than one document."""
    return found.groupBy(key).agg(F.min(F.struct(*place)).alias("first"), F.max("doc_id").alias("last")).where(
        "first.doc_id < last").select(key, "first")


def compact(walks: DataFrame, window: int) -> DataFrame:
    """Repeats shown by paths, and the runs at whose windows they leave open what is repeated.

    A walk holds a document's shared runs in ``runs``, sorted by their start. A path is
    a longest row of runs that follow each other in the document and in an earlier one.
    """
    length, steps = window // 2 + 1, window - window // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, version, n_words, runs in zip(*(batch.column(c) for c in (*KEY, "n_words", "runs"))):
                runs = runs.values
                source = [np.asarray(runs.field("first").field(k)) for k in range(3)]
                earlier = np.flatnonzero(source[0] < doc_id.as_py())
                if not len(earlier):
                    continue
                start = np.asarray(runs.field("start"))[earlier]
                shift = np.column_stack([source[0][earlier], source[1][earlier], source[2][earlier] - start])
                first = np.concatenate([[True], (shift[1:] != shift[:-1]).any(axis=1) | (np.diff(start) > length)])
                path = np.cumsum(first) - 1
                begin, end = start[first], start[np.append(first[1:], True)] + length
                long = end - begin >= window
                shown = long[path] & (begin[path] <= np.maximum(start - steps + 1, 0)) & (
                    end[path] >= np.minimum(start + window, n_words.as_py()))
                unclear = runs.field("run").take(pa.array(earlier[~shown]))
                n = long.sum() + len(unclear)
                if n:
                    none = pa.nulls(len(unclear), pa.int32())
                    yield pa.record_batch([
                        pa.array(np.full(n, doc_id.as_py())), pa.array(np.full(n, version.as_py())),
                        *(pa.concat_arrays([pa.array(x[long], pa.int32()), none]) for x in (begin, end)),
                        pa.concat_arrays([pa.nulls(int(long.sum()), pa.binary()), unclear])], names=[*KEY, "start", "stop", "run"])

    return walks.mapInArrow(run, SPANS)


def open_windows(docs: DataFrame, window: int) -> DataFrame:
    """(passage, doc_id, version, start): windows with one of the ``runs`` and outside the spans from ``starts`` to ``stops``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for doc_id, version, text, runs, starts, stops in zip(*(batch.column(c) for c in (*KEY, "text", "runs", "starts", "stops"))):
                words = all_words(text.as_py())
                left = np.isin(chosen_starts(words, window), np.asarray(runs.values))
                for start, stop in zip(starts.as_py(), stops.as_py()):
                    left[start:stop - window + 1] = False
                found = np.flatnonzero(left)
                if len(found):
                    yield pa.record_batch([
                        pa.array(digests(words, found, window), pa.binary()), pa.array(np.full(len(found), doc_id.as_py())),
                        pa.array(np.full(len(found), version.as_py())), pa.array(found, pa.int32())], names=["passage", *KEY, "start"])

    return docs.mapInArrow(run, WINDOWS)


def repeated_spans(docs: DataFrame, folder: str, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, version, start, stop): word spans that also stand in a document with a smaller id.

    Together the spans of a document cover every word of every such passage of
    ``window`` words or more; they may overlap. ``version`` is the text's xxhash64.
    Rows with one id are not earlier than each other, and a row without an id has no
    repeats and is no source. ``folder`` is a new one that all executors share.
    """
    spark, texts = docs.sparkSession, versioned(docs, id_col, text_col)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    runs = stored(chosen_runs(texts, window), "runs")
    first = stored(first_places(runs, "run", [*KEY, "start"]), "first-runs")
    shared = stored(runs.join(first, "run"), "shared-runs")
    walks = shared.groupBy(KEY).agg(F.max("n_words").alias("n_words"), F.sort_array(F.collect_set(
        F.struct("start", "run", "first"))).alias("runs"))
    spans = stored(compact(walks, window), "spans")
    shown, unclear = spans.where("run is null").drop("run"), stored(spans.where("run is not null").select("run").distinct(), "unclear-runs")
    places = shared.join(unclear, "run").select(*KEY, F.col("start").alias("at")).unionByName(shown, allowMissingColumns=True).groupBy(KEY).agg(
        F.collect_set("at").alias("runs"), F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")).where(F.size("runs") > 0)
    windows = stored(open_windows(texts.join(places, KEY), window), "windows")
    source = stored(first_places(windows, "passage", ["doc_id"]), "first-windows")
    again = windows.join(source, "passage").where("first.doc_id < doc_id")
    return shown.union(again.select(*KEY, "start", F.col("start") + window))


def without_repeats(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row in ``row``, with ``n_words``, ``n_removed`` and the other words in ``kept``.

    Kept words are joined by single spaces. A null text has none.
    """
    listed = spans.groupBy(F.col("doc_id").alias("span_id"), F.col("version").alias("span_version")).agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    text = F.coalesce(F.col("row")[text_col].cast("string"), F.lit(""))
    rows = docs.select(whole_row(docs)).select("row", text.alias("text"))
    joined = rows.join(listed, (F.col("row")[id_col].cast("long") == F.col("span_id")) & (F.xxhash64("text") == F.col("span_version")), "left")

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        rows = []
        for text, a, b in zip(texts, starts, stops):
            words = all_words(text.as_py())
            keep = np.ones(len(words), bool)
            for start, stop in zip(a.as_py() or (), b.as_py() or ()):
                keep[start:stop] = False
            left = words if keep.all() else list(compress(words, keep.tolist()))
            rows.append((len(words), len(words) - len(left), b" ".join(left).decode()))
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))],
                                          names=["n_words", "n_removed", "kept"])

    return joined.select("row", cut("text", "starts", "stops").alias("cut")).select("row", "cut.*")
