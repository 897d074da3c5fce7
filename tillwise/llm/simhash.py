"""Near duplicates by SimHash fingerprints that differ in few bits.

Fingerprints are split into blocks. Two that differ in at most d bits agree in all
but d blocks, so they meet in a join on some choice of the remaining blocks, where
their distance is verified. Equal fingerprints count as one node. A choice of
blocks that very many fingerprints share is not joined: there, fingerprints meet
at the values one bit away from both, each of which at most 65 can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillwise.llm.components import connected_components
from tillwise.llm.text import keyed_text, slices, without_ids, word_runs

BITS = 64
HASH = partial(xxh64_intdigest, seed=42)
PRINTS = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash; a bit is set if over half of the shingles' hashes have it."""
    ones, total = np.zeros(BITS, dtype=np.int64), 0
    for words in word_runs(text, shingle - 1):
        if len(words) < shingle:
            shingles = [b" ".join(words)]
        else:
            shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
        hashes = np.fromiter(map(HASH, shingles), dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every row; a text without words, or null, has zero."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints, pa.int64())], schema=PRINTS)

    return keyed_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, fingerprint long")


def masks(distance: int, blocks: int) -> list[int]:
    """Signed masks of all choices of ``blocks - distance`` blocks."""
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in map(sum, combinations(parts, blocks - distance))]


def links(nodes: DataFrame, distance: int, blocks: int, crowd: int) -> DataFrame:
    """Edges (a, b) that join all (node, fingerprint) rows within the distance.

    Up to ``crowd`` fingerprints sharing a choice of blocks are compared with each
    other; beyond, meeting points are used, which give the same components.
    """
    keyed = nodes.select("node", "fingerprint", F.explode(F.array(*(
        F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part"))
        for k, m in enumerate(masks(distance, blocks))))).alias("key")).select("node", "fingerprint", "key.*")
    crowded = keyed.groupBy("choice", "part").count().where(F.col("count") > crowd).drop("count")
    few = keyed.join(crowded, ["choice", "part"], "left_anti")
    other = few.select("choice", "part", F.col("node").alias("b"), F.col("fingerprint").alias("other"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= distance
    close = few.join(other, ["choice", "part"]).where((F.col("node") < F.col("b")) & near).select(
        F.col("node").alias("a"), "b")
    return close.union(meetings(keyed.join(crowded, ["choice", "part"], "left_semi").select(
        "node", "fingerprint").distinct()))


def meetings(nodes: DataFrame) -> DataFrame:
    """Edges that join nodes up to two bits apart, by the values that both can reach.

    Fingerprints two bits apart share the values between them; one bit apart, each
    is itself in reach of the other.
    """
    steps = [0] + [1 << k if k < BITS - 1 else -(1 << k) for k in range(BITS)]
    reached = nodes.select("node", F.explode(F.array(*(
        F.col("fingerprint").bitwiseXOR(F.lit(s)) for s in steps))).alias("value"))
    met = reached.groupBy("value").agg(F.min("node").alias("a"), F.collect_set("node").alias("all")).where(F.size("all") > 1)
    return met.select("a", F.explode("all").alias("b")).where("a <> b")


def near_duplicates(prints: DataFrame, folder: str, distance: int = 2, blocks: int = 5, crowd: int = 512) -> DataFrame:
    """The (doc_id, fingerprint) rows with ``component_id``, the smallest id reachable.

    Fingerprints link at up to ``distance`` differing bits. Repeated rows stay; a row
    without an id joins no group and has a null component. ``folder`` is a new one
    that all executors share.
    """
    if distance != 2:
        raise ValueError("crowded blocks are resolved for a distance of 2 only")
    prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")).write.parquet(f"{folder}/nodes")
    nodes = prints.sparkSession.read.schema("fingerprint long, node long").parquet(f"{folder}/nodes")
    groups = connected_components(links(nodes, distance, blocks, crowd), f"{folder}/links")
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", F.when(
        F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def one_of_each(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows whose id is the smallest of its group, or null; all columns stay."""
    return without_ids(docs, groups.where("doc_id <> component_id").select("doc_id"), id_col)
