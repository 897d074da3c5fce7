"""Quality by nearest neighbours: labelled texts vote in a latent-semantic space.

Terms are hashed three-byte strings, with counts of words that repeat. Their
weighted counts over a bounded sample of labelled texts give the latent axes. Every
document is projected onto them and compared with all labelled vectors, one block
of documents at a time; the nearest vote by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.text import RUN_BYTES, batch_of, keyed_text, slices, word_runs

HASHED_BITS = 12
TERMS = (1 << HASHED_BITS) + 2
SCORES = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])
BLOCK = 256


def term_counts(text: str | None) -> np.ndarray:
    """Damped counts of a whole text's terms."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    counts = np.zeros(TERMS, dtype=np.float32)
    for at in range(0, max(0, len(data) - 2), RUN_BYTES):
        part = data[at:at + RUN_BYTES + 2].astype(np.uint32)
        keys = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761) >> np.uint32(32 - HASHED_BITS)
        counts[:-2] += np.bincount(keys, minlength=TERMS - 2)
    total = 1
    for words in word_runs(text, 1):
        total += len(words)
        counts[-2] += sum(map(eq, words, words[1:]))
        counts[-1] += len(words) - len(set(words))
    counts[:-2] = np.log1p(counts[:-2])
    counts[-2:] *= 100 / total
    return counts


@dataclass
class Voters:
    """Term weights, latent axes, and the labelled vectors with their labels."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def project(self, counts: np.ndarray) -> np.ndarray:
        found = (counts * self.weights) @ self.axes
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def votes(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest, weighted by similarity."""
        near = self.project(counts) @ self.vectors.T
        best = np.argpartition(-near, self.neighbours - 1, axis=1)[:, :self.neighbours]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 0.01).astype(np.float64) ** 8
        return (weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1)


def fit(counts: np.ndarray, labels: np.ndarray, rank: int = 64, neighbours: int = 15) -> Voters:
    """Voters from the term counts and labels (0 or 1) of sampled texts."""
    weights = (1 / (counts.std(axis=0) + 0.05)).astype(np.float32)
    weighted = counts * weights
    values, vectors = np.linalg.eigh(weighted @ weighted.T)
    keep = np.argsort(-values)[:min(rank, np.count_nonzero(values > 1e-3 * max(values.max(), 1)))]
    axes = np.ascontiguousarray(weighted.T @ (vectors[:, keep] / np.sqrt(values[keep])), dtype=np.float32)
    voters = Voters(weights, axes, np.empty(0), labels.astype(np.float32), min(neighbours, len(labels)))
    voters.vectors = voters.project(counts)
    return voters


def learn_voters(sample: DataFrame, rank: int = 64, neighbours: int = 15) -> Voters | None:
    """Voters from (text, label) rows, whose number the caller bounds; None without rows.

    The terms are counted in tasks; about 16 kB for each row reach the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("counts", pa.binary()), ("label", pa.int64())])
        for batch in slices(batches):
            yield batch_of([(term_counts(text.as_py()).tobytes(), label) for text, label in zip(
                batch.column("text"), batch.column("label").to_pylist())], schema)

    # In a fixed order, so that a repeated run gives the same voters.
    rows = sorted(map(tuple, sample.select("text", "label").mapInArrow(run, "counts binary, label long").collect()))
    if not rows:
        return None
    return fit(np.stack([np.frombuffer(c, dtype=np.float32) for c, _ in rows]), np.array([y for _, y in rows]), rank, neighbours)


def quality(docs: DataFrame, voters: Voters | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every row, 0 to 1, higher for better texts.

    A null text counts as empty; empty texts are compared like others. Repeated rows
    and null ids stay. Without voters all scores are 0.5.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for at in range(0, batch.num_rows, BLOCK):
                block = batch.slice(at, BLOCK)
                scores = voters.votes(np.stack([term_counts(t.as_py()) for t in block.column("text")])) if voters else np.full(block.num_rows, 0.5)
                yield pa.record_batch([block.column("doc_id"), pa.array(scores, pa.float64())], schema=SCORES)

    return keyed_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, score double")
