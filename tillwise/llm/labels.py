"""Bounded samples of labelled documents, from which the classifiers learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.text import col

STEPS = 1 << 30


def remainder(key: Column, divisor: int) -> Column:
    """crc32 of the key's text modulo ``divisor``; a null key has a null remainder."""
    return F.crc32(key.cast("string")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int, usable: Column | None = None) -> DataFrame:
    """(doc_id, text, label) of about ``rows`` labelled documents, chosen by a hash of the id.

    ``docs`` has ``doc_id`` and ``text``; ``usable`` is a condition on ``doc_id``. Ids
    with contradicting labels or without one are left out. As the number of chosen ids
    is bounded, they are sent to all executors and the texts are not shuffled.
    """
    named = labels.select(col("doc_id").cast("long").alias("doc_id"), col(label_col).cast("int").alias("label"))
    sure = named.where(F.lit(True) if usable is None else usable).groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("other")).where("doc_id is not null and label = other").drop("other")
    share = min(1.0, rows / max(1, sure.count()))
    chosen = sure.where(F.pmod(F.xxhash64("doc_id"), F.lit(STEPS)) < int(share * STEPS))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
