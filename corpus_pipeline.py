"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that the stage before it left,
and the folder of the source tables. All but the last return the columns of
``documents``. ``run`` applies them one after the other and stores each result.

Columns of any name are kept up to the last stage. A null text counts as an empty one,
which the first stage drops as too short. Repeated rows and rows without an id are
documents of their own: no stage takes them for near duplicates, and all of them are
packed. Without documents every stage returns no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import decontaminate, jobs, packing, quality_rules, secrets, simhash
from tillwise.llm.tokens import read_vocabulary


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the base checks and the learned rules keep."""
    rules = jobs.learned_rules(docs, jobs.table(spark, sf_dir, "labels"))
    return quality_rules.statistics(docs).where(quality_rules.verdict(rules)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return simhash.one_of_each(docs, jobs.duplicate_groups(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = decontaminate.contained_items(docs, jobs.table(spark, sf_dir, "benchmark"))
    return decontaminate.without_items(docs, found)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced."""
    clean = secrets.without_secrets(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return packing.pack_documents(docs, read_vocabulary(None, jobs.WORD_VOCABULARY), jobs.WORD_END)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences from the folder's documents; each stage reads what the last one stored."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = jobs.stored(stage(spark, docs, sf_dir), name)
    return docs
