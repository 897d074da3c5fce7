"""Loading raw sell-out files: read with the declared schema, tag each row's
first data problem, and set problem rows apart from usable ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import columns as C
from tillwise.sources.tables import SELL_OUT_LINES

MISSING_INVOICE = "missing invoice"
MISSING_AMOUNT = "missing amount"
MISSING_PERIOD = "missing period"
BAD_REGISTRATION = "bad registration date"


def issue() -> Column:
    """First problem of a line, or NULL when it is usable."""
    return (F.when(F.col("invoice_number").isNull(), F.lit(MISSING_INVOICE))
            .when(F.col("revenue").isNull(), F.lit(MISSING_AMOUNT))
            .when(F.col("year").isNull() | F.col("month").isNull(), F.lit(MISSING_PERIOD))
            .when(C.unreadable_registration("created_date"), F.lit(BAD_REGISTRATION)))


def tag_issues(lines: DataFrame) -> DataFrame:
    """Every line unchanged, plus ``issue``."""
    return lines.withColumn("issue", issue())


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw sell-out files read with the declared schema (no inference)."""
    return spark.read.schema(SELL_OUT_LINES).parquet(path)


def load_and_split(spark: SparkSession, source: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Tag the lines in ``source``; write usable lines to ``clean_path`` and
    problem lines, with their issue, to ``quarantine_path``. Returns both
    written tables read back as one tagged relation.

    Both writes scan the same input and keep disjoint rows, so together they
    hold every input row exactly once.
    """
    tagged = tag_issues(read_raw_lines(spark, source))
    tagged.where(F.col("issue").isNull()).drop("issue").write.mode("overwrite").parquet(clean_path)
    tagged.where(F.col("issue").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    clean = spark.read.schema(SELL_OUT_LINES).parquet(clean_path).withColumn("issue", F.lit(None).cast("string"))
    quarantined = spark.read.schema(tagged.schema).parquet(quarantine_path)
    return clean.unionByName(quarantined)
