"""Data-quality reports over the sales lines as loaded: conflicting registration
dates, a column profile, repeated loads and late arrival."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import columns as C
from tillwise.sources.tables import SALES_COLUMNS

MONEY = "decimal(28,2)"
#: Where a line's hash is kept in the filter of repeated hashes: its word, and its bits there.
HASH_WORD = "shiftrightunsigned(line_hash, 44)"
HASH_BITS = " | ".join(f"shiftleft(1L, int(shiftright(line_hash, {n}) & 63))" for n in (0, 6, 12))


def registration_date_conflicts(sales: DataFrame) -> DataFrame:
    """Members whose lines carry two or more distinct usable registration dates."""
    rows = sales.where(F.col("customer_number").isNotNull()).select(
        "customer_number", C.registration_date("created_date").alias("reg"),
        C.unreadable_registration("created_date").alias("unreadable"))
    return (rows.groupBy("customer_number")
            .agg(F.countDistinct("reg").alias("dates"),
                 F.min("reg").alias("earliest"),
                 F.max("reg").alias("latest"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("unreadable"), F.lit(1))).alias("unreadable_lines"))
            .where(F.col("dates") >= 2))


def data_quality_profile(sales: DataFrame) -> DataFrame:
    """Rows, NULLs, distinct values and unreadable values for every column.

    One aggregate counts rows and NULLs. Distinct values are found column by column in
    their own types, so each scan reads one column and shuffles only its values. An
    empty table has a row of zeros for every column.
    """
    od = F.col("order_date")
    period_mismatch = (F.col("year").isNotNull() & F.col("month").isNotNull()
                       & ((F.col("year") != F.year(od)) | (F.col("month") != F.month(od))))
    checks = {"created_date": C.unreadable_registration("created_date"), "year": period_mismatch}
    row = lambda name: F.struct(F.lit(name).alias("column_name"), F.count("*").alias("rows"), F.count_if(F.col(name).isNull()).alias("nulls"),
                                F.count_if(checks.get(name, F.lit(False))).alias("unreadable"))
    counts = sales.agg(F.array(*map(row, SALES_COLUMNS)).alias("rows")).select(F.inline("rows"))
    distinct = reduce(DataFrame.union, (sales.select(name).distinct().agg(F.lit(name).alias("column_name"), F.count(name).alias("distinct_values"))
                                        for name in SALES_COLUMNS))
    return counts.join(distinct, "column_name").select("column_name", "rows", "nulls", "distinct_values", "unreadable")


def _repeated_hashes(hashed: DataFrame) -> DataFrame:
    """A Bloom filter over the values of ``line_hash`` that occur more than once: at most
    2^20 rows, each a word of 64 bits in which a hash sets up to three."""
    repeated = hashed.groupBy("line_hash").count().where("count > 1")
    return repeated.groupBy(F.expr(HASH_WORD).alias("word")).agg(F.bit_or(F.expr(HASH_BITS)).alias("bits"))


def exact_duplicate_lines(sales: DataFrame) -> DataFrame:
    """Groups of lines equal in every column but the load time (NULLs equal),
    with more than one row: copies, distinct loads and first and last load.

    Only hashes of the lines are shuffled at first. A small filter of those that occur more
    than once then goes to every task, so that of the whole lines only likely copies are
    shuffled, to be compared column by column."""
    keys = [c for c in SALES_COLUMNS if c != "loaded_at"]
    hashed = sales.withColumn("line_hash", F.xxhash64(*keys))
    likely = (hashed.withColumn("word", F.expr(HASH_WORD)).join(F.broadcast(_repeated_hashes(hashed)), "word")
              .where(f"bits & ({HASH_BITS}) = ({HASH_BITS})"))
    return (likely.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("loaded_at").alias("loads"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .where(F.col("copies") > 1))


def utc_date(ts_col: str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int"))


def late_line_audit(sales: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per booking month: lines, lines arriving more than ``late_after_days``
    after the sale, their revenue, the largest lag and the last load time."""
    lag = F.datediff(utc_date("loaded_at"), F.col("order_date"))
    rows = sales.select("year", "month", "revenue", "loaded_at", lag.alias("lag_days"))
    late = F.col("lag_days") > late_after_days
    return (rows.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(late, F.lit(1))).alias("late_lines"),
                 F.sum(F.when(late, F.col("revenue"))).cast(MONEY).alias("late_revenue"),
                 F.max("lag_days").alias("max_lag_days"),
                 F.max("loaded_at").alias("last_loaded_at")))
