"""Lookup joins that stay balanced when one key holds a large share of the rows.

A shared house card can carry a third of all sales lines, and guests have no key at
all. In a shuffled join the lines of one key, and those without a key, land in one
task, and adaptive skew splitting does not apply when the lookup side is an aggregate
computed right after its shuffle. ``skew_safe_join`` therefore finds the hot keys in a
sample and salts the join: a hot line gets a salt from a hash of its invoice number
and line number (narrow columns, so column pruning still reaches the scan; and the
hash is deterministic, so a recomputed task salts alike), the lookup row of a hot key
is repeated once per salt, and one shuffled join on (key, salt) spreads the key.

Keys with at least ``hot_share`` of the sampled rows are hot, so there are at most
``1 / hot_share`` of them. The number of salts follows the size of the largest. The
salting never changes the result, only where rows are processed, so what was found for
a plan is remembered for the session (a bounded table keyed by the plan's semantic hash).
"""

from __future__ import annotations

import math
from collections import OrderedDict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.01
#: Shares of the rows to sample, until a sample has enough of them. Only small inputs,
#: where it costs little, are counted whole.
FRACTIONS = (0.001, 1.0)
ENOUGH_ROWS = 20_000
SMALL_BYTES = 32 << 20
SAMPLE_SEED = 17
REMEMBERED_PLANS = 256
ROWS_PER_SALT = 1_000_000
SALT = "_salt"
SALT_BY = ("invoice_number", "line_no")

_remembered: OrderedDict = OrderedDict()


def hot_key_rows(df: DataFrame, key: str, hot_share: float = HOT_SHARE) -> dict:
    """Keys holding at least ``hot_share`` of the rows, NULL included, with their
    estimated numbers of rows, largest first."""
    memo = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), key, hot_share)
    if memo not in _remembered:
        _remembered[memo] = _sample_hot_keys(df, key, hot_share)
        if len(_remembered) > REMEMBERED_PLANS:
            _remembered.popitem(last=False)
    _remembered.move_to_end(memo)
    return dict(_remembered[memo])


def hot_keys(df: DataFrame, key: str, hot_share: float = HOT_SHARE) -> list:
    """The keys of ``hot_key_rows``."""
    return list(hot_key_rows(df, key, hot_share))


def _sample_hot_keys(df: DataFrame, key: str, hot_share: float) -> dict:
    small = int(str(df.select(key)._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < SMALL_BYTES
    for fraction in FRACTIONS[-1:] if small else FRACTIONS:
        rows = df.select(key) if fraction == 1 else df.select(key).sample(False, fraction, SAMPLE_SEED)
        counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        # The most frequent keys and the sample's size, from one job.
        found = counts.groupingSets([[F.col(key)], []], F.col(key)).agg(
            F.sum("n").alias("n"), F.grouping_id().alias("all")).orderBy(F.desc("n")).limit(int(1 / hot_share) + 1).collect()
        total = sum(r["n"] or 0 for r in found if r["all"])
        if total >= ENOUGH_ROWS or fraction == 1:
            return {r[0]: int(r["n"] / fraction) for r in found if not r["all"] and r["n"] >= hot_share * total}
    return {}


def salt_count(spark, rows: int = 0) -> int:
    """Salts per hot key: one per shuffle partition, and more for a key of very many rows."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")), math.ceil(rows / ROWS_PER_SALT))


def skew_safe_join(left: DataFrame, right: DataFrame, key: str, how: str = "left",
                   hot: list | None = None, salts: int | None = None,
                   salt_by: tuple = SALT_BY) -> DataFrame:
    """``left.join(right, key, how)`` for ``how`` in left or inner, with the
    right side holding one row per key, spreading hot keys of ``left`` over
    ``salts`` tasks by a hash of those ``salt_by`` columns that ``left`` has
    (all its plain columns when it has none of them)."""
    if how not in ("left", "inner"):
        raise ValueError("skew_safe_join supports left and inner joins")
    rows = 0
    if hot is None:
        found = hot_key_rows(left, key)
        hot, rows = list(found), max(found.values(), default=0)
    if not hot:
        return left.join(right, on=key, how=how)
    n = salts or salt_count(left.sparkSession, rows)
    is_hot = F.when(F.col(key).isNull(), None in hot).otherwise(F.col(key).isin([k for k in hot if k is not None]))
    spread = [F.col(c) for c in salt_by if c in left.columns] or [
        F.col(f.name) for f in left.schema.fields if f.dataType.typeName() not in ("map", "array", "struct")]
    salted_left = left.withColumn(
        SALT, F.when(is_hot, F.pmod(F.xxhash64(*spread), F.lit(n))).otherwise(F.lit(0)).cast("int"))
    salted_right = right.withColumn(
        SALT, F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0)))))
    return salted_left.join(salted_right, on=[key, SALT], how=how).drop(SALT)
