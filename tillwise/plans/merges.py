"""Incremental upserts: the customer dimension from batches of sales lines, and
the member registry from successive membership exports.

Both are stored in hash buckets of their key; a merge writes new versions of only the
buckets its batch touches and publishes them at once. Both merges are idempotent: merging the same
batch again leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.operators import marts, members
from tillwise.sources.store import bucket_of, merge_by_bucket, publish_buckets, read_bucketed

DIMENSION_BUCKETS = 64
REGISTRY_BUCKETS = 16

DIMENSION_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("registration_date", T.DateType()),
    T.StructField("first_order_date", T.DateType()),
    T.StructField("is_member", T.BooleanType()),
])


def _combine_dimension(rows: DataFrame) -> DataFrame:
    # Earliest dates and "any member number" are idempotent, order-free merges.
    return (rows.groupBy("customer_id")
            .agg(F.min("registration_date").alias("registration_date"),
                 F.min("first_order_date").alias("first_order_date"),
                 F.max("is_member").alias("is_member")))


def merge_customer_dimension(spark: SparkSession, batch_lines: DataFrame, target: str,
                             buckets: int = DIMENSION_BUCKETS) -> None:
    """Merge a batch of sales lines into the stored customer dimension."""
    batch_dim = marts.customer_dimension(batch_lines)
    merge_by_bucket(spark, batch_dim, target, "customer_id", buckets, _combine_dimension)


def read_customer_dimension(spark: SparkSession, target: str) -> DataFrame:
    return read_bucketed(spark, target, DIMENSION_SCHEMA)


def merge_member_exports(spark: SparkSession, export: DataFrame, target: str,
                         buckets: int = REGISTRY_BUCKETS) -> None:
    """Merge a membership export into the stored set of distinct member versions."""
    merge_by_bucket(spark, export, target, "member_number", buckets, lambda rows: rows.distinct())


def read_member_versions(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    return read_bucketed(spark, target, schema)


def current_members(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Each member's latest version, from the stored versions."""
    return members.member_registry_latest(read_member_versions(spark, target, schema))


def member_history(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The versioned history with validity intervals, from the stored versions."""
    return members.member_history_scd2(read_member_versions(spark, target, schema))


def merge_member_history(spark: SparkSession, export: DataFrame, versions_target: str, history_target: str,
                         buckets: int = REGISTRY_BUCKETS) -> None:
    """Merge an export into the stored versions, then rebuild the history of the
    touched buckets from their versions: a member's new version closes its
    previous current row, and a late export that lands between two versions is
    placed in order."""
    merge_member_exports(spark, export, versions_target, buckets)
    touched = [r[0] for r in export.select(bucket_of("member_number", buckets)).distinct().collect()]
    if touched:
        history = members.member_history_scd2(read_bucketed(spark, versions_target, export.schema, touched))
        publish_buckets(spark, history.withColumn("bucket", bucket_of("member_number", buckets)), history_target, touched)


HISTORY_SCHEMA = T.StructType([
    T.StructField("member_number", T.StringType()),
    T.StructField("created_date", T.StringType()),
    T.StructField("birth_month", T.IntegerType()),
    T.StructField("home_store", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    T.StructField("is_current", T.BooleanType()),
])


def read_member_history(spark: SparkSession, history_target: str) -> DataFrame:
    return read_bucketed(spark, history_target, HISTORY_SCHEMA)
