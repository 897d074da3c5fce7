"""Declared schemas of the source tables and their readers.

Every reader selects the declared columns and casts them to the declared types,
so that a job's plan starts with a pruned, typed Parquet scan and later filters
reach the scan as pushed predicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SELL_OUT_LINES = T.StructType([
    T.StructField("invoice_number", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("customer_number", T.StringType()),
    T.StructField("created_date", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("promotion_name", T.StringType()),
    T.StructField("revenue", T.DecimalType(18, 2)),
    T.StructField("quantity", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

MEMBER_REGISTRY = T.StructType([
    T.StructField("member_number", T.StringType()),
    T.StructField("created_date", T.StringType()),
    T.StructField("birth_month", T.IntegerType()),
    T.StructField("home_store", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

STORE_DIRECTORY = T.StructType([
    T.StructField("store_code", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("list_price", T.DecimalType(18, 2)),
    T.StructField("launched_on", T.DateType()),
])

PROMOTION_MASTER = T.StructType([
    T.StructField("promotion_name", T.StringType()),
    T.StructField("promo_type", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
    T.StructField("discount_pct", T.DoubleType()),
])

ONLINE_PURCHASES = T.StructType([
    T.StructField("member_number", T.StringType()),
    T.StructField("purchased_on", T.DateType()),
    T.StructField("brand", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("list_amount", T.DecimalType(18, 2)),
    T.StructField("discount_amount", T.DecimalType(18, 2)),
])

PARTNER_REDEMPTIONS = T.StructType([
    T.StructField("redemption_id", T.StringType()),
    T.StructField("redeemed_at", T.TimestampType()),
    T.StructField("member_number", T.StringType()),
    T.StructField("promotion_name", T.StringType()),
    T.StructField("shop_code", T.StringType()),
    T.StructField("clerk_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("list_amount", T.DecimalType(18, 2)),
    T.StructField("discount_amount", T.DecimalType(18, 2)),
    T.StructField("reversed_on", T.DateType()),
])

SCHEMAS = {
    "sell_out_lines": SELL_OUT_LINES,
    "member_registry": MEMBER_REGISTRY,
    "store_directory": STORE_DIRECTORY,
    "product_catalog": PRODUCT_CATALOG,
    "promotion_master": PROMOTION_MASTER,
    "online_purchases": ONLINE_PURCHASES,
    "partner_redemptions": PARTNER_REDEMPTIONS,
}

SALES_COLUMNS = [f.name for f in SELL_OUT_LINES.fields]


def table_path(base_dir: str, name: str) -> str:
    """Location of a source table below ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to their declared types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    df = spark.read.parquet(table_path(base_dir, name))
    return conform(df, SCHEMAS[name])


def read_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales lines, one row per invoice line as loaded."""
    return read_table(spark, base_dir, "sell_out_lines")


def read_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """The membership exports, one row per exported member version."""
    return read_table(spark, base_dir, "member_registry")
