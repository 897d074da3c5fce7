"""A key holding a large share of the lines (the shared house card) is salted
over many join tasks, not shuffled into one, and the lines are scanned once."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.sales_rows import sales_frame
from tillwise.operators import enrich, joins, marts
from tillwise.sources.tables import read_sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_house_card_is_found_hot(spark, sf001):
    lines = enrich.resolve_customers(read_sales(spark, sf001))
    top = lines.groupBy("customer_id").count().orderBy(F.desc("count")).first()
    assert top["customer_id"] is not None
    assert top["customer_id"] in joins.hot_keys(lines, "customer_id")


def test_hot_keys_are_spread_over_tasks(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sales = read_sales(spark, sf001)
        lines = marts.segmented_lines(sales)
        text = _plan(lines)
        assert "SortMergeJoin" in text and "Union" not in text
        assert text.count("FileScan parquet") == 2
        hot = joins.hot_keys(enrich.resolve_customers(sales), "customer_id")[0]
        tasks = (lines.where(F.col("customer_id") == hot)
                 .select(F.spark_partition_id().alias("task")).distinct().count())
        assert tasks > 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_routing_does_not_change_results(spark):
    # Made-up lines: one member with most of the rows, guests, and a line with no key at all.
    rows = ([dict(invoice_number=f"H{i}", order_date="2023-12-02", customer_number="HOUSE",
                  created_date="01/01/2020", revenue=1) for i in range(300)]
            + [dict(invoice_number=f"G{i}", order_date="2023-12-03", revenue=2) for i in range(20)]
            + [dict(order_date="2023-12-04", revenue=3)])
    lines = enrich.resolve_customers(sales_frame(spark, rows))
    regs = enrich.earliest_registration(sales_frame(spark, rows))
    assert joins.hot_keys(lines, "customer_id") == ["HOUSE"]
    for how in ("left", "inner"):
        joined = joins.skew_safe_join(lines, regs, "customer_id", how)
        assert joined.columns == lines.join(regs, "customer_id", how).columns
        a = sorted(map(tuple, joined.collect()), key=repr)
        b = sorted(map(tuple, lines.join(regs, "customer_id", how).collect()), key=repr)
        assert a == b


def test_hot_lines_without_invoice_number_still_spread(spark):
    # Made-up lines: a member whose lines all lack an invoice number, numbered 1..400.
    rows = ([dict(order_date="2023-12-02", customer_number="HOUSE", created_date="01/01/2020",
                  revenue=1, line_no=i) for i in range(1, 401)]
            + [dict(invoice_number=f"G{i}", order_date="2023-12-03", revenue=2) for i in range(20)])
    lines = enrich.resolve_customers(sales_frame(spark, rows))
    regs = enrich.earliest_registration(sales_frame(spark, rows))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = joins.skew_safe_join(lines, regs, "customer_id", "left", hot=["HOUSE"], salts=8)
        tasks = (joined.where(F.col("customer_id") == "HOUSE")
                 .select(F.spark_partition_id().alias("task")).distinct().count())
        assert tasks > 1
        assert joined.where(F.col("registration_date").isNotNull()).count() == 400
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_hot_keys_are_found_behind_joins_and_null_keys_spread(spark, sf001):
    txns = marts.voucher_transactions(read_sales(spark, sf001))
    redeemed = txns.groupBy("invoice_number", "customer_id").count()
    top = redeemed.groupBy("customer_id").count().orderBy(F.desc("count")).first()
    if top["count"] >= 0.01 * redeemed.count():
        assert top["customer_id"] in joins.hot_keys(redeemed, "customer_id")
    # Made-up lines: most have no key at all.
    lines = spark.range(900).selectExpr("if(id < 800, null, cast(id as string)) k", "cast(id as int) line_no")
    assert joins.hot_keys(lines, "k")[0] is None
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = joins.skew_safe_join(lines, lines.where("k is not null").selectExpr("k", "1 found"), "k", "left")
        placed = joined.select("k", F.spark_partition_id().alias("task")).collect()
        assert len({r["task"] for r in placed if r["k"] is None}) > 1
        assert joined.count() == 900 and joined.where("found = 1").count() == 100
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_salts_follow_the_size_of_a_key(spark):
    assert joins.salt_count(spark, 5_000_000_000) == 5000
