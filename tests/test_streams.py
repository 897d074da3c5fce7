"""Sales streams, fed batch by batch and compared with the batch jobs over all lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.sales_rows import B, W, sales_frame
from tillwise.config import Period
from tillwise.operators import abuse, marts
from tillwise.streaming import incremental, jobs

DECEMBER = Period(2023, 12)


def line(day, invoice, customer, registered=None, promotion=W, revenue=10):
    return dict(order_date=day, invoice_number=invoice, customer_number=customer, created_date=registered,
                promotion_name=promotion, revenue=revenue, region="North")


# The second batch tells an earlier registration date of m1, the third one a line of an old month.
BATCHES = [
    [line("2023-12-05", "i1", "m1"), line("2023-12-05", "i2", None), line("2023-11-02", "i3", "m1", promotion=None)],
    [line("2023-12-09", "i4", "m2", "11/1/2023"), line("2023-12-10", "i5", "m1", "10/1/2023", B)],
    [line("2023-10-03", "i6", "m1", "10/2/2023"), line("2023-12-11", None, None), line("2023-12-12", "i7", "m2", "12/10/2023")],
    [line("2023-12-20", "i8", "m3", "12/20/2023"), line("2023-12-21", "i9", "m3", "12/20/2023")],
]


def rows(df, columns):
    return sorted(map(str, df.select(columns).collect()))


def arrive(spark, folder, batch):
    sales_frame(spark, batch).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(params=[20, 2])
def merge_every(request, monkeypatch):
    monkeypatch.setattr(incremental.CustomerMonths.__init__, "__defaults__", (request.param,))


def feed(spark, handler):
    for epoch, batch in enumerate(BATCHES):
        handler(sales_frame(spark, batch), epoch)
    # An epoch delivered again after it finished changes nothing.
    handler(sales_frame(spark, BATCHES[-1]), len(BATCHES) - 1)
    return sales_frame(spark, [r for batch in BATCHES for r in batch])


def test_monthly_fact_table(spark, scratch_dir, merge_every):
    sales = feed(spark, incremental.monthly_performance_handler(spark, f"{scratch_dir}/state", f"{scratch_dir}/out"))
    found = incremental.read_monthly_output(spark, f"{scratch_dir}/out")
    expected = marts.monthly_performance(sales).withColumn("revenue", F.col("revenue").cast("decimal(28,2)"))
    assert rows(found, incremental.MONTHLY_COLUMNS) == rows(expected, incremental.MONTHLY_COLUMNS)


def test_monthly_stream_stores_the_sums_of_invoices(spark, scratch_dir):
    source, root = f"{scratch_dir}/source", f"{scratch_dir}/job"
    odd = [line(None, "i9", "m1", "no date"), line("2023-12-05", None, None, revenue=None), line("2023-12-05", None, None),
           line("2023-12-05", "i1", None, "1/5/2023", revenue=-3) | {"region": None}]
    first, second = BATCHES[0] * 3 + odd, BATCHES[1] + BATCHES[0]
    for batch in (first, second):
        arrive(spark, source, batch)
        found = jobs.monthly_performance_stream(spark, source, root)
    expected = marts.monthly_performance(sales_frame(spark, first + second))
    assert rows(found, incremental.MONTHLY_COLUMNS) == rows(expected, incremental.MONTHLY_COLUMNS)
    # Lines of an invoice that differ only in their revenue are one stored row for a batch.
    assert spark.read.parquet(f"{root}/state/lines").count() == len(BATCHES[0]) + 3 + len(second)


def test_abuse_verdicts_and_their_revisions(spark, scratch_dir, merge_every):
    sales = feed(spark, incremental.voucher_abuse_handler(spark, f"{scratch_dir}/state", f"{scratch_dir}/verdicts", DECEMBER))
    found = incremental.read_verdicts(spark, f"{scratch_dir}/verdicts")
    expected = abuse.voucher_abuse(marts.voucher_transactions(sales), marts.customer_dimension(sales), DECEMBER)
    assert rows(found, abuse.ABUSE_COLUMNS) == rows(expected, abuse.ABUSE_COLUMNS)
    changes = incremental.read_revisions(spark, f"{scratch_dir}/state").groupBy("change").count()
    counts = {r["change"]: r["count"] for r in changes.collect()}
    assert counts["added"] - counts.get("withdrawn", 0) == found.count() > 0


def test_an_interrupted_epoch_is_repeated(spark, scratch_dir, monkeypatch):
    handler = incremental.monthly_performance_handler(spark, f"{scratch_dir}/state", f"{scratch_dir}/out")
    handler(sales_frame(spark, BATCHES[0]), 0)
    with monkeypatch.context() as patch:
        patch.setattr(marts, "monthly_performance", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            handler(sales_frame(spark, BATCHES[1]), 1)
    handler(sales_frame(spark, BATCHES[1]), 1)
    expected = marts.monthly_performance(sales_frame(spark, BATCHES[0] + BATCHES[1]))
    columns = ["year", "month", "dynamic_customer_type", "promo_category", "orders"]
    assert rows(incremental.read_monthly_output(spark, f"{scratch_dir}/out"), columns) == rows(expected, columns)


def test_daily_voucher_revenue(spark, scratch_dir, monkeypatch):
    seen, real = [], incremental.daily_voucher_lines
    monkeypatch.setattr(incremental, "daily_voucher_lines", lambda lines, *a: seen.append((lines.isStreaming, lines.columns)) or real(lines, *a))
    source, root = f"{scratch_dir}/source", f"{scratch_dir}/job"
    many = [line("2023-12-05", f"j{k}", None) for k in range(40)]
    odd = [line("2023-12-05", None, None, revenue=None), line("2023-12-06", "i1", "m1", revenue=None) | {"region": None},
           line("2023-12-05", "i1", "m1", promotion=W.upper()), line("2023-12-05", "i1", "m1", promotion=None)]
    arrive(spark, source, BATCHES[0] + many)
    jobs.daily_voucher_revenue_stream(spark, source, root)
    arrive(spark, source, BATCHES[1] + BATCHES[0] + odd)
    found = jobs.daily_voucher_revenue_stream(spark, source, root)
    sales = sales_frame(spark, BATCHES[0] * 2 + BATCHES[1] + many + odd).where(F.col("promotion_name").isin(W, B))
    expected = sales.groupBy("order_date", "region", "promotion_name").agg(
        F.sum("revenue").alias("revenue"), F.count("*").alias("lines"), F.countDistinct("invoice_number").alias("invoices"))
    assert rows(found, incremental.DAILY_COLUMNS) == rows(expected, incremental.DAILY_COLUMNS)
    # The handler is given only the columns it uses.
    assert {len(columns) for streaming, columns in seen if not streaming} == {5}
    # Each batch leaves one file for a sale day, however many tasks summed up its invoices.
    files = spark.read.parquet(f"{root}/state/invoices").inputFiles()
    assert len(files) == len({f.rsplit("/", 1)[0] for f in files})
