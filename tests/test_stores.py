"""Stored outputs: refreshes are repeatable, partition overwrite is exact, the
load split keeps every row once, and merges are idempotent."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests import compare
from tillwise.config import BASE, CURRENT
from tillwise.operators import kpis, marts
from tillwise.plans import jobs, merges, refresh
from tillwise.sources import sinks, store, validate
from tillwise.sources.tables import read_registry, read_sales, table_path


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_dashboard_refresh_stores_thirteen_extracts(spark, sf0001, scratch_dir):
    out = refresh.dashboard_refresh(spark, sf0001, scratch_dir)
    assert out.count() == 13
    again = refresh.dashboard_refresh(spark, sf0001, scratch_dir)
    assert _bag(out) == _bag(again)
    sales, board = read_sales(spark, sf0001), refresh.TableStore(spark, f"{scratch_dir}/dashboard")
    monthly = marts.monthly_performance(sales)
    assert _bag(board.read("kpi_yoy")) == _bag(kpis.kpi_yoy(sales, BASE, CURRENT))
    assert _bag(board.read("region_revenue_yoy")) == _bag(kpis.region_revenue_yoy(monthly, BASE, CURRENT))
    # The index is computed from the stored figures, not from the sales lines again.
    index = refresh.dashboard_extracts(spark, sales, refresh.mart_store(spark, sf0001, scratch_dir))["performance_index"]
    assert not any("sell_out_lines" in path for path in index.inputFiles())


def test_table_jobs_replace_their_stored_table(spark, sf0001):
    for name in refresh.MART_TABLES:
        returned = _bag(getattr(jobs, name)(spark, sf0001))
        assert returned and returned == _bag(refresh.mart_store(spark, sf0001).read(name))


def test_marts_of_two_inputs_stay_apart(spark, sf0001, sf001):
    jobs.mart_refresh(spark, sf0001)
    before = _bag(refresh.mart_store(spark, sf0001).read("brand_performance"))
    other = _bag(jobs.brand_performance(spark, sf001))
    assert _bag(refresh.mart_store(spark, sf0001).read("brand_performance")) == before != other


def test_a_crash_while_publishing_leaves_the_last_tables(spark, scratch_dir, monkeypatch):
    df, made = spark.range(3), refresh.TableStore(spark, f"{scratch_dir}/store")
    made.publish({"t": made.write(df, "t", "1")})
    later = made.write(df.limit(1), "t", "2")
    real = store._fs

    class NoRename:
        """A file system that goes away before the new manifest gets its name."""

        def __init__(self, fs):
            self.fs = fs

        def __getattr__(self, name):
            if name == "rename":
                raise ConnectionError
            return getattr(self.fs, name)

    monkeypatch.setattr(store, "_fs", lambda *a: NoRename(real(*a)))
    with pytest.raises(ConnectionError):
        made.publish({"t": later})
    monkeypatch.undo()
    assert made.read("t").count() == 3
    made.publish({"t": later})
    assert made.read("t").count() == 1


def test_partitioned_write_replaces_only_touched_months(spark, sf0001, scratch_dir):
    target = os.path.join(scratch_dir, "lines")
    sales = read_sales(spark, sf0001)
    sinks.write_lines_by_month(sales, target)
    before = _bag(sinks.read_lines_by_month(spark, target))
    december = sales.where((F.col("year") == 2023) & (F.col("month") == 12))
    sinks.write_lines_by_month(december.where(F.col("revenue") > 0), target)
    after = sinks.read_lines_by_month(spark, target)

    def untouched(rows):
        return [r for r in rows if not (r[3] == 2023 and r[4] == 12)]

    assert untouched(_bag(after)) == untouched(before)
    assert after.where("year = 2023 and month = 12").count() == december.where(F.col("revenue") > 0).count()
    assert after.where("year is null").count() == sales.where("year is null").count()
    sinks.write_lines_by_month(sales, target)
    assert _bag(sinks.read_lines_by_month(spark, target)) == before


def test_load_split_keeps_every_row_once(spark, sf0001, scratch_dir):
    out = validate.load_and_split(spark, table_path(sf0001, "sell_out_lines"),
                                  os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "quarantine"))
    assert _bag(out.drop("issue")) == _bag(read_sales(spark, sf0001))
    assert out.where(F.col("issue").isNotNull()).count() > 0


def test_member_merges_are_idempotent(spark, sf0001, scratch_dir):
    registry = read_registry(spark, sf0001)
    versions, history = os.path.join(scratch_dir, "v"), os.path.join(scratch_dir, "h")
    merges.merge_member_history(spark, registry, versions, history)
    latest = _bag(merges.current_members(spark, versions, registry.schema))
    hist = _bag(merges.read_member_history(spark, history))
    merges.merge_member_history(spark, registry, versions, history)
    assert _bag(merges.current_members(spark, versions, registry.schema)) == latest
    assert _bag(merges.read_member_history(spark, history)) == hist
    current = merges.read_member_history(spark, history).where("is_current")
    assert current.count() == current.select("member_number").distinct().count()


def test_dimension_upsert_equals_rebuild(spark, sf0001, scratch_dir):
    
    sales = read_sales(spark, sf0001)
    target = os.path.join(scratch_dir, "dim")
    halves = sales.randomSplit([0.5, 0.5], seed=3)
    for part in (halves[1], halves[0], halves[1]):
        merges.merge_customer_dimension(spark, part, target)
    assert _bag(merges.read_customer_dimension(spark, target)) == _bag(marts.customer_dimension(sales))


def test_a_merge_that_stops_half_way_can_be_run_again(spark, scratch_dir, monkeypatch):
    rows = lambda *r: spark.createDataFrame(r, "k string, n long")
    total = lambda df: df.groupBy("k").agg(F.max("n").alias("n"))
    merge = lambda df: store.merge_by_bucket(spark, df, f"{scratch_dir}/t", "k", 4, total)
    read = lambda: _bag(store.read_bucketed(spark, f"{scratch_dir}/t", rows(("", 0)).schema))
    assert read() == []
    merge(rows(*((str(k), k) for k in range(40))))
    before, real = read(), store.write_text_once
    monkeypatch.setattr(store, "write_text_once", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        merge(rows(("3", 100), ("new", 1)))
    assert read() == before and len(before) == 40
    monkeypatch.setattr(store, "write_text_once", real)
    for _ in range(2):
        merge(rows(("3", 100), ("new", 1)))
        assert read() == sorted([r for r in before if r[0] != "3"] + [("3", 100), ("new", 1)], key=repr)
