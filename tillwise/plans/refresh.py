"""The two refresh entry points.

``mart_refresh`` rebuilds the four stored tables in dependency order (the
customer dimension first, since the monthly fact and the voucher ledger segment
lines by it) and republishes the four views over them. ``dashboard_refresh``
computes the thirteen dashboard extracts from the stored mart.

Each refresh writes new table versions and publishes them together with one
manifest, so a failure leaves the previous refresh current and a rerun on
unchanged input stores the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.config import BASE, CURRENT, POLICY, Period, VoucherPolicy
from tillwise.operators import abuse, cohorts, kpis, marts
from tillwise.session import input_scope, subdir
from tillwise.sources.store import TableStore, run_id, stored
from tillwise.sources.tables import read_sales

MART_TABLES = ["customer_dimension", "monthly_performance", "voucher_transactions", "brand_performance"]
MART_VIEWS = ["voucher_abuse", "birthday_user_value", "revenue_bridge", "same_day_activation"]


def stores_root(spark: SparkSession, base_dir: str) -> str:
    """Where the tables computed from one input folder are stored, apart from those of others."""
    return subdir(spark, "stores", input_scope(base_dir))


def mart_store(spark: SparkSession, base_dir: str, root: str | None = None) -> TableStore:
    """The mart of an input folder, which table jobs and refreshes share."""
    return TableStore(spark, f"{root or stores_root(spark, base_dir)}/mart")


def build_mart(spark: SparkSession, sales: DataFrame, store: TableStore,
               policy: VoucherPolicy = POLICY) -> None:
    """Write and publish the four tables. Facts read the stored dimension."""
    version = run_id()
    entries = {"customer_dimension": store.write(marts.customer_dimension(sales), "customer_dimension", version)}
    dim = TableStore.read_entry(spark, entries["customer_dimension"])
    entries["monthly_performance"] = store.write(
        marts.monthly_performance(sales, policy, registrations=dim), "monthly_performance", version)
    entries["voucher_transactions"] = store.write(
        marts.voucher_transactions(sales, policy, registrations=dim), "voucher_transactions", version)
    entries["brand_performance"] = store.write(marts.brand_performance(sales), "brand_performance", version)
    store.publish(entries)


def replace_table(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Store ``df`` as the current version of one mart table, and return that table."""
    entry = store.write(df, name, run_id())
    store.publish({name: entry})
    return store.read_entry(store.spark, entry)


def register_mart(spark: SparkSession, sales: DataFrame, store: TableStore,
                  period: Period = CURRENT, base: Period = BASE,
                  policy: VoucherPolicy = POLICY) -> dict[str, DataFrame]:
    """Register the stored tables and the four views as temporary views."""
    tables = {name: store.read(name) for name in MART_TABLES}
    views = {
        "voucher_abuse": abuse.voucher_abuse(tables["voucher_transactions"], tables["customer_dimension"],
                                             period, policy),
        "birthday_user_value": cohorts.birthday_user_value(tables["voucher_transactions"], base.year,
                                                           period.year, policy),
        "revenue_bridge": cohorts.revenue_bridge(sales, base, period),
        "same_day_activation": cohorts.same_day_activation(sales, period, policy, strict=False),
    }
    for name, df in {**tables, **views}.items():
        df.createOrReplaceTempView(name)
    return {**tables, **views}


def mart_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the mart from the sales lines in ``base_dir``; one row per
    published relation with its kind and row count."""
    sales = read_sales(spark, base_dir)
    store = mart_store(spark, base_dir, root)
    build_mart(spark, sales, store)
    relations = register_mart(spark, sales, store)
    rows = [(name, "table" if name in MART_TABLES else "view", relations[name].count())
            for name in MART_TABLES + MART_VIEWS]
    return spark.createDataFrame(rows, "relation string, kind string, rows bigint")


def dashboard_extracts(spark: SparkSession, sales: DataFrame, mart: TableStore,
                       base: Period = BASE, current: Period = CURRENT,
                       policy: VoucherPolicy = POLICY) -> dict[str, DataFrame]:
    """The thirteen extracts, each computed from the stored mart where it can be."""
    dim = mart.read("customer_dimension")
    monthly = mart.read("monthly_performance")
    txns = mart.read("voucher_transactions")
    brands = mart.read("brand_performance")
    # Two extracts need these few figures; stored, they are summed up from the lines only once.
    kpi = stored(kpis.kpi_yoy(sales, base, current), "headline-kpis")
    return {
        "kpi_yoy": kpi,
        "performance_index": kpis.performance_index(kpi),
        "segment_revenue_share": kpis.segment_revenue_share(monthly),
        "segment_kpi_yoy": kpis.segment_kpi_yoy(sales, base, current, registrations=dim),
        "promotion_mix": kpis.promotion_mix(monthly),
        "region_revenue_yoy": kpis.region_revenue_yoy(monthly, base, current),
        "brand_growth": kpis.brand_growth(brands, base.year, current.year),
        "top_brands_by_segment": kpis.top_brands_by_segment(brands, current.year, 5),
        "revenue_waterfall": kpis.revenue_waterfall(cohorts.customer_revenue_pairs(sales, base, current)),
        "voucher_performance": kpis.voucher_performance(txns, current),
        "activation_rate": kpis.activation_rate(
            cohorts.same_day_activation(sales, current, policy, strict=False)),
        "voucher_revenue_by_region": kpis.voucher_revenue_by_region(monthly, current),
        "leakage_summary": kpis.leakage_summary(abuse.voucher_abuse(txns, dim, current, policy)),
    }


def dashboard_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store all dashboard extracts, replacing the previous ones. The mart is
    rebuilt first, so that all extracts describe the same sales lines."""
    sales = read_sales(spark, base_dir)
    mart = mart_store(spark, base_dir, root)
    build_mart(spark, sales, mart)
    board = TableStore(spark, f"{root or stores_root(spark, base_dir)}/dashboard")
    version = run_id()
    extracts = dashboard_extracts(spark, sales, mart)
    entries = {name: board.write(df, name, version) for name, df in extracts.items()}
    board.publish(entries)
    rows = [(name, board.read(name).count()) for name in extracts]
    return spark.createDataFrame(rows, "extract string, rows bigint")
