"""One job per published query.

Each job takes a ``SparkSession`` and the folder holding the source tables,
reads what it needs with the declared schemas and returns a lazy DataFrame with
the default periods and policy. Jobs that store tables, merge, fit models or look for
hot keys run Spark jobs of their own first.
"""

from __future__ import annotations

import secrets

import secrets

from pyspark.sql import DataFrame, SparkSession

from tillwise.config import BASE, CURRENT
from tillwise.operators import abuse, approx, audits, baskets, channels, cohorts, effects, enrich, insights, kpis, marts, members, models, partners, quality, reach, tastes
from tillwise.operators.joins import hot_keys
from tillwise.plans import merges, refresh
from tillwise.session import input_scope, subdir
from tillwise.sources import sinks, validate
from tillwise.sources.store import run_id
from tillwise.sources.tables import read_registry, read_sales, read_table, table_path


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_sales(spark, base_dir)


# Line-level enrichment.

def resolve_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.resolve_customers(_sales(spark, base_dir))


def parse_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.parse_registrations(_sales(spark, base_dir), strict=False)


def categorize_promotions(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.categorize_promotions(_sales(spark, base_dir))


def segment_by_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.segment_by_dimension(_sales(spark, base_dir))


def segment_by_line(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.segment_by_line(_sales(spark, base_dir))


def segment_by_member_number(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.segment_by_member_number(_sales(spark, base_dir))


# Stored tables: each job replaces its table and returns it as stored.

def customer_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh.replace_table(refresh.mart_store(spark, base_dir), "customer_dimension", marts.customer_dimension(_sales(spark, base_dir)))


def monthly_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh.replace_table(refresh.mart_store(spark, base_dir), "monthly_performance", marts.monthly_performance(_sales(spark, base_dir)))


def voucher_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh.replace_table(refresh.mart_store(spark, base_dir), "voucher_transactions", _ledger(spark, base_dir))


def brand_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh.replace_table(refresh.mart_store(spark, base_dir), "brand_performance", marts.brand_performance(_sales(spark, base_dir)))


def _ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.voucher_transactions(_sales(spark, base_dir))


def _voucher_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.voucher_lines(_sales(spark, base_dir))


# Voucher audit.

def invoice_redemptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return abuse.invoice_redemptions(_ledger(spark, base_dir), CURRENT)


def _audit_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, list]:
    """The month's redemptions, segmented by the same customer dimension that they are
    audited against, and the customers with very many voucher lines. The dimension is
    planned once, and both joins spread the customers found in one look at the lines."""
    sales = _sales(spark, base_dir)
    dim = marts.customer_dimension(sales)
    return marts.voucher_transactions(sales, registrations=dim), dim, hot_keys(marts.voucher_lines(sales), "customer_id")


def redemption_features(spark: SparkSession, base_dir: str) -> DataFrame:
    txns, dim, hot = _audit_inputs(spark, base_dir)
    return abuse.redemption_features(abuse.invoice_redemptions(txns, CURRENT), dim, hot)


def voucher_abuse(spark: SparkSession, base_dir: str) -> DataFrame:
    txns, dim, hot = _audit_inputs(spark, base_dir)
    return abuse.voucher_abuse(txns, dim, CURRENT, hot=hot)


# Cohorts.

def period_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.period_buyers(_sales(spark, base_dir), CURRENT)


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.cohort_retention(_sales(spark, base_dir), BASE, CURRENT)


def birthday_user_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.birthday_user_groups(_voucher_lines(spark, base_dir))


def birthday_user_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.birthday_user_value(_voucher_lines(spark, base_dir))


def customer_revenue_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.customer_revenue_pairs(_sales(spark, base_dir), BASE, CURRENT)


def revenue_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.revenue_bridge(_sales(spark, base_dir), BASE, CURRENT)


def new_member_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.new_member_cohort(_sales(spark, base_dir), CURRENT, strict=False)


def activation_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.activation_flags(_sales(spark, base_dir), CURRENT, strict=False)


def same_day_activation(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.same_day_activation(_sales(spark, base_dir), CURRENT, strict=False)


# Dashboard measures.

def kpi_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.kpi_yoy(_sales(spark, base_dir), BASE, CURRENT)


def performance_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.performance_index(kpi_yoy(spark, base_dir))


def segment_revenue_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.segment_revenue_share(marts.monthly_performance(_sales(spark, base_dir)))


def segment_kpi_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.segment_kpi_yoy(_sales(spark, base_dir), BASE, CURRENT)


def promotion_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.promotion_mix(marts.monthly_performance(_sales(spark, base_dir)))


def region_revenue_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.region_revenue_yoy(marts.monthly_performance(_sales(spark, base_dir)), BASE, CURRENT)


def brand_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.brand_growth(marts.brand_performance(_sales(spark, base_dir)), BASE.year, CURRENT.year)


def top_brands_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.top_brands_by_segment(marts.brand_performance(_sales(spark, base_dir)), CURRENT.year, 5)


def revenue_waterfall(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.revenue_waterfall(customer_revenue_pairs(spark, base_dir))


def voucher_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.voucher_performance(_voucher_lines(spark, base_dir), CURRENT)


def activation_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.activation_rate(same_day_activation(spark, base_dir))


def voucher_revenue_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.voucher_revenue_by_region(marts.monthly_performance(_sales(spark, base_dir)), CURRENT)


def leakage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.leakage_summary(voucher_abuse(spark, base_dir))


# Further analyses.

def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def segment_transition_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.segment_transition_matrix(_sales(spark, base_dir), BASE, CURRENT)


def new_member_first_purchase_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.new_member_first_purchase_lag(_sales(spark, base_dir))


def birthday_reactivation_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.birthday_reactivation_list(_sales(spark, base_dir), BASE, CURRENT)


def inactive_new_member_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.inactive_new_member_list(_sales(spark, base_dir), CURRENT)


def welcome_multiple_use_all_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.welcome_multiple_use_all_time(_sales(spark, base_dir))


def welcome_redemption_lag_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    sales = _sales(spark, base_dir)
    return insights.welcome_redemption_lag_histogram(marts.voucher_lines(sales), marts.customer_dimension(sales))


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.top_customers(_sales(spark, base_dir), 10)


def repeat_purchase_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.repeat_purchase_rate(_sales(spark, base_dir))


def monthly_kpi_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.monthly_kpi_series(_sales(spark, base_dir))


def daily_revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.daily_revenue_trend(_sales(spark, base_dir))


def brand_segment_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.brand_segment_yoy(marts.brand_performance(_sales(spark, base_dir)), BASE.year, CURRENT.year)


def store_revenue_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.store_revenue_yoy(_sales(spark, base_dir), _table(spark, base_dir, "store_directory"),
                                      BASE, CURRENT)


def category_revenue_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.category_revenue_mix(_sales(spark, base_dir), _table(spark, base_dir, "product_catalog"))


def promotion_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.promotion_type_mix(_sales(spark, base_dir), _table(spark, base_dir, "promotion_master"))


def return_rate_by_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.return_rate_by_brand(_sales(spark, base_dir))


# Data quality.

def registration_date_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.registration_date_conflicts(_sales(spark, base_dir))


def data_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.data_quality_profile(_sales(spark, base_dir))


def exact_duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.exact_duplicate_lines(_sales(spark, base_dir))


def late_line_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_line_audit(_sales(spark, base_dir), 3)


# Membership registry.

def _members_dir(spark: SparkSession, base_dir: str) -> str:
    return subdir(spark, "members", input_scope(base_dir))


def member_registry_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the registry export into the stored member versions and return each
    member's current record."""
    target = f"{_members_dir(spark, base_dir)}/versions"
    registry = read_registry(spark, base_dir)
    merges.merge_member_exports(spark, registry, target)
    return merges.current_members(spark, target, registry.schema)


def member_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the registry export into the stored history and return it."""
    root = _members_dir(spark, base_dir)
    merges.merge_member_history(spark, read_registry(spark, base_dir), f"{root}/versions", f"{root}/history")
    return merges.read_member_history(spark, f"{root}/history")


def _current_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return members.member_registry_latest(read_registry(spark, base_dir))


def dim_customer_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return members.dim_customer_enriched(marts.customer_dimension(_sales(spark, base_dir)),
                                         _current_members(spark, base_dir))


def birthday_voucher_policy_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return members.birthday_voucher_policy_check(_sales(spark, base_dir), _current_members(spark, base_dir))


# Baskets, voucher effects and partner shops.

def brand_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.brand_bundles(_sales(spark, base_dir))


def brand_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.brand_journeys(_table(spark, base_dir, "online_purchases"))


def new_brand_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return tastes.new_brand_recommendations(_table(spark, base_dir, "online_purchases"))


def voucher_account_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    return partners.voucher_account_rings(_table(spark, base_dir, "partner_redemptions"))


def partner_voucher_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return partners.partner_voucher_validation(_table(spark, base_dir, "partner_redemptions"), read_registry(spark, base_dir))


def partner_reversal_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.partner_reversal_risk(_table(spark, base_dir, "partner_redemptions"))


def voucher_retention_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    return effects.voucher_retention_effect(_sales(spark, base_dir), BASE, CURRENT)


def brand_price_volume_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    return effects.brand_price_volume_bridge(_sales(spark, base_dir), _table(spark, base_dir, "product_catalog"), BASE, CURRENT)


def return_time_after_discount(spark: SparkSession, base_dir: str) -> DataFrame:
    return effects.return_time_after_discount(_table(spark, base_dir, "online_purchases"))


def kpi_yoy_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return effects.kpi_yoy_intervals(_sales(spark, base_dir), BASE, CURRENT)


# All channels.

def member_channel_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the stored profiles of all members, and return them."""
    profile = channels.member_channel_profile(_current_members(spark, base_dir), _sales(spark, base_dir), _table(spark, base_dir, "online_purchases"),
                                              _table(spark, base_dir, "partner_redemptions"))
    return refresh.replace_table(refresh.mart_store(spark, base_dir), "member_channel_profile", profile)


def pseudonymous_sales_release(spark: SparkSession, base_dir: str, key: bytes | None = None) -> DataFrame:
    """Without a ``key``, pseudonyms are good for this release only."""
    return channels.pseudonymous_sales_release(_sales(spark, base_dir), key or secrets.token_bytes(32))


# Approximate counts.

def customer_reach_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summarise the sales by day, then answer every period from the summaries."""
    folder = subdir(spark, "reach", input_scope(base_dir), run_id())
    reach.add_sales(_sales(spark, base_dir), folder)
    return reach.customer_reach_by_period(spark, folder)


def approx_distinct_customers_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_segment(_sales(spark, base_dir))


def approx_invoice_value_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_invoice_value_percentiles(_sales(spark, base_dir))


def approx_brand_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_brand_heavy_hitters(_sales(spark, base_dir), 2.0)


# Stored outputs and loads.

def mart_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh.mart_refresh(spark, base_dir)


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh.dashboard_refresh(spark, base_dir)


def sell_out_load_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag every line's first problem; usable lines go to the clean table and
    problem lines to quarantine."""
    root = subdir(spark, "loads", input_scope(base_dir))
    return validate.load_and_split(spark, table_path(base_dir, "sell_out_lines"),
                                   f"{root}/clean_lines", f"{root}/quarantine")


def lines_partitioned_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the lines partitioned by booking month and read the folder back."""
    target = subdir(spark, "lines_by_month", input_scope(base_dir))
    sinks.write_lines_by_month(_sales(spark, base_dir), target)
    return sinks.read_lines_by_month(spark, target)


# Learned segments and scores.

def rfm_kmeans_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.rfm_kmeans_segments(_sales(spark, base_dir), CURRENT.year, 4)


def churn_propensity(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.churn_propensity(_sales(spark, base_dir), BASE, CURRENT)


def brand_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.brand_recommendations(_sales(spark, base_dir), 5)


def redemption_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.redemption_anomaly_scores(_sales(spark, base_dir), _table(spark, base_dir, "product_catalog"),
                                            _table(spark, base_dir, "promotion_master"))


def voucher_discount_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.voucher_discount_check(_sales(spark, base_dir), _table(spark, base_dir, "product_catalog"),
                                           _table(spark, base_dir, "promotion_master"))
