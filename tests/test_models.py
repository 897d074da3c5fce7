"""Learned segments and scores, checked against their laws, held-out accuracy
and made-up anomalies."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.sales_rows import W, sales_frame
from tillwise.operators import models
from tillwise.sources.tables import read_sales, read_table


@pytest.fixture(scope="module")
def sales(spark, sf001):
    return read_sales(spark, sf001)


def test_rfm_clusters_satisfy_nearest_centroid_law(sales):
    out = models.rfm_kmeans_segments(sales, 2023, 4).toPandas()
    assert out["customer_number"].is_unique and out["cluster"].between(0, 3).all()
    z = out[models.RFM_FEATURES].astype(float)
    z = (z - z.mean()) / z.std(ddof=0).replace(0, np.nan)
    z = z.fillna(0.0).to_numpy()
    labels = out["cluster"].to_numpy()
    clusters = sorted(set(labels))
    assert len(clusters) == 4
    centroids = np.array([z[labels == c].mean(axis=0) for c in clusters])
    d = ((z[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2) ** 0.5
    own = d[np.arange(len(z)), [clusters.index(c) for c in labels]]
    assert (own <= d.min(axis=1) * (1 + 1e-6) + 1e-9).all()


def _auc(scores: np.ndarray, labels: np.ndarray) -> float:
    ranks = pd.Series(scores).rank(method="average").to_numpy()
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_churn_scores_rank_churners_first(spark, sales):
    scores = models.churn_propensity(sales).toPandas()
    labels = models.churn_labels(sales).toPandas()
    merged = scores.merge(labels, on="customer_number", how="left")
    churned = merged["returned"].isna().astype(int).to_numpy()
    assert scores["churn_score"].between(0, 1).all() and scores["customer_number"].is_unique
    assert _auc(merged["churn_score"].to_numpy(), churned) >= 0.58


def test_churn_features_ignore_the_current_month(spark):
    rows = [dict(invoice_number="A", order_date="2022-12-05", customer_number="M1", revenue=5),
            dict(invoice_number="B", order_date="2023-12-05", customer_number="M1", revenue=5)]
    feats = models.churn_features(sales_frame(spark, rows)).first()
    assert feats["invoices"] == 1


def test_recommendations_hit_later_purchases(spark, sales):
    cutoff = dt.date(2023, 12, 1)
    recs = models.brand_recommendations(sales, 5, before=cutoff)
    assert recs.groupBy("customer_number").count().where("count > 5").count() == 0
    truth = models.brand_affinity(sales, since=cutoff)
    assert models.hit_rate(recs, truth) >= 0.5


def test_recommendation_candidates_are_exact(spark):
    # Made-up purchases: the brute-force score over every brand agrees with the candidate shortcut.
    rows = []
    for i, (member, brand) in enumerate([("M1", "A")] * 5 + [("M1", "B")] + [("M2", "C")] * 2
                                        + [("M3", "D")] * 9 + [("M3", "B")] * 3):
        rows.append(dict(invoice_number=f"I{i}", order_date="2023-10-01", customer_number=member,
                         brand=brand, revenue=1))
    aff = models.brand_affinity(sales_frame(spark, rows)).toPandas()
    got = models._score_brands(models.brand_affinity(sales_frame(spark, rows)), 2, 3.0).toPandas()
    share = aff.groupby("brand")["strength"].sum() / aff["strength"].sum()
    for member, own in aff.groupby("customer_number"):
        counts = own.set_index("brand")["strength"]
        n = counts.sum()
        scores = {b: (counts.get(b, 0.0) + 3.0 * p) / (n + 3.0) for b, p in share.items()}
        best = sorted(scores, key=lambda b: (-scores[b], b))[:2]
        assert list(got[got.customer_number == member].sort_values("rank")["brand"]) == best


def test_all_prior_strengths_are_tried_in_one_pass(spark, sales):
    cutoff, grid, jobs = dt.date(2023, 12, 1), (1000.0, 1.0, 30.0, 5.0), []
    for tried in (grid[:1], grid):
        group = f"prior-strength-{len(tried)}"
        spark.sparkContext.setJobGroup(group, group)
        best = models.fit_prior_strength(sales, cutoff, 2, tried)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] < 2 * jobs[0]
    train = models.brand_affinity(sales, before=dt.date(2023, 11, 1))
    truth = models.brand_affinity(sales, before=cutoff, since=dt.date(2023, 11, 1))
    rates = [models.hit_rate(models._score_brands(train, 2, m), truth) for m in grid]
    assert best == grid[rates.index(max(rates))]


def test_anomaly_scores_flag_a_made_up_outlier(spark, sf001):
    sales = read_sales(spark, sf001)
    # A made-up redemption far above every real one.
    odd = sales_frame(spark, [dict(invoice_number="ODD1", order_date="2023-12-10", customer_number="MZZ",
                                   created_date="12/01/2023", promotion_name=W, revenue=10 ** 12,
                                   quantity=1, sku="NO_SUCH_SKU")])
    scored = models.redemption_anomaly_scores(sales.unionByName(odd), read_table(spark, sf001, "product_catalog"),
                                              read_table(spark, sf001, "promotion_master"))
    row = scored.where(F.col("invoice_number") == "ODD1").first()
    assert row["is_anomaly"] and row["anomaly_score"] > 10
    assert scored.where(F.col("anomaly_score") < 0).count() == 0
    assert scored.where("is_anomaly").count() < scored.count() * 0.2
