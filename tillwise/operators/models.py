"""Learned segments and scores: RFM clusters, churn propensity, brand
recommendations and voucher-redemption anomaly scores.

Features are built with grouped aggregates and models are fitted by Spark ML
estimators or grouped aggregates, so fitting and scoring run on the executors.
Only model parameters (k centroids, a coefficient vector, k leading brands)
ever reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.config import BASE, CURRENT, POLICY, Period, VoucherPolicy
from tillwise.functions import columns as C
from tillwise.operators.topk import top_k
from tillwise.sources.store import stored

RFM_FEATURES = ["recency_days", "frequency", "monetary"]


def rfm_features(sales: DataFrame, year: int = CURRENT.year) -> DataFrame:
    """Recency (days from the last purchase to 31 December), frequency (distinct
    invoices) and net spend per member over the year's lines."""
    year_end = dt.date(year, 12, 31)
    rows = sales.where(F.col("customer_number").isNotNull() & C.in_year("order_date", year))
    return (rows.groupBy("customer_number")
            .agg(F.datediff(F.lit(year_end), F.max("order_date")).alias("recency_days"),
                 F.countDistinct("invoice_number").alias("frequency"),
                 F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("monetary")))


def standardize(df: DataFrame, cols: list[str], prefix: str = "z_") -> DataFrame:
    """Each column minus its mean over rows, over its population standard
    deviation; 0 where that deviation is 0."""
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    out = df
    for c in cols:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if sd is None or sd == 0:
            out = out.withColumn(prefix + c, F.lit(0.0))
        else:
            out = out.withColumn(prefix + c, (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd))
    return out


def _assign(df: DataFrame, centers: list[list[float]], zcols: list[str]) -> DataFrame:
    """Nearest center by squared Euclidean distance; ties to the lower index."""
    dists = [sum((F.col(z) - F.lit(c[i])) * (F.col(z) - F.lit(c[i])) for i, z in enumerate(zcols))
             for c in centers]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        better = dists[j] < best_d
        best = F.when(better, F.lit(j)).otherwise(best)
        best_d = F.when(better, dists[j]).otherwise(best_d)
    return df.withColumn("cluster", best.cast("int"))


def rfm_kmeans_segments(sales: DataFrame, year: int = CURRENT.year, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster members by standardized recency, frequency and spend into k
    segments. Spark ML k-means gives the start; Lloyd refinement on the
    DataFrame then runs until every member sits with its nearest centroid,
    centroids being the means of their members, and an empty cluster is
    re-seeded with the member farthest from its centroid."""
    feats = standardize(rfm_features(sales, year), RFM_FEATURES).persist()
    zcols = ["z_" + c for c in RFM_FEATURES]
    vec = VectorAssembler(inputCols=zcols, outputCol="features").transform(feats)
    distinct_points = feats.select(*zcols).distinct().limit(k).count()
    k_eff = max(1, min(k, distinct_points))
    if feats.limit(1).count() == 0:
        return feats.select("customer_number", "recency_days", "frequency", "monetary",
                            F.lit(0).alias("cluster"))
    model = KMeans(k=k_eff, seed=seed, featuresCol="features", maxIter=50).fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centers) < k_eff:
        centers.append(centers[-1])
    assigned = _assign(feats, centers, zcols)
    while True:
        stats = {r["cluster"]: r for r in assigned.groupBy("cluster")
                 .agg(*[F.avg(z).alias(z) for z in zcols], F.count(F.lit(1)).alias("n")).collect()}
        new_centers = []
        for j in range(k_eff):
            if j in stats:
                new_centers.append([float(stats[j][z]) for z in zcols])
            else:
                new_centers.append(None)
        if any(c is None for c in new_centers):
            # Re-seed an empty cluster with the point farthest from its own centroid.
            filled = [c if c is not None else centers[j] for j, c in enumerate(new_centers)]
            dist = None
            for j, c in enumerate(filled):
                d = sum((F.col(z) - F.lit(c[i])) * (F.col(z) - F.lit(c[i])) for i, z in enumerate(zcols))
                dist = F.when(F.col("cluster") == j, d) if dist is None else dist.when(F.col("cluster") == j, d)
            far = (assigned.withColumn("d", dist)
                   .agg(F.max_by(F.struct(*zcols), F.col("d")).alias("p")).first()["p"])
            for j, c in enumerate(new_centers):
                if c is None:
                    new_centers[j] = [float(far[z]) for z in zcols]
                    break
            new_centers = [c if c is not None else filled[j] for j, c in enumerate(new_centers)]
        reassigned = _assign(feats, new_centers, zcols)
        moved = (reassigned.select("customer_number", F.col("cluster").alias("c2"))
                 .join(assigned.select("customer_number", "cluster"), "customer_number")
                 .where(F.col("c2") != F.col("cluster")).limit(1).count())
        centers, assigned = new_centers, reassigned
        if moved == 0 and len(stats) == k_eff:
            break
    return assigned.select("customer_number", "recency_days", "frequency", "monetary", "cluster")


def churn_features(sales: DataFrame, base: Period = BASE, current: Period = CURRENT) -> DataFrame:
    """Base-month member buyers with features from their lines dated before the
    current month only."""
    cutoff = current.first_day
    buyers = (sales.where(F.col("customer_number").isNotNull() & (F.col("revenue") > 0)
                          & C.in_month("order_date", base))
              .select("customer_number").distinct())
    prior = sales.where(F.col("customer_number").isNotNull() & (F.col("order_date") < F.lit(cutoff)))
    last_month_start = (current.first_day - dt.timedelta(days=1)).replace(day=1)
    feats = (prior.groupBy("customer_number")
             .agg(F.datediff(F.lit(cutoff), F.max("order_date")).alias("recency_days"),
                  F.countDistinct("invoice_number").alias("invoices"),
                  F.countDistinct(F.trunc("order_date", "month")).alias("active_months"),
                  F.coalesce(F.sum(F.when(F.col("revenue") > 0, F.col("revenue"))), F.lit(0))
                  .cast("double").alias("spend"),
                  F.count(F.when(F.col("revenue") < 0, F.lit(1))).alias("returns"),
                  F.count(F.when(F.col("order_date") >= F.lit(last_month_start), F.lit(1))).alias("recent_lines"),
                  F.count(F.when(F.col("promotion_name").isNotNull(), F.lit(1))).alias("promo_lines"),
                  F.datediff(F.lit(cutoff), F.min(C.registration_date("created_date"))).alias("tenure_days")))
    return buyers.join(feats, "customer_number", "left")


def churn_labels(sales: DataFrame, current: Period = CURRENT) -> DataFrame:
    """Members with a positive line in the current month (they did not churn)."""
    return (sales.where(F.col("customer_number").isNotNull() & (F.col("revenue") > 0)
                        & C.in_month("order_date", current))
            .select("customer_number").distinct().withColumn("returned", F.lit(1)))


def churn_propensity(sales: DataFrame, base: Period = BASE, current: Period = CURRENT) -> DataFrame:
    """Score each base-month member buyer in [0, 1] by the likelihood of not
    buying in the current month, with a logistic regression on features from
    lines before the current month, trained on whether they came back."""
    feats = churn_features(sales, base, current)
    cols = ["recency_days", "invoices", "active_months", "spend", "returns", "recent_lines", "promo_lines",
            "tenure_days"]
    prepared = feats.select("customer_number", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                                  for c in cols])
    prepared = prepared.withColumn("log_spend", F.log1p(F.greatest(F.col("spend"), F.lit(0.0))))
    inputs = [c for c in cols if c != "spend"] + ["log_spend"]
    labelled = (prepared.join(churn_labels(sales, current), "customer_number", "left")
                .withColumn("label", F.when(F.col("returned").isNull(), F.lit(1.0)).otherwise(F.lit(0.0))))
    vec = VectorAssembler(inputCols=inputs, outputCol="features").transform(labelled)
    if vec.select("label").distinct().count() < 2:
        # Nothing to learn from, and what happened to a member must not be its score.
        return labelled.select("customer_number", F.lit(0.5).alias("churn_score"))
    model = LogisticRegression(featuresCol="features", labelCol="label", standardization=True,
                               regParam=0.01, maxIter=100).fit(vec)
    scored = model.transform(vec)
    return scored.select("customer_number", vector_to_array("probability")[1].alias("churn_score"))


def brand_affinity(sales: DataFrame, before: dt.date | None = None,
                   since: dt.date | None = None) -> DataFrame:
    """Positive lines bought per (member, brand), optionally within a date range."""
    rows = sales.where(F.col("customer_number").isNotNull() & F.col("brand").isNotNull()
                       & (F.col("revenue") > 0))
    if before is not None:
        rows = rows.where(F.col("order_date") < F.lit(before))
    if since is not None:
        rows = rows.where(F.col("order_date") >= F.lit(since))
    return (rows.groupBy("customer_number", "brand")
            .agg(F.count(F.lit(1)).cast("double").alias("strength")))


def _brand_candidates(affinity: DataFrame, k: int) -> DataFrame:
    """Each member's possible top-k brands with the member's lines of the brand
    (``strength``), the brand's overall ``share`` and all ``lines`` of the member.

    A brand the member never bought scores ``m * share / (n + m)``, which orders
    unbought brands by global share alone, so only the k globally leading brands
    can reach a member's top k from outside its history. The candidates are
    therefore the member's own brands plus those k, attached as a literal
    array: exact, with no join of members against all brands.
    """
    total = affinity.agg(F.sum("strength")).first()[0] or 0.0
    shares = affinity.groupBy("brand").agg((F.sum("strength") / F.lit(total)).alias("share"))
    leaders = [(r["brand"], float(r["share"])) for r in
               shares.orderBy(F.desc("share"), F.asc("brand")).limit(k).collect()]
    per_member = affinity.groupBy("customer_number").agg(F.sum("strength").alias("lines"))
    own = (affinity.join(shares, "brand")
           .select("customer_number", "brand", "strength", "share"))
    if leaders:
        leader_array = F.array(*[F.struct(F.lit(b).alias("brand"), F.lit(p).alias("share")) for b, p in leaders])
        lead = (per_member.select("customer_number", F.explode(leader_array).alias("l"))
                .select("customer_number", F.col("l.brand").alias("brand"), F.lit(0.0).alias("strength"),
                        F.col("l.share").alias("share")))
        own = own.unionByName(lead)
    return (own.groupBy("customer_number", "brand")
            .agg(F.max("strength").alias("strength"), F.max("share").alias("share"))
            .join(per_member, "customer_number"))


def _smoothed_share(prior_strength: float) -> Column:
    """(own lines of the brand + m * global share) / (own lines + m)."""
    m = F.lit(float(prior_strength))
    return (F.col("strength") + m * F.col("share")) / (F.col("lines") + m)


def _score_brands(affinity: DataFrame, k: int, prior_strength: float) -> DataFrame:
    """Top-k brands per member by smoothed share."""
    cand = _brand_candidates(affinity, k).withColumn("score", _smoothed_share(prior_strength))
    ranked = top_k(cand, ["customer_number"], [F.col("score").desc(), F.col("brand").asc()], k)
    return ranked.select("customer_number", F.col("rank").cast("int").alias("rank"), "brand", "score")


def hit_rate(recommendations: DataFrame, bought: DataFrame) -> float:
    """Share of members (with recommendations and later purchases) for whom at
    least one recommended brand was bought."""
    later = bought.select("customer_number", "brand").distinct()
    users = recommendations.select("customer_number").distinct().join(
        later.select("customer_number").distinct(), "customer_number")
    n = users.count()
    if n == 0:
        return 0.0
    hits = recommendations.join(later, ["customer_number", "brand"]).select("customer_number").distinct().count()
    return hits / n


PRIOR_GRID = (1.0, 10.0, 100.0, 1000.0)


def fit_prior_strength(sales: DataFrame, cutoff: dt.date, k: int = 5, grid=PRIOR_GRID) -> float:
    """Pick the prior strength with the best hit rate on the month before
    ``cutoff``, training on lines before that month; the first of equals.

    The candidates don't depend on the strength, so they are found once and ranked
    under every strength of the grid in the same pass."""
    valid_start = (cutoff - dt.timedelta(days=1)).replace(day=1)
    train = stored(brand_affinity(sales, before=valid_start), "brand-affinity")
    later = stored(brand_affinity(sales, before=cutoff, since=valid_start).select(
        "customer_number", "brand", F.lit(True).alias("bought")), "later-brands")
    cand = (_brand_candidates(train, k).join(later.select("customer_number").distinct(), "customer_number", "left_semi")
            .join(later, ["customer_number", "brand"], "left"))
    ranks = [F.row_number().over(Window.partitionBy("customer_number").orderBy(_smoothed_share(m).desc(), F.col("brand").asc()))
             for m in grid]
    ranked = cand.select("customer_number", "bought", *[r.alias(f"rank_{i}") for i, r in enumerate(ranks)])
    hits = (ranked.where("bought").groupBy("customer_number")
            .agg(*[(F.min(f"rank_{i}") <= k).alias(f"hit_{i}") for i in range(len(grid))])
            .agg(*[F.count_if(f"hit_{i}") for i in range(len(grid))]).first())
    return grid[max(range(len(grid)), key=lambda i: hits[i])]


def brand_recommendations(sales: DataFrame, k: int = 5, before: dt.date | None = None,
                          prior_strength: float | None = None) -> DataFrame:
    """The k brands each member is most likely to buy next, scored by the
    member's own brand shares shrunk toward the brands' overall shares. The
    shrinkage strength is fitted on the month before the latest unless given.
    Without sales there are no recommendations.
    Brands already bought stay candidates, since repeat purchases are likely."""
    if prior_strength is None:
        last = before or sales.agg(F.max("order_date")).first()[0]
        if last is None:
            prior_strength = 1.0
        else:
            cutoff = (last.replace(day=1) if before is None else before)
            prior_strength = fit_prior_strength(sales, cutoff, k)
    return _score_brands(stored(brand_affinity(sales, before=before), "brand-affinity"), k, prior_strength)


ANOMALY_MEASURES = {"revenue": "z_amount", "discount_gap": "z_discount", "uses_in_month": "z_frequency"}


def _medians(rows: DataFrame, measures: dict[str, Column], policy: VoucherPolicy) -> dict[str, Column]:
    """Median of each measure for the row's voucher; the few values are read once and become constants."""
    found = rows.groupBy("promotion_name").agg(
        *[F.percentile_approx(value.cast("double"), 0.5, 10000).alias(name) for name, value in measures.items()]).collect()
    by_voucher = {r["promotion_name"]: r for r in found}
    out = {}
    for name in measures:
        out[name] = F.lit(None).cast("double")
        for voucher in policy.names:
            if voucher in by_voucher:
                out[name] = F.when(F.col("promotion_name") == voucher, F.lit(by_voucher[voucher][name])).otherwise(out[name])
    return out


def redemption_anomaly_scores(sales: DataFrame, products: DataFrame, promotions: DataFrame,
                              policy: VoucherPolicy = POLICY, threshold: float = 3.5) -> DataFrame:
    """Score each positive voucher redemption (invoice level) for unusual
    behaviour beyond the fixed rules: its amount, its effective discount against
    the voucher's nominal one, and the customer's redemptions of the voucher in
    that month. Each is a robust z-score (distance to the voucher's median in
    scaled median absolute deviations, from mergeable quantile sketches); the
    score is their Euclidean norm and a redemption is flagged above
    ``threshold``.

    The invoices are summed up once and stored; medians and scores read them from there."""
    lines = (sales.where(F.col("promotion_name").isin(*policy.names) & (F.col("revenue") > 0))
             .withColumn("customer_id", C.customer_key())
             .join(products.select("sku", "list_price"), "sku", "left")
             .join(promotions.select("promotion_name", "discount_pct"), "promotion_name", "left"))
    invoices = stored(lines.groupBy("order_date", "invoice_number", "customer_id", "promotion_name").agg(
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum(F.col("quantity") * F.col("list_price")).cast("double").alias("list_value"),
        F.max("discount_pct").alias("nominal_discount_pct")), "voucher-invoices")
    month = ["customer_id", "promotion_name", "month_start"]
    invoices = invoices.withColumn("month_start", F.trunc("order_date", "month")).withColumn(
        "effective_discount_pct", F.when(F.col("list_value") > 0, 100.0 * (1.0 - F.col("revenue") / F.col("list_value"))))
    monthly = invoices.groupBy(month).agg(F.countDistinct("invoice_number").alias("uses_in_month"))
    same = F.expr(" AND ".join(f"i.{c} <=> m.{c}" for c in month))
    rows = stored(invoices.alias("i").join(monthly.alias("m"), same, "left").select(
        "order_date", "invoice_number", "i.customer_id", "i.promotion_name", "revenue", "effective_discount_pct", "nominal_discount_pct",
        "uses_in_month", (F.col("effective_discount_pct") - F.col("nominal_discount_pct")).alias("discount_gap")), "voucher-measures")
    medians = _medians(rows, {m: F.col(m) for m in ANOMALY_MEASURES}, policy)
    distances = {m: F.col(m) - medians[m] for m in ANOMALY_MEASURES}
    spreads = _medians(rows, {m: F.abs(d) for m, d in distances.items()}, policy)
    for m, z in ANOMALY_MEASURES.items():
        # Most customers redeem once a month, so that deviation is often zero.
        scale = F.greatest(spreads[m] * 1.4826, F.lit(1.0 if m == "uses_in_month" else 0.0))
        rows = rows.withColumn(z, F.when(scale > 0, distances[m] / scale).otherwise(0.0))
    squares = [F.coalesce(F.col(z) * F.col(z), F.lit(0.0)) for z in ANOMALY_MEASURES.values()]
    return (rows.withColumn("anomaly_score", F.sqrt(sum(squares)))
            .select("order_date", "invoice_number", "customer_id", "promotion_name", "revenue",
                    "effective_discount_pct", "nominal_discount_pct", "uses_in_month",
                    *ANOMALY_MEASURES.values(), "anomaly_score",
                    (F.col("anomaly_score") > threshold).alias("is_anomaly")))
