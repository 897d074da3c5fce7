"""Bundles, journeys, rings, reach and intervals against plain versions on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from tests.sales_rows import W, sales_frame
from tillwise.operators import baskets, components, effects, partners, reach
from tillwise.sources.tables import ONLINE_PURCHASES, PARTNER_REDEMPTIONS

DAY = dt.date(2023, 5, 1)


@pytest.mark.parametrize("total,pct,least", [(700, 1, 7), (701, 1, 8), (100, 1, 1), (3, 1, 1), (0, 1, 1)])
def test_support_is_not_rounded_past_the_least_count(total, pct, least):
    assert baskets.least_count(total, pct) == least
    assert int(np.ceil(baskets.support(total, pct) * total)) == (least if total else 0)


def test_bundles_equal_brute_force(spark):
    rng, lines, held = random.Random(3), [], {}
    for k in range(400):
        brands = {rng.choice("ABCDEfg") for _ in range(rng.randint(1, 5))} | ({"A", "B", "a b"} if k % 9 == 0 else set())
        held[k] = brands
        lines += [{"invoice_number": str(k), "order_date": "2023-12-01", "brand": b, "revenue": 5} for b in sorted(brands) * rng.randint(1, 2)]
    # None of these makes a basket or belongs to one.
    lines += [{"invoice_number": i, "order_date": "2023-12-01", "brand": b, "revenue": r} for i, b, r in [("0", "Z", -5), (None, "A", 5), ("x", None, 5), ("y", "A", None)]]
    found = {tuple(r["brands"]): (r["baskets"], r["support_pct"], r["lift"]) for r in baskets.brand_bundles(sales_frame(spark, lines), 3).collect()}
    times = Counter(s for brands in held.values() for n in range(1, 9) for s in combinations(sorted(brands), n))
    expected = {s: (n, n / 4, n / 400 / np.prod([times[(b,)] / 400 for b in s])) for s, n in times.items() if len(s) > 1 and n >= 12}
    assert found.keys() == expected.keys() and max(map(len, found)) >= 3
    for s, row in expected.items():
        assert found[s] == pytest.approx(row)


def follows(days: list[set], steps: tuple) -> bool:
    at = 0
    for brands in days:
        if at < len(steps) and steps[at] in brands:
            at += 1
    return at == len(steps)


def test_journeys_equal_brute_force(spark):
    rng, rows, members = random.Random(4), [], {}
    for m in range(120):
        days = [{rng.choice("ABCD") for _ in range(rng.randint(1, 2))} for _ in range(rng.randint(1, 5))]
        members[m] = days
        rows += [(str(m), DAY + dt.timedelta(days=k), b, 1, None, None) for k, brands in enumerate(days) for b in brands for _ in range(rng.randint(1, 2))]
    rows.append(("nobody", DAY, None, 1, None, None))
    found = {tuple(r["brands"]): r["members"] for r in baskets.brand_journeys(spark.createDataFrame(rows, ONLINE_PURCHASES), 5).collect()}
    expected, level = {}, [()]
    while level:
        level = [s + (b,) for s in level for b in "ABCD"]
        times = {s: sum(follows(days, s) for days in members.values()) for s in level}
        level = [s for s in level if times[s] >= 6]
        expected |= {s: times[s] for s in level if len(s) > 1}
    assert found == expected and ("A", "A") in found


def test_components_of_chains_and_stars(spark):
    rng = random.Random(6)
    chain = [(f"c{k:04}", f"c{k + 1:04}") for k in range(500)]
    star = [("s0000", f"s{k:04}") for k in range(1, 2000)]
    rng.shuffle(chain)
    edges = spark.createDataFrame(chain + star + [("x", "x"), ("y", None), ("s0003", "s0004")], "a string, b string").repartition(3)
    found = dict(map(tuple, components.connected_components(edges).collect()))
    assert found == {f"c{k:04}": "c0000" for k in range(501)} | {f"s{k:04}": "s0000" for k in range(2000)} | {"x": "x"}


def redemption(k: int, member: str | None, device: str | None, name: str = W) -> tuple:
    return (f"R{k}", dt.datetime(2023, 9, 1, 12), member, name, "S", "C", device, None, Decimal(10), None)


def test_rings_follow_chains_of_phones(spark):
    rows = [redemption(1, "b", "p1"), redemption(1, "b", "p1"), redemption(2, "c", "p1"), redemption(3, "c", "p2"), redemption(4, "a", "p2"),
            redemption(5, "a", None), redemption(6, "a", None, "other"), redemption(7, "alone", "p3"), redemption(8, None, "p3"),
            redemption(9, "m", ""), redemption(10, "M", "")]
    found = {tuple(r) for r in partners.voucher_account_rings(spark.createDataFrame(rows, PARTNER_REDEMPTIONS)).collect()}
    assert found == {(m, "a", 3, 5, 50) for m in "abc"} | {(m, "M", 2, 2, 20) for m in "mM"}
    assert partners.voucher_account_rings(spark.createDataFrame([], PARTNER_REDEMPTIONS)).count() == 0


def test_reach_of_periods(spark, scratch_dir):
    rng, bought = random.Random(8), {}
    for d in range(9):
        bought[DAY + dt.timedelta(days=2 * d)] = {f"m{rng.randint(0, 2500)}" for _ in range(600)}
    rows = [{"order_date": d, "customer_number": m, "invoice_number": None if m == "m1" else "i"} for d, ms in bought.items() for m in sorted(ms)]
    rows += [{"order_date": DAY, "invoice_number": "g1"}, {"order_date": DAY, "invoice_number": None}]
    bought[DAY] = bought[DAY] | {"GUEST_g1"}
    half = len(rows) // 2
    folder = f"{scratch_dir}/reach"
    reach.add_sales(sales_frame(spark, rows[:half]), folder)
    # A later load with new days, late lines of a known day, and lines sent again.
    reach.add_sales(sales_frame(spark, rows[half - 300:]), folder)
    found = {(r[0], r[1]): r[2] for r in reach.customer_reach_by_period(spark, folder).collect()}
    days = sorted(bought)
    assert found.keys() == {(a, b) for a in days for b in days if a <= b}
    for (a, b), n in found.items():
        exact = len(set().union(*(bought[d] for d in days if a <= d <= b)))
        assert abs(n - exact) <= max(1, 0.05 * exact)


def test_intervals_match_plain_redraws(spark):
    rng = np.random.default_rng(9)
    rows, customers = [], []
    for k in range(300):
        orders = rng.integers(0, 4, 2) + (k == 0) * 20
        customers.append([*(orders * 10.0), *orders])
        rows += [{"customer_number": f"m{k}", "invoice_number": f"{k}-{y}-{i}", "order_date": dt.date(2022 + y, 12, 5), "revenue": 10} for y in (0, 1) for i in range(orders[y])]
    customers = np.array(customers)
    sums = np.array([customers[rng.integers(0, 300, 300)].sum(axis=0) for _ in range(20_000)])
    change = 100 * (sums[:, 1] / sums[:, 0] - 1)
    found = {r["kpi"]: r for r in effects.kpi_yoy_intervals(sales_frame(spark, rows)).collect()}
    assert found["revenue"]["change_pct"] == pytest.approx(100 * (customers[:, 1].sum() / customers[:, 0].sum() - 1))
    for kpi in ("revenue", "orders"):
        assert 0.01 <= np.mean(change <= found[kpi]["low_pct"]) <= 0.04 and 0.01 <= np.mean(change >= found[kpi]["high_pct"]) <= 0.04
    only_now = effects.kpi_yoy_intervals(sales_frame(spark, [{"invoice_number": "1", "order_date": "2023-12-05", "revenue": 3}])).collect()
    assert len(only_now) == 3 and all(r["change_pct"] is None and r["low_pct"] is None and r["high_pct"] is None for r in only_now)
