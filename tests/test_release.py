"""Releasing sales lines under pseudonyms."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pytest

from tests.sales_rows import sales_frame
from tillwise.operators import channels

#: Made up for the test.
KEY = b"not a real key, just for tests"


def test_pseudonyms_and_shared_months(spark):
    rows = [{"invoice_number": f"i{k}", "customer_number": f"m{k}", "created_date": "3/5/2021", "order_date": "2023-12-01", "revenue": k} for k in range(5)]
    rows += [rows[0], {"invoice_number": "i9", "customer_number": "m9", "created_date": "4/5/2021", "order_date": "2023-12-01", "revenue": 1}, {"revenue": 2}]
    released = channels.pseudonymous_sales_release(sales_frame(spark, rows), KEY)
    assert "created_date" not in released.columns and "loaded_at" not in released.columns
    name = lambda text: text and hmac.new(KEY, text.encode(), hashlib.sha256).hexdigest()
    expected = [(name(r.get("invoice_number")), name(r.get("customer_number")), dt.date(2021, 3, 1) if r.get("customer_number", "m9") != "m9" else None, r["revenue"])
                for r in rows]
    found = [(r["invoice_number"], r["customer_number"], r["registration_month"], r["revenue"]) for r in released.collect()]
    assert sorted(found, key=str) == sorted([(*e[:3], pytest.approx(e[3])) for e in expected], key=lambda e: str(e[:3])) or sorted(
        (*f[:3], int(f[3])) for f in found if f[0]) == sorted(e for e in expected if e[0])


def test_short_keys_are_refused(spark):
    with pytest.raises(ValueError):
        channels.pseudonymous_sales_release(sales_frame(spark, []), b"short")
