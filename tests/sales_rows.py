"""Building small sales tables inside tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.tables import SELL_OUT_LINES

W = "10% new member"
B = "Birthday discount program"
S = "Seasonal sale"


def sales_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Rows given as dicts; missing columns are NULL, year and month follow
    order_date unless given, and line numbers count up per invoice."""
    out = []
    seen: dict = {}
    for r in rows:
        od = r.get("order_date")
        if isinstance(od, str):
            od = dt.date.fromisoformat(od)
        inv = r.get("invoice_number")
        seen[inv] = seen.get(inv, 0) + 1
        rev = r.get("revenue")
        out.append((
            inv, r.get("line_no", seen[inv]), od,
            r.get("year", od.year if od else None), r.get("month", od.month if od else None),
            r.get("customer_number"), r.get("created_date"), r.get("region"), r.get("store_code"),
            r.get("brand"), r.get("sku", "SKU1"), r.get("promotion_name"),
            None if rev is None else Decimal(str(rev)).quantize(Decimal("0.01")),
            r.get("quantity", 1),
            r.get("loaded_at", dt.datetime(2024, 1, 2, 3, 4, 5)),
        ))
    return spark.createDataFrame(out, SELL_OUT_LINES)
