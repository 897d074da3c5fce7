"""Column-level rules, each a native Spark expression.

These are the building blocks the operators combine: the customer key, the
registration-date reading, the promotion category, the membership segment and
the year-over-year and share ratios.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.config import GUEST_PREFIX, POLICY, VoucherPolicy

# Registration text reads as month/day/four-digit year, month and day of one or
# two digits, after trimming blanks.
REGISTRATION_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
REGISTRATION_FORMAT = "M/d/yyyy"

NON_MEMBER = "Non-member"
NEW_MEMBER = "New member"
OLD_MEMBER = "Old member"
OTHER = "Other"

TARGET_PROMOTION = "Target Promotion"
OTHER_PROMOTION = "Other Promotion"
NO_PROMOTION = "No Promotion"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def customer_key(customer_number: str | Column = "customer_number",
                 invoice_number: str | Column = "invoice_number",
                 guest_prefix: str = GUEST_PREFIX) -> Column:
    """The member number, else one guest key per invoice, else NULL.

    ``concat`` is NULL when the invoice number is NULL, so a line with neither
    number has a NULL key.
    """
    return F.coalesce(col(customer_number), F.concat(F.lit(guest_prefix), col(invoice_number)))


def registration_date(created_date: str | Column = "created_date") -> Column:
    """Registration text as a date; NULL when the text is not a real M/d/yyyy date."""
    text = F.trim(col(created_date))
    return F.when(text.rlike(REGISTRATION_PATTERN), F.try_to_date(text, REGISTRATION_FORMAT))


def unreadable_registration(created_date: str | Column = "created_date") -> Column:
    """True when the text is present but does not read as a registration date."""
    c = col(created_date)
    return c.isNotNull() & registration_date(c).isNull()


def strict_registration_date(created_date: str | Column = "created_date") -> Column:
    """As ``registration_date``, but the job fails on present, unreadable text."""
    c = col(created_date)
    return F.when(
        unreadable_registration(c),
        F.raise_error(F.concat(F.lit("unreadable registration date: '"), c, F.lit("'"))).cast("date"),
    ).otherwise(registration_date(c))


def registration(created_date: str | Column = "created_date", strict: bool = False) -> Column:
    return strict_registration_date(created_date) if strict else registration_date(created_date)


def promo_category(promotion_name: str | Column = "promotion_name",
                   policy: VoucherPolicy = POLICY) -> Column:
    """Target voucher, any other non-NULL name (even empty), or none."""
    p = col(promotion_name)
    return (F.when(p.isin(*policy.names), F.lit(TARGET_PROMOTION))
            .when(p.isNotNull(), F.lit(OTHER_PROMOTION))
            .otherwise(F.lit(NO_PROMOTION)))


def month_start(year: str | Column = "year", month: str | Column = "month") -> Column:
    """First day of the booking month; NULL when year or month is NULL or invalid."""
    y, m = col(year), col(month)
    return F.when(m.between(1, 12), F.make_date(y, m, F.lit(1)))


def segment(reg: str | Column, year: str | Column = "year", month: str | Column = "month",
            non_member: Column | None = None) -> Column:
    """Membership status at the booking month.

    ``non_member`` defaults to a NULL registration date. Registered in the line's
    year and month is a new member, before that month an old member, anything
    else (later, or no usable booking month) is ``Other``.
    """
    r, y, m = col(reg), col(year), col(month)
    nm = r.isNull() if non_member is None else non_member
    return (F.when(nm, F.lit(NON_MEMBER))
            .when((F.year(r) == y) & (F.month(r) == m), F.lit(NEW_MEMBER))
            .when(r < month_start(y, m), F.lit(OLD_MEMBER))
            .otherwise(F.lit(OTHER)))


def in_month(date_col: str | Column, period) -> Column:
    """Half-open date range for a period, so the filter reaches the Parquet scan."""
    d = col(date_col)
    return (d >= F.lit(period.first_day)) & (d < F.lit(period.next_first_day))


def in_year(date_col: str | Column, year: int) -> Column:
    """Half-open range for a calendar year."""
    d = col(date_col)
    return (d >= F.lit(dt.date(year, 1, 1))) & (d < F.lit(dt.date(year + 1, 1, 1)))


def booked_in(period) -> Column:
    """Lines booked in a period by their year and month columns."""
    return (F.col("year") == F.lit(period.year)) & (F.col("month") == F.lit(period.month))


def safe_ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``scale * numerator / denominator`` as double; NULL when the denominator is 0 or NULL."""
    num = numerator.cast("double")
    den = denominator.cast("double")
    return F.when(den != 0, F.lit(scale) * num / den)


def yoy(current: Column, base: Column) -> Column:
    """``100 * (current - base) / base`` as double; NULL when base is 0 or a side is NULL."""
    return safe_ratio(current.cast("double") - base.cast("double"), base, 100.0)
