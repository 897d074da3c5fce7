"""Line-level enrichment: customer key, registration date, promotion category and
the three membership-segment rules.

The three segment rules differ on purpose and each feeds different tables:

* ``segment_by_dimension`` judges a line by the customer's earliest registration
  date over all lines (monthly and voucher tables);
* ``segment_by_line`` judges it by the line's own date (brand table);
* ``segment_by_member_number`` calls only lines without a member number
  non-members, and a member with no usable date ``Other`` (revenue bridge).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.config import GUEST_PREFIX, POLICY, VoucherPolicy
from tillwise.functions import columns as C
from tillwise.operators.joins import skew_safe_join


def resolve_customers(sales: DataFrame, guest_prefix: str = GUEST_PREFIX) -> DataFrame:
    """Add ``customer_id``: the member number, else one guest key per invoice."""
    return sales.withColumn("customer_id", C.customer_key(guest_prefix=guest_prefix))


def parse_registrations(sales: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``registration_date`` read from ``created_date``.

    Unusable text gives NULL; with ``strict`` the job fails on it instead.
    """
    return sales.withColumn("registration_date", C.registration("created_date", strict))


def categorize_promotions(sales: DataFrame, policy: VoucherPolicy = POLICY) -> DataFrame:
    """Add ``promo_category``: target voucher, other promotion or none."""
    return sales.withColumn("promo_category", C.promo_category("promotion_name", policy))


def earliest_registration(sales: DataFrame, guest_prefix: str = GUEST_PREFIX) -> DataFrame:
    """One row per non-NULL customer key with its earliest usable registration date.

    A grouped minimum: partial aggregation collapses a hot key (a shared house
    card) to one row per input partition before the shuffle.
    """
    return (sales
            .select(C.customer_key(guest_prefix=guest_prefix).alias("customer_id"),
                    C.registration_date("created_date").alias("line_registration_date"))
            .where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min("line_registration_date").alias("registration_date")))


def attach_customer_registration(lines: DataFrame, registrations: DataFrame) -> DataFrame:
    """Left-join each line (with ``customer_id``) to its customer's earliest date.

    Plain equality: a NULL key never matches. The registration side has one row
    per key; lines of a key holding a large share of all lines (a shared house
    card) are salted over many tasks instead of being shuffled into one. Customers
    without a date, as nearly all guests are, would add nothing and stay out of the join.
    """
    dated = registrations.where("customer_id IS NOT NULL AND registration_date IS NOT NULL")
    return skew_safe_join(lines, dated, "customer_id", "left")


def segment_by_dimension(sales: DataFrame, guest_prefix: str = GUEST_PREFIX) -> DataFrame:
    """Add ``customer_id``, the customer's earliest ``registration_date`` and
    ``dynamic_customer_type`` judged against the line's booking month."""
    lines = resolve_customers(sales, guest_prefix)
    regs = earliest_registration(sales, guest_prefix)
    return (attach_customer_registration(lines, regs)
            .select(*sales.columns, "customer_id", "registration_date",
                    C.segment("registration_date").alias("dynamic_customer_type")))


def segment_by_line(sales: DataFrame) -> DataFrame:
    """Add ``dynamic_customer_type`` from the line's own registration date only."""
    return sales.withColumn("dynamic_customer_type",
                            C.segment(C.registration_date("created_date")))


def member_number_segment() -> Column:
    """Segment where non-members are lines without a member number."""
    return C.segment(C.registration_date("created_date"),
                     non_member=F.col("customer_number").isNull())


def segment_by_member_number(sales: DataFrame) -> DataFrame:
    """Add ``dynamic_customer_type``: no member number is a non-member, else the
    line's own date decides, and a member with no usable date is ``Other``."""
    return sales.withColumn("dynamic_customer_type", member_number_segment())
