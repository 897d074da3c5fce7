"""tillwise: retail loyalty analytics on Apache Spark.

From one table of sales lines the library builds a customer dimension, monthly,
brand and voucher fact tables, segments buyers by membership status at the time
of sale, audits voucher misuse, measures retention and same-day activation,
explains the revenue change between two periods and computes dashboard KPIs.

Every operator is a ``DataFrame -> DataFrame`` transformation built from Spark
built-in functions; periods, voucher names and thresholds are parameters.
"""

from tillwise.config import Period, VoucherPolicy

__all__ = ["Period", "VoucherPolicy"]
