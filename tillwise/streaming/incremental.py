"""Stateful streaming jobs that keep stored results current as lines arrive.

Each job handles a micro-batch in ``foreachBatch`` and stores its state as
files under a state folder:

* every batch's lines, and its customers' dates, are written as a delta folder
  of their own, keyed by the epoch id, so a replayed batch overwrites exactly
  what its first attempt wrote. Nothing stored earlier is rewritten;
* what a batch changes is told by comparing its own delta with those of earlier
  epochs, which a replay finds unchanged;
* customer deltas are merged into one table every few epochs, so that a long-running
  job doesn't read ever more small files;
* an epoch ends with a done marker; a finished epoch is never applied again.

The stored output is rebuilt only for the partitions a batch touches: booking
months for the monthly table, sale days for the daily voucher table, the
audited month for the abuse verdicts. Results therefore equal the batch jobs
over all lines that arrived, late lines and lowered registration dates
included, whatever the batch sizes and restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.config import CURRENT, POLICY, Period, VoucherPolicy
from tillwise.functions import columns as C
from tillwise.operators import abuse, marts
from tillwise.sources.store import TableStore, list_names, path_exists, run_id, write_text_once

#: Epochs between two merges of the customer deltas.
MERGE_EVERY = 20
#: Each customer's months with what the lines of that month say about the customer.
CUSTOMER_MONTHS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("registration_date", T.DateType()),
    T.StructField("is_member", T.BooleanType()),
])


class EpochState:
    """Per-epoch bookkeeping under a state folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def done(self, epoch: int) -> bool:
        return path_exists(self.spark, self.path("_done", f"{epoch:012d}"))

    def mark_done(self, epoch: int) -> None:
        marker = self.path("_done", f"{epoch:012d}")
        if not path_exists(self.spark, marker):
            write_text_once(self.spark, marker, "done")

    def write_delta(self, name: str, epoch: int, df: DataFrame, partition_by: list[str]) -> None:
        """Store one epoch's rows; a replay replaces exactly the same partitions."""
        (df.withColumn("epoch", F.lit(epoch).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by, "epoch").parquet(self.path(name)))

    def read_deltas(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows of all epochs, with theirs in ``epoch``; none before the first."""
        full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
        if not path_exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path(name))

    def write_once(self, name: str, epoch: int, compute: Callable[[], DataFrame]) -> None:
        """Store the epoch's result of ``compute``, on the first attempt only."""
        target = self.path(name, f"epoch={epoch:012d}")
        if not path_exists(self.spark, target + "/_SUCCESS"):
            compute().write.mode("overwrite").parquet(target)


class CustomerMonths:
    """What the lines so far say about each customer, by booking month."""

    def __init__(self, state: EpochState, merge_every: int = MERGE_EVERY):
        self.state, self.merge_every = state, merge_every

    @staticmethod
    def _per_month(rows: DataFrame) -> DataFrame:
        return rows.groupBy("customer_id", "year", "month").agg(
            F.min("registration_date").alias("registration_date"), F.max("is_member").alias("is_member"))

    def add(self, batch: DataFrame, epoch: int) -> None:
        """Store a batch's customers; lines without a customer key count as one customer."""
        lines = batch.select(C.customer_key().alias("customer_id"), "year", "month",
                             C.registration_date("created_date").alias("registration_date"),
                             F.col("customer_number").isNotNull().alias("is_member"))
        self.state.write_delta("customers", epoch, self._per_month(lines), [])
        if (epoch + 1) % self.merge_every == 0:
            self.state.write_once("merged_customers", epoch, lambda: self._per_month(self.read(epoch)))

    def read(self, epoch: int) -> DataFrame:
        """Rows of all epochs up to ``epoch``, with theirs in ``epoch``."""
        spark, merged = self.state.spark, self.state.path("merged_customers")
        deltas = self.state.read_deltas("customers", CUSTOMER_MONTHS).where(F.col("epoch") <= epoch)
        # An epoch never reads its own merge, so that a replay sees what its first attempt saw.
        earlier = [n for n in list_names(spark, merged) if int(n.split("=")[1]) < epoch and path_exists(spark, f"{merged}/{n}/_SUCCESS")]
        if not earlier:
            return deltas
        last = int(earlier[-1].split("=")[1])
        base = spark.read.schema(CUSTOMER_MONTHS).parquet(f"{merged}/{earlier[-1]}").withColumn("epoch", F.lit(last).cast("long"))
        return deltas.where(F.col("epoch") > last).unionByName(base)

    def touched_months(self, epoch: int) -> list[tuple]:
        """Months with lines in the epoch, and all months of customers whose registration it moves earlier."""
        rows = self.read(epoch)
        new = rows.where(F.col("epoch") == epoch)
        dates = new.where("registration_date IS NOT NULL").groupBy("customer_id").agg(F.min("registration_date").alias("new_date"))
        known = rows.where(F.col("epoch") < epoch).join(dates, "customer_id").groupBy("customer_id", "new_date").agg(
            F.min("registration_date").alias("old_date"), F.collect_set(F.struct("year", "month")).alias("months"))
        moved = known.where("old_date IS NULL OR new_date < old_date").select(F.inline("months"))
        return [tuple(r) for r in new.select("year", "month").union(moved).distinct().collect()]


def _null_safe_in(cols: list[str], values: list[tuple]) -> Column:
    cond = F.lit(False)
    for v in values:
        term = F.lit(True)
        for c, x in zip(cols, v):
            term = term & F.col(c).eqNullSafe(F.lit(x))
        cond = cond | term
    return cond


# Monthly fact table.

MONTHLY_LINE_KEYS = ["invoice_number", "customer_number", "created_date", "region", "promotion_name", "year", "month"]
MONTHLY_COLUMNS = ["year", "month", "region", "promo_category", "dynamic_customer_type", "revenue", "orders"]


def monthly_lines(lines: DataFrame) -> DataFrame:
    """The columns that the monthly figures need."""
    return lines.select(*MONTHLY_LINE_KEYS, "revenue")


def monthly_performance_handler(spark: SparkSession, state_root: str, output: str,
                                policy: VoucherPolicy = POLICY) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler keeping the monthly fact table at ``output``,
    partitioned by booking month, equal to the batch job over all lines so far."""
    state = EpochState(spark, state_root)
    customers = CustomerMonths(state)

    def handle(batch: DataFrame, epoch: int) -> None:
        if state.done(epoch):
            return
        # Like lines of an invoice are summed up once, as every later batch that touches their month reads them again.
        sums = monthly_lines(batch).groupBy(*MONTHLY_LINE_KEYS).agg(F.sum("revenue").alias("revenue"))
        state.write_delta("lines", epoch, sums, ["year", "month"])
        lines = state.read_deltas("lines", sums.schema)
        # What is stored tells the customers too, so the arriving files are read only once.
        customers.add(lines.where(F.col("epoch") == epoch), epoch)
        months = customers.touched_months(epoch)
        if months:
            stored = lines.where(_null_safe_in(["year", "month"], months)).drop("epoch")
            dates = customers.read(epoch).groupBy("customer_id").agg(F.min("registration_date").alias("registration_date"))
            fact = marts.monthly_performance(stored, policy, registrations=dates)
            (fact.withColumn("revenue", F.col("revenue").cast("decimal(28,2)")).hint("rebalance", "year", "month")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("year", "month").parquet(output))
        state.mark_done(epoch)

    return handle


MONTHLY_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("promo_category", T.StringType()),
    T.StructField("dynamic_customer_type", T.StringType()),
    T.StructField("revenue", T.DecimalType(28, 2)),
    T.StructField("orders", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])


def read_monthly_output(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(MONTHLY_SCHEMA).parquet(output).select(*MONTHLY_COLUMNS)


# Daily voucher revenue.

DAILY_DELTA_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("promotion_name", T.StringType()),
    T.StructField("invoice_number", T.StringType()),
    T.StructField("revenue", T.DecimalType(28, 2)),
    T.StructField("lines", T.LongType()),
    T.StructField("order_date", T.DateType()),
])
DAILY_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("promotion_name", T.StringType()),
    T.StructField("revenue", T.DecimalType(28, 2)),
    T.StructField("lines", T.LongType()),
    T.StructField("invoices", T.LongType()),
    T.StructField("order_date", T.DateType()),
])
DAILY_COLUMNS = ["order_date", "region", "promotion_name", "revenue", "lines", "invoices"]


def daily_voucher_lines(lines: DataFrame, policy: VoucherPolicy = POLICY) -> DataFrame:
    """The voucher lines, with the columns that the daily figures need."""
    return (lines.where(F.col("promotion_name").isin(*policy.names))
            .select("order_date", "region", "promotion_name", "invoice_number", "revenue"))


def daily_voucher_revenue_handler(spark: SparkSession, state_root: str, output: str,
                                  policy: VoucherPolicy = POLICY) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler keeping daily revenue, lines and invoices per
    voucher and region at ``output``, partitioned by sale day. A late line
    rebuilds its own sale day, however old."""
    state = EpochState(spark, state_root)

    def handle(batch: DataFrame, epoch: int) -> None:
        if state.done(epoch):
            return
        per_invoice = (daily_voucher_lines(batch, policy)
                       .groupBy("order_date", "region", "promotion_name", "invoice_number")
                       .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines")))
        per_invoice = per_invoice.persist()
        try:
            # Few files for each day, as every later batch with lines of that day reads them again.
            state.write_delta("invoices", epoch, per_invoice.hint("rebalance", "order_date"), ["order_date"])
            days = [r[0] for r in per_invoice.select("order_date").distinct().collect()]
            if days:
                deltas = state.read_deltas("invoices", DAILY_DELTA_SCHEMA)
                daily = (deltas.where(F.col("order_date").isin(days))
                         .groupBy("order_date", "region", "promotion_name")
                         .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                              F.sum("lines").cast("long").alias("lines"),
                              F.countDistinct("invoice_number").alias("invoices")))
                (daily.hint("rebalance", "order_date")
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("order_date").parquet(output))
            state.mark_done(epoch)
        finally:
            per_invoice.unpersist()

    return handle


def read_daily_output(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(DAILY_SCHEMA).parquet(output).select(*DAILY_COLUMNS)


# Voucher-abuse verdicts.

VOUCHER_LINE_COLUMNS = ["order_date", "invoice_number", "customer_number", "promotion_name", "revenue",
                        "year", "month"]
VOUCHER_DELTA_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("invoice_number", T.StringType()),
    T.StructField("customer_number", T.StringType()),
    T.StructField("promotion_name", T.StringType()),
    T.StructField("revenue", T.DecimalType(18, 2)),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("order_month", T.IntegerType()),
])
VERDICT_KEYS = abuse.REDEMPTION_KEYS


def voucher_abuse_handler(spark: SparkSession, state_root: str, verdicts_root: str,
                          period: Period = CURRENT,
                          policy: VoucherPolicy = POLICY) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler keeping the audited month's abuse verdicts current.

    Every batch adds to what is known of the customers; the month's verdicts are
    rebuilt from its stored voucher lines and published as a new version, and
    the difference to the previous verdicts is written as revisions
    (``added``, ``withdrawn``, ``changed``) under the epoch id.
    """
    state = EpochState(spark, state_root)
    customers = CustomerMonths(state)
    store = TableStore(spark, verdicts_root)
    month_key = period.year * 100 + period.month

    def handle(batch: DataFrame, epoch: int) -> None:
        if state.done(epoch):
            return
        vouchers = (batch.where(F.col("promotion_name").isin(*policy.names))
                    .select(*VOUCHER_LINE_COLUMNS)
                    .withColumn("order_month", (F.year("order_date") * 100 + F.month("order_date")).cast("int")))
        state.write_delta("vouchers", epoch, vouchers, ["order_month"])
        customers.add(batch, epoch)
        month_lines = (state.read_deltas("vouchers", VOUCHER_DELTA_SCHEMA)
                       .where(F.col("order_month") == month_key).drop("order_month", "epoch"))
        # Only the month's voucher users are looked up, however many customers there are.
        users = month_lines.select(C.customer_key().alias("customer_id")).distinct()
        dim = customers.read(epoch).join(users, "customer_id", "left_semi").groupBy("customer_id").agg(
            F.min("registration_date").alias("registration_date"), F.max("is_member").alias("is_member"))
        txns = marts.voucher_transactions(month_lines, policy, registrations=dim)
        previous = store.read("voucher_abuse") if store.exists() else None
        entry = store.write(abuse.voucher_abuse(txns, dim, period, policy), "voucher_abuse", f"{epoch:012d}-{run_id()}")
        state.write_once("revisions", epoch, lambda: revisions(store.read_entry(spark, entry), previous))
        store.publish({"voucher_abuse": entry})
        state.mark_done(epoch)

    return handle


def revisions(verdicts: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Verdicts ``added``, ``withdrawn`` or ``changed`` since the previous ones."""
    if previous is None:
        return verdicts.withColumn("change", F.lit("added"))
    new, old = verdicts.withColumn("_new", F.lit(True)), previous.withColumn("_old", F.lit(True))
    same_key, same_values = F.lit(True), F.lit(True)
    for name in abuse.ABUSE_COLUMNS:
        equal = new[name].eqNullSafe(old[name])
        if name in VERDICT_KEYS:
            same_key = same_key & equal
        else:
            same_values = same_values & equal
    change = (F.when(old["_old"].isNull(), "added").when(new["_new"].isNull(), "withdrawn")
              .when(~same_values, "changed"))
    values = [F.when(new["_new"].isNotNull(), new[c]).otherwise(old[c]).alias(c) for c in abuse.ABUSE_COLUMNS]
    return new.join(old, same_key, "full_outer").select(*values, change.alias("change")).where("change IS NOT NULL")


def read_verdicts(spark: SparkSession, verdicts_root: str) -> DataFrame:
    """The current published verdicts."""
    return TableStore(spark, verdicts_root).read("voucher_abuse")


def read_revisions(spark: SparkSession, state_root: str) -> DataFrame:
    """All written revisions of earlier verdicts, with their epoch."""
    return spark.read.parquet(EpochState(spark, state_root).path("revisions"))
