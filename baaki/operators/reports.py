"""Monthly and ledger-wide reports: revenue, tax, roll-forward, checks.

Each report aggregates first (partial aggregation absorbs hot customers) and
only then joins or windows over the small aggregated tables, whose size is
bounded by the number of months or customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baaki.operators.balances import zero
from baaki.sources.schemas import MONEY, RATE

SALE_TYPES = ("Sale", "Sale/Credit")


def monthly_revenue(bills: DataFrame) -> DataFrame:
    """Per bill-date month: revenue, billed, outstanding and change from the month before."""
    per_month = (
        bills.where(F.col("bill_date").isNotNull())
        .groupBy(F.date_format("bill_date", "yyyy-MM").alias("month"))
        .agg(
            F.sum(F.coalesce("paid_amount", zero())).cast(MONEY).alias("revenue"),
            F.sum("total_amount").cast(MONEY).alias("billed"),
            F.coalesce(F.sum(F.when(F.col("status") == "Unpaid", F.col("due_amount"))), zero())
            .cast(MONEY)
            .alias("outstanding"),
        )
    )
    # The previous calendar month, matched by key: a gap month gives null.
    prev = per_month.select(
        F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM").alias("month"),
        F.col("revenue").alias("_prev"),
    )
    return per_month.join(prev, "month", "left").select(
        "month", "revenue", "billed", "outstanding", (F.col("revenue") - F.col("_prev")).cast(MONEY).alias("revenue_change")
    )


MONTHLY_REVENUE_SQL = """
WITH m AS (
  SELECT strftime(bill_date, '%Y-%m') AS month, SUM(COALESCE(paid_amount, 0)) AS revenue, SUM(total_amount) AS billed,
         COALESCE(SUM(CASE WHEN status = 'Unpaid' THEN due_amount END), 0) AS outstanding
  FROM monthly_bills GROUP BY 1)
SELECT m.month, CAST(m.revenue AS DECIMAL(18,2)) AS revenue, CAST(m.billed AS DECIMAL(18,2)) AS billed,
       CAST(m.outstanding AS DECIMAL(18,2)) AS outstanding, CAST(m.revenue - p.revenue AS DECIMAL(18,2)) AS revenue_change
FROM m LEFT JOIN m p ON p.month = strftime(CAST(strptime(m.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH AS DATE), '%Y-%m')
"""


def monthly_tax_summary(transactions: DataFrame) -> DataFrame:
    """Per month of posted sales: count, taxable value, tax and gross."""
    sales = transactions.where(F.col("transaction_type").isin(*SALE_TYPES))
    return sales.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("amount").cast(MONEY).alias("taxable_value"),
        F.sum(F.coalesce("tax_amount", zero())).cast(MONEY).alias("tax_amount"),
        F.sum("total_amount").cast(MONEY).alias("gross"),
    )


MONTHLY_TAX_SUMMARY_SQL = """
SELECT strftime(transaction_date, '%Y-%m') AS month, COUNT(*) AS sale_count,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS taxable_value, CAST(SUM(COALESCE(tax_amount, 0)) AS DECIMAL(18,2)) AS tax_amount,
       CAST(SUM(total_amount) AS DECIMAL(18,2)) AS gross
FROM ledger_txns WHERE transaction_type IN ('Sale', 'Sale/Credit') GROUP BY 1
"""


def receivables_rollforward(transactions: DataFrame) -> DataFrame:
    """Opening, movements and closing per month, gap months as zeros.

    Movements are aggregated per month first; the month spine and the running
    balance then work on one row per month.
    """
    t = transactions.where(F.col("transaction_date").isNotNull())
    mstart = F.trunc("transaction_date", "month")
    typ = F.col("transaction_type")
    moves = t.groupBy(mstart.alias("m")).agg(
        F.sum(F.when(typ.isin(*SALE_TYPES), F.col("total_amount"))).alias("invoiced"),
        F.sum(F.when(typ == "Payment", F.col("total_amount"))).alias("received"),
        F.sum(F.when(typ == "Refund", F.col("total_amount"))).alias("_refunds"),
    )
    spine = moves.agg(F.min("m").alias("lo"), F.max("m").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m")
    )
    rows = spine.join(moves, "m", "left").select(
        "m",
        F.coalesce("invoiced", zero()).alias("invoiced"),
        F.coalesce("received", zero()).alias("received"),
        (-F.coalesce("_refunds", zero())).alias("credited"),
    )
    net = F.col("invoiced") - F.col("received") - F.col("credited")
    # One row per month: a window over the whole spine is small.
    upto = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("closing", F.sum(net).over(upto))
    return rows.select(
        F.date_format("m", "yyyy-MM").alias("month"),
        (F.col("closing") - net).cast(MONEY).alias("opening"),
        F.col("invoiced").cast(MONEY),
        F.col("received").cast(MONEY),
        F.col("credited").cast(MONEY),
        F.col("closing").cast(MONEY),
    )


RECEIVABLES_ROLLFORWARD_SQL = """
WITH mv AS (
  SELECT date_trunc('month', transaction_date) AS m,
         SUM(CASE WHEN transaction_type IN ('Sale', 'Sale/Credit') THEN total_amount END) AS inv,
         SUM(CASE WHEN transaction_type = 'Payment' THEN total_amount END) AS rec,
         SUM(CASE WHEN transaction_type = 'Refund' THEN total_amount END) AS ref
  FROM ledger_txns WHERE transaction_date IS NOT NULL GROUP BY 1),
sp AS (SELECT CAST(unnest(generate_series(MIN(m), MAX(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM mv),
r AS (SELECT sp.m, COALESCE(mv.inv, 0) AS inv, COALESCE(mv.rec, 0) AS rec, -COALESCE(mv.ref, 0) AS cred
      FROM sp LEFT JOIN mv ON mv.m = sp.m),
c AS (SELECT *, SUM(inv - rec - cred) OVER (ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closing FROM r)
SELECT strftime(m, '%Y-%m') AS month, CAST(closing - (inv - rec - cred) AS DECIMAL(18,2)) AS opening,
       CAST(inv AS DECIMAL(18,2)) AS invoiced, CAST(rec AS DECIMAL(18,2)) AS received, CAST(cred AS DECIMAL(18,2)) AS credited,
       CAST(closing AS DECIMAL(18,2)) AS closing
FROM c
"""


def bill_transaction_reconciliation(bills: DataFrame, transactions: DataFrame) -> DataFrame:
    """Bills whose total differs from their customer's unpaid transactions of
    the bill's month. Both sides meet at (customer, month) grain."""
    per_month = (
        transactions.where((F.col("status") == "Unpaid") & F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.date_format("transaction_date", "yyyy-MM").alias("bill_month"))
        .agg((F.sum("amount") + F.sum(F.coalesce("tax_amount", zero()))).alias("_t"))
    )
    b = bills.where(F.col("customer_id").isNotNull()).select("bill_id", "customer_id", "bill_month", "total_amount")
    joined = b.join(per_month, ["customer_id", "bill_month"], "left")
    txn_total = F.coalesce("_t", zero()).cast(MONEY)
    return (
        joined.select("bill_id", "customer_id", "bill_month", "total_amount", txn_total.alias("txn_total"))
        .withColumn("difference", (F.col("total_amount") - F.col("txn_total")).cast(MONEY))
        .where(F.col("difference") != 0)
    )


BILL_TRANSACTION_RECONCILIATION_SQL = """
WITH t AS (SELECT customer_id, strftime(transaction_date, '%Y-%m') AS bill_month,
                  SUM(amount) + SUM(COALESCE(tax_amount, 0)) AS s
           FROM ledger_txns WHERE status = 'Unpaid' AND customer_id IS NOT NULL GROUP BY 1, 2)
SELECT b.bill_id, b.customer_id, b.bill_month, b.total_amount, CAST(COALESCE(t.s, 0) AS DECIMAL(18,2)) AS txn_total,
       CAST(b.total_amount - COALESCE(t.s, 0) AS DECIMAL(18,2)) AS difference
FROM monthly_bills b LEFT JOIN t ON t.customer_id = b.customer_id AND t.bill_month = b.bill_month
WHERE b.customer_id IS NOT NULL AND b.total_amount - COALESCE(t.s, 0) <> 0
"""


def next_event_day(anchors: DataFrame, events: DataFrame, key: str = "customer_id") -> DataFrame:
    """For each distinct (key, day) of ``anchors``, the first day of
    ``events`` on or after it, per key.

    Both inputs are first reduced to distinct days per key, so a window per
    key spans at most the calendar days of the data, however many rows a key
    holds.
    """
    a = anchors.select(key, F.col("day"), F.lit(False).alias("_e")).distinct()
    e = events.select(key, F.col("day"), F.lit(True).alias("_e")).distinct()
    days = a.unionByName(e).groupBy(key, "day").agg(
        F.max("_e").alias("_e"), (~F.min("_e")).alias("_is_anchor")
    )
    ahead = Window.partitionBy(key).orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        days.withColumn("next_day", F.min(F.when(F.col("_e"), F.col("day"))).over(ahead))
        .where(F.col("_is_anchor"))
        .select(key, "day", "next_day")
    )


def notice_payment_response(log: DataFrame, transactions: DataFrame) -> DataFrame:
    """For each overdue notice: next payment date, days to it and paid within 14 days."""
    notices = log.where((F.col("email_type") == "overdue_notice") & F.col("customer_id").isNotNull()).select(
        "log_id", "customer_id", "sent_date"
    )
    payments = transactions.where(
        (F.col("transaction_type") == "Payment") & F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
    ).select("customer_id", F.col("transaction_date").alias("day"))
    lookup = next_event_day(notices.select("customer_id", F.col("sent_date").alias("day")), payments)
    joined = notices.join(
        lookup.withColumnRenamed("day", "sent_date"), ["customer_id", "sent_date"], "left"
    )
    days = F.datediff("next_day", "sent_date")
    return joined.select(
        "log_id",
        "customer_id",
        "sent_date",
        F.col("next_day").alias("next_payment_date"),
        days.alias("days_to_payment"),
        F.coalesce(days <= 14, F.lit(False)).alias("paid_within_14"),
    )


NOTICE_PAYMENT_RESPONSE_SQL = """
WITH n AS (SELECT log_id, customer_id, sent_date FROM email_log
           WHERE email_type = 'overdue_notice' AND customer_id IS NOT NULL),
x AS (SELECT n.log_id, MIN(t.transaction_date) AS d FROM n JOIN ledger_txns t
        ON t.customer_id = n.customer_id AND t.transaction_type = 'Payment' AND t.transaction_date >= n.sent_date
      GROUP BY 1)
SELECT n.log_id, n.customer_id, n.sent_date, x.d AS next_payment_date,
       CAST(date_diff('day', n.sent_date, x.d) AS INTEGER) AS days_to_payment,
       COALESCE(date_diff('day', n.sent_date, x.d) <= 14, false) AS paid_within_14
FROM n LEFT JOIN x ON x.log_id = n.log_id
"""


def hsn_tax_summary(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Taxable value and GST per HSN code and tax rate of known products."""
    p = products.select(
        "product_id",
        F.coalesce("hsn_code", F.lit("")).alias("hsn_code"),
        F.coalesce("tax_rate", F.lit(18).cast(RATE)).cast(RATE).alias("tax_rate"),
    )
    joined = lines.select("product_id", "amount").join(p, "product_id", "inner")
    gst = F.round(F.col("amount") * F.col("tax_rate") / 100, 2)
    return joined.groupBy("hsn_code", "tax_rate").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("amount").cast(MONEY).alias("taxable_value"),
        F.sum(gst).cast(MONEY).alias("gst_amount"),
    )


HSN_TAX_SUMMARY_SQL = """
SELECT COALESCE(p.hsn_code, '') AS hsn_code, CAST(COALESCE(p.tax_rate, 18) AS DECIMAL(5,2)) AS tax_rate,
       COUNT(*) AS line_count, CAST(SUM(l.amount) AS DECIMAL(18,2)) AS taxable_value,
       CAST(SUM(ROUND(l.amount * COALESCE(p.tax_rate, 18) * 0.01, 2)) AS DECIMAL(18,2)) AS gst_amount
FROM invoice_lines l JOIN products p ON p.product_id = l.product_id
GROUP BY 1, 2
"""


def approx_monthly_active_customers(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per month: fixed-size sketches merge
    map-side, so no customer id is shuffled twice."""
    return (
        transactions.where(F.col("transaction_date").isNotNull())
        .groupBy(F.date_format("transaction_date", "yyyy-MM").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("active_customers"))
    )


APPROX_MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT strftime(transaction_date, '%Y-%m') AS month, COUNT(DISTINCT customer_id) AS active_customers
FROM ledger_txns WHERE transaction_date IS NOT NULL GROUP BY 1
"""


def approx_overdue_day_quantiles(bills: DataFrame, as_of: dt.date, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of days overdue per billing month from mergeable
    quantile sketches (relative rank error 1/accuracy)."""
    overdue = bills.where((F.col("status") == "Unpaid") & (F.col("due_date") < F.lit(as_of)))
    days = F.datediff(F.lit(as_of), "due_date")
    agg = overdue.groupBy("bill_month").agg(
        F.count(F.lit(1)).alias("bill_count"),
        F.percentile_approx(days, [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "bill_month",
        "bill_count",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


# Exact values at rank ceil(q * bill_count); the sketch may deviate by 1%
# of bill_count in rank.
APPROX_OVERDUE_DAY_QUANTILES_SQL = """
WITH d AS (SELECT bill_month, date_diff('day', due_date, $as_of) AS d,
                  ROW_NUMBER() OVER (PARTITION BY bill_month ORDER BY date_diff('day', due_date, $as_of)) AS r,
                  COUNT(*) OVER (PARTITION BY bill_month) AS n
           FROM monthly_bills WHERE status = 'Unpaid' AND due_date < $as_of)
SELECT bill_month, MAX(n) AS bill_count,
       CAST(MAX(CASE WHEN r = CAST(ceil(0.5 * n) AS BIGINT) THEN d END) AS INTEGER) AS p50,
       CAST(MAX(CASE WHEN r = CAST(ceil(0.9 * n) AS BIGINT) THEN d END) AS INTEGER) AS p90,
       CAST(MAX(CASE WHEN r = CAST(ceil(0.99 * n) AS BIGINT) THEN d END) AS INTEGER) AS p99
FROM d GROUP BY 1
"""


def customer_statement(transactions: DataFrame) -> DataFrame:
    """Per customer and month with activity: opening balance, invoiced,
    received, credited and closing, from posted transactions (the same
    movements as the ledger-wide roll-forward). Months without activity
    are skipped; the opening balance still carries over them.

    Movements are aggregated per (customer, month) first, so the running
    balance windows over at most the ledger's months per customer.
    """
    t = transactions.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    typ = F.col("transaction_type")
    moves = t.groupBy("customer_id", F.trunc("transaction_date", "month").alias("m")).agg(
        F.coalesce(F.sum(F.when(typ.isin(*SALE_TYPES), F.col("total_amount"))), zero()).alias("invoiced"),
        F.coalesce(F.sum(F.when(typ == "Payment", F.col("total_amount"))), zero()).alias("received"),
        (-F.coalesce(F.sum(F.when(typ == "Refund", F.col("total_amount"))), zero())).alias("credited"),
    )
    net = F.col("invoiced") - F.col("received") - F.col("credited")
    upto = Window.partitionBy("customer_id").orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = moves.withColumn("closing", F.sum(net).over(upto))
    return rows.select(
        "customer_id",
        F.date_format("m", "yyyy-MM").alias("month"),
        (F.col("closing") - net).cast(MONEY).alias("opening"),
        F.col("invoiced").cast(MONEY),
        F.col("received").cast(MONEY),
        F.col("credited").cast(MONEY),
        F.col("closing").cast(MONEY),
    )


CUSTOMER_STATEMENT_SQL = """
WITH mv AS (
  SELECT customer_id, date_trunc('month', transaction_date) AS m,
         COALESCE(SUM(CASE WHEN transaction_type IN ('Sale', 'Sale/Credit') THEN total_amount END), 0) AS inv,
         COALESCE(SUM(CASE WHEN transaction_type = 'Payment' THEN total_amount END), 0) AS rec,
         -COALESCE(SUM(CASE WHEN transaction_type = 'Refund' THEN total_amount END), 0) AS cred
  FROM ledger_txns WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, SUM(inv - rec - cred) OVER (PARTITION BY customer_id ORDER BY m
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closing FROM mv)
SELECT customer_id, strftime(m, '%Y-%m') AS month, CAST(closing - (inv - rec - cred) AS DECIMAL(18,2)) AS opening,
       CAST(inv AS DECIMAL(18,2)) AS invoiced, CAST(rec AS DECIMAL(18,2)) AS received, CAST(cred AS DECIMAL(18,2)) AS credited,
       CAST(closing AS DECIMAL(18,2)) AS closing
FROM c
"""


def gst_return_by_rate(lines: DataFrame, transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Output tax per sale month and product tax rate, from the product
    lines of posted sales: taxable value and GST (per line, half-up to 2
    places), for the monthly GST return. Lines of unknown products are left
    out, as in the HSN summary."""
    sales = transactions.where(F.col("transaction_type").isin(*SALE_TYPES)).select(
        "transaction_id", F.date_format("transaction_date", "yyyy-MM").alias("month")
    )
    p = products.select("product_id", F.coalesce("tax_rate", F.lit(18).cast(RATE)).cast(RATE).alias("tax_rate"))
    joined = lines.select("transaction_id", "product_id", "amount").join(sales, "transaction_id").join(p, "product_id")
    gst = F.round(F.col("amount") * F.col("tax_rate") / 100, 2)
    return joined.groupBy("month", "tax_rate").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("amount").cast(MONEY).alias("taxable_value"),
        F.sum(gst).cast(MONEY).alias("gst_amount"),
    )


GST_RETURN_BY_RATE_SQL = """
SELECT strftime(t.transaction_date, '%Y-%m') AS month, CAST(COALESCE(p.tax_rate, 18) AS DECIMAL(5,2)) AS tax_rate,
       COUNT(*) AS line_count, CAST(SUM(l.amount) AS DECIMAL(18,2)) AS taxable_value,
       CAST(SUM(ROUND(l.amount * COALESCE(p.tax_rate, 18) * 0.01, 2)) AS DECIMAL(18,2)) AS gst_amount
FROM invoice_lines l JOIN ledger_txns t ON t.transaction_id = l.transaction_id
     JOIN products p ON p.product_id = l.product_id
WHERE t.transaction_type IN ('Sale', 'Sale/Credit')
GROUP BY 1, 2
"""


def payment_mode_mix(transactions: DataFrame) -> DataFrame:
    """Payments per month and payment mode (blank or missing as
    ``unspecified``): count, amount and share of the month's amount."""
    pays = transactions.where(F.col("transaction_type") == "Payment").select(
        F.date_format("transaction_date", "yyyy-MM").alias("month"),
        F.when(F.coalesce(F.trim("payment_mode"), F.lit("")) == "", F.lit("unspecified"))
        .otherwise(F.col("payment_mode"))
        .alias("payment_mode"),
        "amount",
    )
    per = pays.groupBy("month", "payment_mode").agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("amount").cast(MONEY).alias("amount")
    )
    month_total = per.groupBy("month").agg(F.sum("amount").alias("_total"))
    share = F.when(F.col("_total") != 0, F.round(F.col("amount") / F.col("_total"), 4))
    return per.join(month_total, "month").select(
        "month", "payment_mode", "payment_count", "amount", share.cast("double").alias("amount_share")
    )


PAYMENT_MODE_MIX_SQL = """
WITH per AS (
  SELECT strftime(transaction_date, '%Y-%m') AS month,
         CASE WHEN COALESCE(trim(payment_mode), '') = '' THEN 'unspecified' ELSE payment_mode END AS payment_mode,
         COUNT(*) AS payment_count, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
  FROM ledger_txns WHERE transaction_type = 'Payment' GROUP BY 1, 2),
tot AS (SELECT month, SUM(amount) AS total FROM per GROUP BY 1)
SELECT per.month, per.payment_mode, per.payment_count, per.amount,
       CASE WHEN tot.total <> 0 THEN ROUND(CAST(per.amount AS DECIMAL(38,10)) / tot.total, 4) END::DOUBLE AS amount_share
FROM per JOIN tot ON tot.month = per.month
"""
