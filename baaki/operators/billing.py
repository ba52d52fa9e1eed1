"""Monthly billing: what each customer owes for a month, who still needs a
bill, and the numbered bills themselves.

A customer's bill for a month carries its transactions with status exactly
``Unpaid`` dated in that month, of any type. Bills are numbered
``{prefix}{yyyyMM of the issue day}{separator}{sequence}``; the sequence
continues from the bills already issued that month, in ``customer_id`` order,
and has at least four digits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baaki.config import DEFAULT, Config
from baaki.functions.dates import in_month, month_bounds
from baaki.operators.balances import zero
from baaki.operators.ordering import global_position
from baaki.sources.schemas import BILLS, MONEY


def billable_totals(transactions: DataFrame, month: str) -> DataFrame:
    """Per customer: Σ amount and Σ tax of the month's unpaid transactions.

    The month is a date range, so the filter prunes Parquet row groups.
    """
    rows = transactions.where(
        F.col("customer_id").isNotNull() & (F.col("status") == "Unpaid") & in_month("transaction_date", month)
    )
    sums = rows.groupBy("customer_id").agg(
        F.sum("amount").alias("subtotal"), F.sum(F.coalesce("tax_amount", zero())).alias("tax_amount")
    )
    return sums.select(
        "customer_id",
        F.col("subtotal").cast(MONEY).alias("subtotal"),
        F.col("tax_amount").cast(MONEY).alias("tax_amount"),
        (F.col("subtotal") + F.col("tax_amount")).cast(MONEY).alias("total_amount"),
    ).where(F.col("total_amount") > 0)


BILLABLE_TOTALS_SQL = """
SELECT customer_id, CAST(SUM(amount) AS DECIMAL(18,2)) AS subtotal,
       CAST(SUM(COALESCE(tax_amount, 0)) AS DECIMAL(18,2)) AS tax_amount,
       CAST(SUM(amount) + SUM(COALESCE(tax_amount, 0)) AS DECIMAL(18,2)) AS total_amount
FROM ledger_txns
WHERE customer_id IS NOT NULL AND status = 'Unpaid' AND strftime(transaction_date, '%Y-%m') = $month
GROUP BY 1 HAVING SUM(amount) + SUM(COALESCE(tax_amount, 0)) > 0
"""


def unbilled_customers(customers: DataFrame, bills: DataFrame, month: str) -> DataFrame:
    """Active customers without a bill of any status for ``month``."""
    billed = bills.where(F.col("bill_month") == month).select("customer_id")
    return (
        customers.where(F.col("status") == "Active")
        .select("customer_id", "name")
        .join(billed, "customer_id", "left_anti")
    )


UNBILLED_CUSTOMERS_SQL = """
SELECT customer_id, name FROM customers c
WHERE status = 'Active'
  AND NOT EXISTS (SELECT 1 FROM monthly_bills b WHERE b.customer_id = c.customer_id AND b.bill_month = $month)
"""


def numbering_base(bills: DataFrame, as_of: dt.date) -> DataFrame:
    """One row: the highest bill id and the count of bills issued in the
    month of ``as_of``. A global aggregate, so it never leaves the executors
    as more than one row."""
    start, end = month_bounds(as_of.strftime("%Y-%m"))
    issued = (F.col("bill_date") >= F.lit(start)) & (F.col("bill_date") < F.lit(end))
    return bills.agg(
        F.coalesce(F.max("bill_id"), F.lit(0)).cast("long").alias("_max_id"),
        F.count(F.when(issued, 1)).alias("_issued"),
    )


def bill_number(sequence, as_of: dt.date, cfg: Config = DEFAULT):
    """Prefix, issue month and a sequence padded to at least four digits
    (padding, unlike lpad, never truncates 10000)."""
    return F.concat(
        F.lit(cfg.bill_prefix + as_of.strftime("%Y%m") + cfg.bill_separator),
        F.format_string("%04d", sequence),
    )


def monthly_billing_run(
    customers: DataFrame,
    transactions: DataFrame,
    bills: DataFrame,
    month: str,
    as_of: dt.date,
    cfg: Config = DEFAULT,
) -> DataFrame:
    """The new bills for ``month``: one per active, not yet billed customer
    with a positive billable total. Existing bills and transactions are not
    changed, so a rerun after the bills are stored yields nothing."""
    eligible = customers.where(F.col("status") == "Active").select("customer_id", "payment_days_limit")
    eligible = eligible.join(bills.where(F.col("bill_month") == month).select("customer_id"), "customer_id", "left_anti")
    todo = eligible.join(billable_totals(transactions, month), "customer_id", "inner")
    numbered = global_position(todo, [F.asc("customer_id")], name="_seq")
    with_base = numbered.crossJoin(F.broadcast(numbering_base(bills, as_of)))
    terms = F.coalesce("payment_days_limit", F.lit(cfg.default_payment_days))
    out = with_base.select(
        (F.col("_max_id") + F.col("_seq")).alias("bill_id"),
        "customer_id",
        bill_number(F.col("_issued") + F.col("_seq"), as_of, cfg).alias("bill_number"),
        F.lit(month).alias("bill_month"),
        "subtotal",
        "tax_amount",
        "total_amount",
        zero().alias("paid_amount"),
        F.col("total_amount").alias("due_amount"),
        F.lit(as_of).alias("bill_date"),
        F.date_add(F.lit(as_of), terms).alias("due_date"),
        F.lit("Unpaid").alias("status"),
        F.lit(as_of).alias("sent_date"),
        F.lit(None).cast("date").alias("last_reminder_date"),
        F.lit(0).alias("reminder_count"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in BILLS.fields])


MONTHLY_BILLING_RUN_SQL = """
WITH base AS (
  SELECT COALESCE(MAX(bill_id), 0) AS max_id,
         COUNT(CASE WHEN strftime(bill_date, '%Y-%m') = strftime($as_of, '%Y-%m') THEN 1 END) AS issued
  FROM monthly_bills),
tot AS (
  SELECT customer_id, SUM(amount) AS sub, SUM(COALESCE(tax_amount, 0)) AS tax
  FROM ledger_txns WHERE status = 'Unpaid' AND strftime(transaction_date, '%Y-%m') = $month GROUP BY 1),
todo AS (
  SELECT c.customer_id, c.payment_days_limit, t.sub, t.tax,
         ROW_NUMBER() OVER (ORDER BY c.customer_id) AS seq
  FROM customers c JOIN tot t ON t.customer_id = c.customer_id
  WHERE c.status = 'Active' AND t.sub + t.tax > 0
    AND NOT EXISTS (SELECT 1 FROM monthly_bills b WHERE b.customer_id = c.customer_id AND b.bill_month = $month))
SELECT CAST(base.max_id + seq AS BIGINT) AS bill_id, customer_id,
       'INV' || strftime($as_of, '%Y%m') || printf('%04d', base.issued + seq) AS bill_number,
       $month AS bill_month, CAST(sub AS DECIMAL(18,2)) AS subtotal, CAST(tax AS DECIMAL(18,2)) AS tax_amount,
       CAST(sub + tax AS DECIMAL(18,2)) AS total_amount, CAST(0 AS DECIMAL(18,2)) AS paid_amount,
       CAST(sub + tax AS DECIMAL(18,2)) AS due_amount, CAST($as_of AS DATE) AS bill_date,
       CAST($as_of + COALESCE(payment_days_limit, 30) AS DATE) AS due_date, 'Unpaid' AS status,
       CAST($as_of AS DATE) AS sent_date, CAST(NULL AS DATE) AS last_reminder_date, 0 AS reminder_count
FROM todo, base
"""
