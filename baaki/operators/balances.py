"""Customer balances against bills, and the reports built on them.

Outstanding is the sum of ``due_amount`` over bills whose status is exactly
``Unpaid``; a bill is overdue when it is unpaid and due before the as-of day.
Bills are aggregated to one row per customer before any join, so each join is
customer-sized on both sides and the map-side partial aggregate absorbs a hot
customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baaki.config import DEFAULT, Config
from baaki.operators.ordering import global_position
from baaki.sources.schemas import MONEY

def zero():
    """Money zero."""
    return F.lit(0).cast(MONEY)


def unpaid_by_customer(bills: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """``customer_id, outstanding[, overdue_bills]`` over unpaid bills."""
    unpaid = bills.where((F.col("status") == "Unpaid") & F.col("customer_id").isNotNull())
    aggs = [F.sum("due_amount").cast(MONEY).alias("outstanding")]
    if as_of is not None:
        aggs.append(F.count(F.when(F.col("due_date") < F.lit(as_of), 1)).alias("overdue_bills"))
    return unpaid.groupBy("customer_id").agg(*aggs)


def effective_limit(cfg: Config = DEFAULT):
    """The credit limit, null counting as the default."""
    return F.coalesce(F.col("credit_limit"), F.lit(cfg.default_credit_limit).cast(MONEY)).cast(MONEY)


def customer_balances(customers: DataFrame, bills: DataFrame, as_of: dt.date) -> DataFrame:
    """Every customer with outstanding balance and overdue bill count, 0 without bills."""
    agg = unpaid_by_customer(bills, as_of)
    return customers.select("customer_id", "name").join(agg, "customer_id", "left").select(
        "customer_id",
        "name",
        F.coalesce("outstanding", zero()).cast(MONEY).alias("outstanding_balance"),
        F.coalesce("overdue_bills", F.lit(0)).cast("long").alias("overdue_bills"),
    )


CUSTOMER_BALANCES_SQL = """
WITH o AS (
  SELECT customer_id, SUM(due_amount) AS s, COUNT(CASE WHEN due_date < $as_of THEN 1 END) AS n
  FROM monthly_bills WHERE status = 'Unpaid' GROUP BY 1)
SELECT c.customer_id, c.name,
       CAST(COALESCE(o.s, 0) AS DECIMAL(18,2)) AS outstanding_balance,
       CAST(COALESCE(o.n, 0) AS BIGINT) AS overdue_bills
FROM customers c LEFT JOIN o ON o.customer_id = c.customer_id
"""


def credit_label(outstanding, limit):
    """exceeded, owing or clear for an outstanding amount and a limit."""
    return (
        F.when(outstanding > limit, "exceeded").when(outstanding > 0, "owing").otherwise("clear")
    )


def customer_credit_status(customers: DataFrame, bills: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Every customer's outstanding, effective limit and credit status."""
    agg = unpaid_by_customer(bills)
    joined = customers.select("customer_id", "credit_limit").join(agg, "customer_id", "left")
    outstanding = F.coalesce("outstanding", zero()).cast(MONEY)
    limit = effective_limit(cfg)
    return joined.select(
        "customer_id",
        outstanding.alias("outstanding"),
        limit.alias("credit_limit"),
        credit_label(outstanding, limit).alias("credit_status"),
    )


CUSTOMER_CREDIT_STATUS_SQL = """
WITH o AS (SELECT customer_id, SUM(due_amount) AS s FROM monthly_bills WHERE status = 'Unpaid' GROUP BY 1)
SELECT c.customer_id, CAST(COALESCE(o.s, 0) AS DECIMAL(18,2)) AS outstanding,
       CAST(COALESCE(c.credit_limit, 5000) AS DECIMAL(18,2)) AS credit_limit,
       CASE WHEN COALESCE(o.s, 0) > COALESCE(c.credit_limit, 5000) THEN 'exceeded'
            WHEN COALESCE(o.s, 0) > 0 THEN 'owing' ELSE 'clear' END AS credit_status
FROM customers c LEFT JOIN o ON o.customer_id = c.customer_id
"""


def active_exposure(customers: DataFrame, bills: DataFrame) -> DataFrame:
    """Active customers with stored limit and outstanding balance."""
    active = customers.where(F.col("status") == "Active").select("customer_id", "name", "credit_limit")
    return active.join(unpaid_by_customer(bills), "customer_id", "left").select(
        "customer_id", "name", "credit_limit", F.coalesce("outstanding", zero()).cast(MONEY).alias("outstanding")
    )


ACTIVE_EXPOSURE_SQL = """
WITH o AS (SELECT customer_id, SUM(due_amount) AS s FROM monthly_bills WHERE status = 'Unpaid' GROUP BY 1)
SELECT c.customer_id, c.name, c.credit_limit, CAST(COALESCE(o.s, 0) AS DECIMAL(18,2)) AS outstanding
FROM customers c LEFT JOIN o ON o.customer_id = c.customer_id
WHERE c.status = 'Active'
"""


def bill_totals_by_customer(bills: DataFrame) -> DataFrame:
    """Per customer: billed, paid and outstanding over its bills."""
    unpaid = F.col("status") == "Unpaid"
    return (
        bills.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("total_amount").alias("total_billed"),
            F.sum(F.coalesce("paid_amount", zero())).alias("total_paid"),
            F.sum(F.when(unpaid, F.col("due_amount"))).alias("total_outstanding"),
        )
    )


def account_summary(customers: DataFrame, bills: DataFrame) -> DataFrame:
    """Every customer's billed, paid and outstanding totals, 0 without bills."""
    joined = customers.select("customer_id").join(bill_totals_by_customer(bills), "customer_id", "left")
    return joined.select(
        "customer_id",
        *[F.coalesce(c, zero()).cast(MONEY).alias(c) for c in ("total_billed", "total_paid", "total_outstanding")],
    )


ACCOUNT_SUMMARY_SQL = """
WITH t AS (
  SELECT customer_id, SUM(total_amount) AS billed, SUM(COALESCE(paid_amount, 0)) AS paid,
         SUM(CASE WHEN status = 'Unpaid' THEN due_amount END) AS owed
  FROM monthly_bills GROUP BY 1)
SELECT c.customer_id, CAST(COALESCE(t.billed, 0) AS DECIMAL(18,2)) AS total_billed,
       CAST(COALESCE(t.paid, 0) AS DECIMAL(18,2)) AS total_paid,
       CAST(COALESCE(t.owed, 0) AS DECIMAL(18,2)) AS total_outstanding
FROM customers c LEFT JOIN t ON t.customer_id = c.customer_id
"""


def debtors(customers: DataFrame, bills: DataFrame) -> DataFrame:
    """Existing customers with a positive outstanding balance."""
    owing = unpaid_by_customer(bills).where(F.col("outstanding") > 0)
    return customers.select("customer_id", "name", "email").join(owing, "customer_id", "inner").select(
        "customer_id", "name", "email", F.col("outstanding").cast(MONEY).alias("outstanding")
    )


DEBTORS_SQL = """
WITH o AS (SELECT customer_id, SUM(due_amount) AS s FROM monthly_bills WHERE status = 'Unpaid' GROUP BY 1)
SELECT c.customer_id, c.name, c.email, CAST(o.s AS DECIMAL(18,2)) AS outstanding
FROM customers c JOIN o ON o.customer_id = c.customer_id WHERE o.s > 0
"""


def top_debtors(customers: DataFrame, bills: DataFrame, k: int = 5) -> DataFrame:
    """The k largest balances; the sort is a top-k (TakeOrderedAndProject)."""
    ranked = debtors(customers, bills).orderBy(F.desc("outstanding"), F.asc("customer_id")).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.desc("outstanding"), F.asc("customer_id"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("position"), "customer_id", "name", "outstanding"
    )


TOP_DEBTORS_SQL = """
WITH o AS (SELECT customer_id, SUM(due_amount) AS s FROM monthly_bills WHERE status = 'Unpaid' GROUP BY 1),
d AS (SELECT c.customer_id, c.name, CAST(o.s AS DECIMAL(18,2)) AS outstanding
      FROM customers c JOIN o ON o.customer_id = c.customer_id WHERE o.s > 0)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY outstanding DESC, customer_id) AS INTEGER) AS position,
       customer_id, name, outstanding
FROM d ORDER BY outstanding DESC, customer_id LIMIT $k
"""


SORT_KEYS = ("name", "outstanding", "overdue")


def sort_customers(customers: DataFrame, bills: DataFrame, as_of: dt.date, by: str = "name") -> DataFrame:
    """Balance list in display order; ``name`` sorts lower-cased names in
    root-locale Unicode collation."""
    if by not in SORT_KEYS:
        raise ValueError(f"sort key must be one of {SORT_KEYS}")
    rows = customer_balances(customers, bills, as_of).withColumn(
        "_name_key", F.collate(F.lower(F.coalesce("name", F.lit(""))), "UNICODE")
    )
    name_order = [F.asc_nulls_first("_name_key"), F.asc("customer_id")]
    if by == "outstanding":
        order = [F.desc("outstanding_balance"), *name_order]
    elif by == "overdue":
        order = [F.desc("overdue_bills"), *name_order]
    else:
        order = name_order
    ranked = global_position(rows, order)
    return ranked.select("position", "customer_id", "outstanding_balance", "overdue_bills")


def dashboard_kpis(customers: DataFrame, bills: DataFrame, as_of: dt.date) -> DataFrame:
    """One row of headline figures. Both inputs reduce to one row through a
    global partial aggregate, so the cross join joins two single rows."""
    month_start = as_of.replace(day=1)
    next_month = (month_start + dt.timedelta(days=32)).replace(day=1)
    unpaid = F.col("status") == "Unpaid"
    this_month = (F.col("bill_date") >= F.lit(month_start)) & (F.col("bill_date") < F.lit(next_month))
    bill_figures = bills.agg(
        F.coalesce(F.sum(F.when(unpaid, F.col("due_amount"))), zero()).cast(MONEY).alias("total_unpaid"),
        F.count(F.when(unpaid & (F.col("due_date") < F.lit(as_of)), 1)).alias("overdue_count"),
        F.coalesce(F.sum(F.when(this_month, F.coalesce("paid_amount", zero()))), zero())
        .cast(MONEY)
        .alias("this_month_revenue"),
    )
    customer_figures = customers.agg(F.count(F.when(F.col("status") == "Active", 1)).alias("total_customers"))
    return customer_figures.crossJoin(bill_figures).select(
        F.col("total_customers").cast("long"),
        "total_unpaid",
        F.col("overdue_count").cast("long"),
        "this_month_revenue",
    )


DASHBOARD_KPIS_SQL = """
SELECT (SELECT COUNT(*) FROM customers WHERE status = 'Active') AS total_customers,
       CAST(COALESCE((SELECT SUM(due_amount) FROM monthly_bills WHERE status = 'Unpaid'), 0) AS DECIMAL(18,2)) AS total_unpaid,
       (SELECT COUNT(*) FROM monthly_bills WHERE status = 'Unpaid' AND due_date < $as_of) AS overdue_count,
       CAST(COALESCE((SELECT SUM(COALESCE(paid_amount, 0)) FROM monthly_bills
                      WHERE date_trunc('month', bill_date) = date_trunc('month', $as_of)), 0) AS DECIMAL(18,2))
         AS this_month_revenue
"""


# Name order: lower-cased names in root-locale collation (ICU's English
# locale adds no tailoring to the root order), ties by customer id.
SORT_CUSTOMERS_SQL = """
WITH o AS (
  SELECT customer_id, SUM(due_amount) AS s, COUNT(CASE WHEN due_date < $as_of THEN 1 END) AS n
  FROM monthly_bills WHERE status = 'Unpaid' GROUP BY 1),
b AS (
  SELECT c.customer_id, COALESCE(c.name, '') AS name, CAST(COALESCE(o.s, 0) AS DECIMAL(18,2)) AS outstanding_balance,
         CAST(COALESCE(o.n, 0) AS BIGINT) AS overdue_bills
  FROM customers c LEFT JOIN o ON o.customer_id = c.customer_id)
SELECT ROW_NUMBER() OVER (ORDER BY $sort_key lower(name) COLLATE en, customer_id) AS position,
       customer_id, outstanding_balance, overdue_bills
FROM b
"""
