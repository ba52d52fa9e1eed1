"""Rule-based credit risk, the wide customer overview and the collections
call list.

All per-customer bill figures come from one aggregate over the bills, so the
overview scans and shuffles the bills once however many of its columns
depend on them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baaki.config import DEFAULT, Config
from baaki.functions.numbers import half_up_units
from baaki.operators import balances, dunning, profiles
from baaki.operators.balances import effective_limit, zero
from baaki.operators.ordering import global_position
from baaki.sources.schemas import MONEY


def bill_position(bills: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per customer with every bill figure the risk rules use."""
    unpaid = F.col("status") == "Unpaid"
    return (
        bills.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(unpaid, F.col("due_amount"))).alias("outstanding"),
            F.count(F.when(unpaid & (F.col("due_date") < F.lit(as_of)), 1)).alias("overdue_bills"),
            F.sum("total_amount").alias("total_billed"),
            F.sum(F.coalesce("paid_amount", zero())).alias("total_paid"),
            F.max(F.when(unpaid, F.datediff(F.lit(as_of), "due_date") > 30)).alias("overdue_30"),
        )
    )


def _risk_columns(cfg: Config):
    billed = F.coalesce("total_billed", zero())
    paid = F.coalesce("total_paid", zero())
    outstanding = F.coalesce("outstanding", zero())
    base = F.when(billed == 0, F.lit(10)).otherwise(half_up_units(paid * 1000, billed * 100))
    over_limit = outstanding > effective_limit(cfg)
    overdue_30 = F.coalesce("overdue_30", F.lit(False))
    raw = base - F.when(over_limit, 2).otherwise(0) - F.when(overdue_30, 2).otherwise(0)
    score = F.least(F.lit(10), F.greatest(F.lit(1), raw)).cast("int")
    flags = F.filter(
        F.array(F.when(over_limit, F.lit("over_limit")), F.when(overdue_30, F.lit("overdue_30"))),
        lambda x: x.isNotNull(),
    )
    return score, flags


def level_of(score):
    """Low, Medium or High for a score."""
    return F.when(score >= 8, "Low").when(score >= 5, "Medium").otherwise("High")


def advice_of(score):
    """raise_limit, keep_limit or lower_limit for a score."""
    return F.when(score >= 8, "raise_limit").when(score >= 5, "keep_limit").otherwise("lower_limit")


def risk_scores(customers: DataFrame, bills: DataFrame, as_of: dt.date, cfg: Config = DEFAULT) -> DataFrame:
    """Score, level, advice and flags per customer."""
    joined = customers.select("customer_id", "credit_limit").join(bill_position(bills, as_of), "customer_id", "left")
    score, flags = _risk_columns(cfg)
    scored = joined.select("customer_id", score.alias("score"), flags.alias("flags"))
    return scored.select(
        "customer_id", "score", level_of(F.col("score")).alias("level"), advice_of(F.col("score")).alias("advice"), "flags"
    )


RISK_SCORES_SQL = """
WITH p AS (
  SELECT customer_id, SUM(CASE WHEN status = 'Unpaid' THEN due_amount END) AS o, SUM(total_amount) AS billed,
         SUM(COALESCE(paid_amount, 0)) AS paid,
         BOOL_OR(status = 'Unpaid' AND date_diff('day', due_date, $as_of) > 30) AS od
  FROM monthly_bills WHERE customer_id IS NOT NULL GROUP BY 1),
s AS (
  SELECT c.customer_id,
         COALESCE(p.o, 0) > COALESCE(c.credit_limit, 5000) AS ol, COALESCE(p.od, false) AS od,
         CASE WHEN COALESCE(p.billed, 0) = 0 THEN 10
              ELSE CAST(sign(p.paid) * sign(p.billed)
                        * ((abs(CAST(p.paid * 1000 AS HUGEINT)) * 2 + abs(CAST(p.billed * 100 AS HUGEINT)))
                           // (2 * abs(CAST(p.billed * 100 AS HUGEINT)))) AS INTEGER) END AS base
  FROM customers c LEFT JOIN p ON p.customer_id = c.customer_id),
t AS (SELECT customer_id, ol, od, CAST(least(10, greatest(1, base - CASE WHEN ol THEN 2 ELSE 0 END
                                                       - CASE WHEN od THEN 2 ELSE 0 END)) AS INTEGER) AS score FROM s)
SELECT customer_id, score,
       CASE WHEN score >= 8 THEN 'Low' WHEN score >= 5 THEN 'Medium' ELSE 'High' END AS level,
       CASE WHEN score >= 8 THEN 'raise_limit' WHEN score >= 5 THEN 'keep_limit' ELSE 'lower_limit' END AS advice,
       list_filter([CASE WHEN ol THEN 'over_limit' END, CASE WHEN od THEN 'overdue_30' END], lambda x: x IS NOT NULL) AS flags
FROM t
"""


def customer_account_overview(
    customers: DataFrame, transactions: DataFrame, bills: DataFrame, as_of: dt.date, cfg: Config = DEFAULT
) -> DataFrame:
    """Balance, credit status, billing totals, activity segment, payment
    success rate and risk score side by side, one row per customer."""
    base = customers.select("customer_id", "name", "status", "credit_limit")
    activity = profiles.activity_segments(customers.select("customer_id"), transactions, as_of).select(
        "customer_id", "segment"
    )
    success = profiles.success_rates(customers, transactions)
    joined = base.join(bill_position(bills, as_of), "customer_id", "left")
    score, _ = _risk_columns(cfg)
    outstanding = F.coalesce("outstanding", zero()).cast(MONEY)
    limit = effective_limit(cfg)
    wide = joined.select(
        "customer_id",
        "name",
        "status",
        limit.alias("credit_limit"),
        outstanding.alias("outstanding_balance"),
        F.coalesce("overdue_bills", F.lit(0)).cast("long").alias("overdue_bills"),
        balances.credit_label(outstanding, limit).alias("credit_status"),
        F.coalesce("total_billed", zero()).cast(MONEY).alias("total_billed"),
        F.coalesce("total_paid", zero()).cast(MONEY).alias("total_paid"),
        score.alias("score"),
    )
    wide = wide.join(activity, "customer_id", "left").join(success, "customer_id", "left")
    return wide.select(
        "customer_id", "name", "status", "credit_limit", "outstanding_balance", "overdue_bills", "credit_status",
        "total_billed", "total_paid", "segment", "success_rate", "score", level_of(F.col("score")).alias("level"),
    )


def collections_worklist(customers: DataFrame, bills: DataFrame, as_of: dt.date, cfg: Config = DEFAULT) -> DataFrame:
    """Customers with overdue bills, numbered by amount, age and id, with contact and level."""
    summary = dunning.collection_summary(bills, customers, as_of)
    contact = customers.select("customer_id", "name", "phone", "email")
    levels = risk_scores(customers, bills, as_of, cfg).select("customer_id", "level")
    rows = summary.join(contact, "customer_id", "inner").join(levels, "customer_id", "left")
    ranked = global_position(rows, [F.desc("total_overdue"), F.desc("oldest_days"), F.asc("customer_id")])
    return ranked.select(
        "position", "customer_id", "name", "phone", "email", "total_overdue", "overdue_bills", "oldest_days", "level"
    )


COLLECTIONS_WORKLIST_SQL = (
    "WITH rs AS ("
    + RISK_SCORES_SQL
    + """),
s AS (
  SELECT b.customer_id, SUM(b.due_amount) AS total_overdue, COUNT(*) AS overdue_bills,
         CAST(date_diff('day', MIN(b.due_date), $as_of) AS INTEGER) AS oldest_days
  FROM monthly_bills b
  WHERE b.status = 'Unpaid' AND b.due_date < $as_of AND b.customer_id IN (SELECT customer_id FROM customers)
  GROUP BY 1)
SELECT ROW_NUMBER() OVER (ORDER BY s.total_overdue DESC, s.oldest_days DESC, s.customer_id) AS position,
       s.customer_id, c.name, c.phone, c.email, CAST(s.total_overdue AS DECIMAL(18,2)) AS total_overdue,
       s.overdue_bills, s.oldest_days, rs.level
FROM s JOIN customers c ON c.customer_id = s.customer_id LEFT JOIN rs ON rs.customer_id = s.customer_id
"""
)


CUSTOMER_ACCOUNT_OVERVIEW_SQL = """
WITH bp AS (
  SELECT customer_id, SUM(CASE WHEN status = 'Unpaid' THEN due_amount END) AS o,
         COUNT(CASE WHEN status = 'Unpaid' AND due_date < $as_of THEN 1 END) AS n,
         SUM(total_amount) AS billed, SUM(COALESCE(paid_amount, 0)) AS paid,
         BOOL_OR(status = 'Unpaid' AND date_diff('day', due_date, $as_of) > 30) AS od
  FROM monthly_bills WHERE customer_id IS NOT NULL GROUP BY 1),
act AS (SELECT customer_id, COUNT(*) AS k FROM ledger_txns WHERE transaction_date > $segment_start GROUP BY 1),
lt AS (
  SELECT customer_id, COUNT(*) AS tn, COUNT(CASE WHEN status = 'Paid' THEN 1 END) AS tp FROM (
    SELECT customer_id, status,
           ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC, transaction_id DESC) AS rn
    FROM ledger_txns WHERE customer_id IS NOT NULL) WHERE rn <= 50 GROUP BY 1),
w AS (
  SELECT c.customer_id, c.name, c.status, CAST(COALESCE(c.credit_limit, 5000) AS DECIMAL(18,2)) AS credit_limit,
         COALESCE(bp.o, 0) AS o, COALESCE(bp.n, 0) AS n, COALESCE(bp.billed, 0) AS billed, COALESCE(bp.paid, 0) AS paid,
         COALESCE(bp.od, false) AS od, COALESCE(act.k, 0) AS k, COALESCE(lt.tn, 0) AS tn, COALESCE(lt.tp, 0) AS tp,
         CASE WHEN COALESCE(bp.billed, 0) = 0 THEN 10
              ELSE CAST(sign(bp.paid) * sign(bp.billed)
                        * ((abs(CAST(bp.paid * 1000 AS HUGEINT)) * 2 + abs(CAST(bp.billed * 100 AS HUGEINT)))
                           // (2 * abs(CAST(bp.billed * 100 AS HUGEINT)))) AS INTEGER) END AS base
  FROM customers c LEFT JOIN bp ON bp.customer_id = c.customer_id LEFT JOIN act ON act.customer_id = c.customer_id
       LEFT JOIN lt ON lt.customer_id = c.customer_id),
s AS (
  SELECT *, CAST(least(10, greatest(1, base - CASE WHEN o > credit_limit THEN 2 ELSE 0 END
                                             - CASE WHEN od THEN 2 ELSE 0 END)) AS INTEGER) AS score FROM w)
SELECT customer_id, name, status, credit_limit, CAST(o AS DECIMAL(18,2)) AS outstanding_balance, CAST(n AS BIGINT) AS overdue_bills,
       CASE WHEN o > credit_limit THEN 'exceeded' WHEN o > 0 THEN 'owing' ELSE 'clear' END AS credit_status,
       CAST(billed AS DECIMAL(18,2)) AS total_billed, CAST(paid AS DECIMAL(18,2)) AS total_paid,
       CASE WHEN k > 10 THEN 'high_value' WHEN k > 5 THEN 'regular' WHEN k > 0 THEN 'new' ELSE 'brand_new' END AS segment,
       CAST(CASE WHEN tn = 0 THEN 0 ELSE ((tp * 2000 + tn) // (2 * tn)) / 10 END AS DECIMAL(4,1)) AS success_rate,
       score, CASE WHEN score >= 8 THEN 'Low' WHEN score >= 5 THEN 'Medium' ELSE 'High' END AS level
FROM s
"""
