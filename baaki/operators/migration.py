"""How debts age: what becomes of open bills from one month end to the next.

What a bill owed on a past day follows from the payments up to then, applied oldest
bill first. A customer's payments reduce to one running sum per month, which the
calendar bounds, so each bill finds its position at every month end on its own row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baaki.operators.balances import zero
from baaki.operators.dunning import age_bucket
from baaki.sources.schemas import MONEY


def overdue_migration(bills: DataFrame, transactions: DataFrame, as_of: dt.date) -> DataFrame:
    """Count and open amount of bills by month and by their bucket at its end and at the next one.

    ``settled`` bills owe nothing, ``current`` ones aren't due yet. The last month is
    the one before the last month end on or before ``as_of``.
    """
    month_end = F.last_day("transaction_date")
    paid = transactions.where((F.col("transaction_type") == "Payment") & F.col("transaction_date").isNotNull())
    paid = paid.where(F.col("customer_id").isNotNull()).groupBy("customer_id", month_end.alias("end")).agg(F.sum("amount").alias("amount"))
    upto = Window.partitionBy("customer_id").orderBy("end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paid = paid.select("customer_id", F.struct("end", F.sum("amount").over(upto).alias("total")).alias("point"))
    paid = paid.groupBy("customer_id").agg(F.sort_array(F.collect_list("point")).alias("paid"))

    dated = bills.where(F.col("bill_date").isNotNull()).select("bill_id", "customer_id", "bill_date", "due_date", "total_amount")
    earlier = Window.partitionBy("customer_id").orderBy("bill_date", "bill_id").rowsBetween(Window.unboundedPreceding, -1)
    known = dated.where(F.col("customer_id").isNotNull()).withColumn("before", F.coalesce(F.sum("total_amount").over(earlier), zero()))
    known = known.join(paid, "customer_id", "left")
    rows = known.unionByName(dated.where(F.col("customer_id").isNull()), allowMissingColumns=True)

    # The last month whose next month end has been reached.
    last = F.add_months(F.trunc(F.date_add(F.lit(as_of), 1), "month"), -2)
    first = F.trunc("bill_date", "month")
    months = F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    rows = rows.where(first <= last).select("*", months.alias("month"))

    def owed(end: Column) -> Column:
        reached = F.try_element_at(F.filter("paid", lambda point: point["end"] <= end), F.lit(-1))["total"]
        share = F.greatest(F.lit(0), F.coalesce(reached, zero()) - F.coalesce("before", zero()))
        return (F.col("total_amount") - F.least("total_amount", share)).cast(MONEY)

    def bucket(amount: str, end: Column) -> Column:
        late = age_bucket(F.datediff(end, "due_date"))
        return F.when(F.col(amount) == 0, "settled").when(F.col("due_date") >= end, "current").otherwise(late)

    end, following = F.last_day("month"), F.last_day(F.add_months("month", 1))
    rows = rows.select("month", "due_date", owed(end).alias("owed"), owed(following).alias("owed_then")).where("owed != 0")
    return (
        rows.groupBy(
            F.date_format("month", "yyyy-MM").alias("month"),
            bucket("owed", end).alias("from_bucket"),
            bucket("owed_then", following).alias("to_bucket"),
        )
        .agg(F.count(F.lit(1)).alias("bills"), F.sum("owed").cast(MONEY).alias("amount"))
    )


OVERDUE_MIGRATION_SQL = """
WITH pay AS (SELECT customer_id, transaction_date AS d, amount FROM ledger_txns WHERE transaction_type = 'Payment'),
b AS (
  SELECT bill_id, customer_id, bill_date, due_date, total_amount AS total,
         CASE WHEN customer_id IS NULL THEN 0 ELSE SUM(total_amount) OVER (
           PARTITION BY customer_id ORDER BY bill_date, bill_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - total_amount END AS prior
  FROM monthly_bills WHERE bill_date IS NOT NULL),
ends AS (
  SELECT DISTINCT last_day(CAST(m AS DATE)) AS e
  FROM generate_series((SELECT date_trunc('month', min(bill_date)) FROM b), CAST($as_of AS TIMESTAMP), INTERVAL 1 MONTH) AS g(m)
  WHERE last_day(CAST(m AS DATE)) <= $as_of),
paid AS (
  SELECT c.customer_id, e, SUM(CASE WHEN d <= e THEN amount ELSE 0 END) AS p
  FROM (SELECT DISTINCT customer_id FROM pay WHERE customer_id IS NOT NULL) c JOIN pay USING (customer_id) CROSS JOIN ends GROUP BY 1, 2),
o AS (
  SELECT b.*, ends.e, total - least(total, greatest(0, COALESCE(paid.p, 0) - prior)) AS owed, date_diff('day', due_date, ends.e) AS late
  FROM b JOIN ends ON b.bill_date <= ends.e LEFT JOIN paid ON paid.customer_id = b.customer_id AND paid.e = ends.e),
k AS (
  SELECT *, CASE WHEN owed = 0 THEN 'settled' WHEN due_date >= e THEN 'current' WHEN late <= 7 THEN '1-7'
                 WHEN late <= 15 THEN '8-15' WHEN late <= 30 THEN '16-30' ELSE '31+' END AS bucket
  FROM o)
SELECT strftime(a.e, '%Y-%m') AS month, a.bucket AS from_bucket, z.bucket AS to_bucket, COUNT(*) AS bills,
       CAST(SUM(a.owed) AS DECIMAL(18,2)) AS amount
FROM k a JOIN k z ON z.bill_id = a.bill_id AND z.e = last_day(a.e + 1)
WHERE a.bucket <> 'settled' GROUP BY 1, 2, 3
"""
