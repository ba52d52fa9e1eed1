"""Per-customer activity and payment profiles.

"Latest k" selections use ``row_number() <= k`` over a customer window;
Spark plans that as a partial per-customer top-k before the shuffle
(``WindowGroupLimit``), so even a customer holding a large share of the rows
sends at most k rows per input partition across the network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baaki.config import DEFAULT, Config
from baaki.functions.dates import months_back_overflowing
from baaki.functions.money import money_text
from baaki.functions.numbers import mean_money, percent_one_place
from baaki.operators.balances import zero
from baaki.sources.schemas import MONEY

SEGMENTS = (("high_value", 10), ("regular", 5), ("new", 0))


def latest(df: DataFrame, k: int, key: str, order, name: str = "_rank") -> DataFrame:
    """Rows ranked 1..k per key in ``order``; planned as a partial per-key top-k."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def txn_newest():
    """Transaction order, newest first."""
    return [F.desc_nulls_last("transaction_date"), F.desc("transaction_id")]


def bill_newest():
    """Bill order, newest first."""
    return [F.desc_nulls_last("bill_date"), F.desc("bill_id")]


def activity_segments(customers: DataFrame, transactions: DataFrame, as_of: dt.date) -> DataFrame:
    """Transactions dated after as_of minus three months (day number kept,
    overflowing short months), with no upper bound, counted per customer."""
    start = months_back_overflowing(as_of, 3)
    recent = (
        transactions.where((F.col("transaction_date") > F.lit(start)) & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s"))
    )
    joined = customers.select("customer_id").join(recent, "customer_id", "left")
    n = F.coalesce("n", F.lit(0)).cast("long")
    segment = F.when(n > 10, "high_value").when(n > 5, "regular").when(n > 0, "new").otherwise("brand_new")
    return joined.select(
        "customer_id", n.alias("recent_count"), mean_money(F.col("s"), n).alias("avg_total"), segment.alias("segment")
    )


ACTIVITY_SEGMENTS_SQL = """
WITH r AS (SELECT customer_id, COUNT(*) AS n, SUM(total_amount) AS s FROM ledger_txns
           WHERE transaction_date > $segment_start GROUP BY 1)
SELECT c.customer_id, CAST(COALESCE(r.n, 0) AS BIGINT) AS recent_count,
       CAST(CASE WHEN COALESCE(r.n, 0) = 0 THEN 0
            ELSE sign(r.s) * ((abs(CAST(r.s * 100 AS HUGEINT)) * 2 + r.n) // (2 * r.n)) / 100 END AS DECIMAL(18,2)) AS avg_total,
       CASE WHEN COALESCE(r.n, 0) > 10 THEN 'high_value' WHEN COALESCE(r.n, 0) > 5 THEN 'regular'
            WHEN COALESCE(r.n, 0) > 0 THEN 'new' ELSE 'brand_new' END AS segment
FROM customers c LEFT JOIN r ON r.customer_id = c.customer_id
"""


def frequent_sales(transactions: DataFrame, k: int = 3) -> DataFrame:
    """Per customer, the k most frequent (amount, description) pairs among sales."""
    pairs = (
        transactions.where((F.col("transaction_type") == "Sale") & F.col("customer_id").isNotNull())
        .groupBy("customer_id", "amount", "description")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    order = [F.desc("frequency"), F.asc("amount"), F.asc_nulls_first("description")]
    top = latest(pairs, k, "customer_id", order, name="rank")
    return top.select("customer_id", F.col("rank").cast("int"), "amount", "description", "frequency")


FREQUENT_SALES_SQL = """
SELECT customer_id, CAST(rnk AS INTEGER) AS rank, amount, description, frequency FROM (
  SELECT customer_id, amount, description, COUNT(*) AS frequency,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY COUNT(*) DESC, amount ASC, description ASC NULLS FIRST) AS rnk
  FROM ledger_txns WHERE transaction_type = 'Sale' AND customer_id IS NOT NULL
  GROUP BY 1, 2, 3) WHERE rnk <= $k
"""


def recent_descriptions(transactions: DataFrame, k: int = 5) -> DataFrame:
    """Latest k non-null descriptions per customer; empty ones are dropped
    after the cut, so fewer than k may remain."""
    t = transactions.where(F.col("customer_id").isNotNull())
    customers_with_rows = t.select("customer_id").distinct()
    top = latest(
        t.where(F.col("description").isNotNull()).select("customer_id", "transaction_date", "transaction_id", "description"),
        k,
        "customer_id",
        txn_newest(),
    )
    kept = (
        top.where(F.col("description") != "")
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(F.struct("_rank", "description"))).alias("_d"))
        .select("customer_id", F.array_join(F.transform("_d", lambda x: x["description"]), ", ").alias("descriptions"))
    )
    return customers_with_rows.join(kept, "customer_id", "left")


RECENT_DESCRIPTIONS_SQL = """
WITH ranked AS (
  SELECT customer_id, description,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC, transaction_id DESC) AS rn
  FROM ledger_txns WHERE customer_id IS NOT NULL AND description IS NOT NULL),
kept AS (SELECT customer_id, string_agg(description, ', ' ORDER BY rn) AS descriptions
         FROM ranked WHERE rn <= $k AND description <> '' GROUP BY 1)
SELECT DISTINCT t.customer_id, kept.descriptions
FROM ledger_txns t LEFT JOIN kept ON kept.customer_id = t.customer_id WHERE t.customer_id IS NOT NULL
"""


def ranked_transactions(transactions: DataFrame, k: int) -> DataFrame:
    """Each customer's latest k transactions with ``_rank`` 1..k, newest
    first. Reports needing fewer rows can filter this one ranking instead
    of shuffling the transactions again."""
    return latest(transactions.where(F.col("customer_id").isNotNull()), k, "customer_id", txn_newest())


def counts_from_ranked(ranked: DataFrame, k: int = 50) -> DataFrame:
    """Rows and Paid rows among each customer's latest k ranked transactions."""
    return (
        ranked.where(F.col("_rank") <= k)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.count(F.when(F.col("status") == "Paid", 1)).alias("paid_count"))
    )


def latest_txn_counts(transactions: DataFrame, k: int = 50) -> DataFrame:
    """Per customer, over its latest k transactions: rows and Paid rows."""
    return counts_from_ranked(ranked_transactions(transactions, k), k)


def success_rates(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per customer: percent of its latest 50 transactions that are Paid."""
    joined = customers.select("customer_id").join(latest_txn_counts(transactions), "customer_id", "left")
    n = F.coalesce("txn_count", F.lit(0))
    return joined.select("customer_id", percent_one_place(F.coalesce("paid_count", F.lit(0)), n).alias("success_rate"))


def payment_profile(
    customers: DataFrame, transactions: DataFrame, bills: DataFrame, ranked: DataFrame | None = None
) -> DataFrame:
    """Latest 50 transactions and latest 12 bills per customer, each
    aggregated to one row before the joins. ``ranked`` may hold an existing
    ranking of at least the latest 50 transactions."""
    txn = counts_from_ranked(ranked if ranked is not None else ranked_transactions(transactions, 50), 50)
    bl = (
        latest(bills.where(F.col("customer_id").isNotNull()), 12, "customer_id", bill_newest())
        .groupBy("customer_id")
        .agg(F.sum("total_amount").alias("billed"), F.sum(F.coalesce("paid_amount", zero())).alias("paid"))
    )
    joined = customers.select("customer_id").join(txn, "customer_id", "left").join(bl, "customer_id", "left")
    n = F.coalesce("txn_count", F.lit(0)).cast("long")
    paid_n = F.coalesce("paid_count", F.lit(0)).cast("long")
    billed = F.coalesce("billed", zero())
    paid = F.coalesce("paid", zero())
    return joined.select(
        "customer_id",
        n.alias("txn_count"),
        paid_n.alias("paid_count"),
        percent_one_place(paid_n, n).alias("success_rate"),
        billed.cast(MONEY).alias("billed"),
        paid.cast(MONEY).alias("paid"),
        (billed - paid).cast(MONEY).alias("billed_minus_paid"),
    )


PAYMENT_PROFILE_SQL = """
WITH t AS (
  SELECT customer_id, COUNT(*) AS n, COUNT(CASE WHEN status = 'Paid' THEN 1 END) AS p FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC, transaction_id DESC) AS rn
    FROM ledger_txns WHERE customer_id IS NOT NULL) WHERE rn <= 50 GROUP BY 1),
b AS (
  SELECT customer_id, SUM(total_amount) AS billed, SUM(COALESCE(paid_amount, 0)) AS paid FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY bill_date DESC, bill_id DESC) AS rn
    FROM monthly_bills WHERE customer_id IS NOT NULL) WHERE rn <= 12 GROUP BY 1)
SELECT c.customer_id, CAST(COALESCE(t.n, 0) AS BIGINT) AS txn_count, CAST(COALESCE(t.p, 0) AS BIGINT) AS paid_count,
       CAST(CASE WHEN COALESCE(t.n, 0) = 0 THEN 0 ELSE ((t.p * 2000 + t.n) // (2 * t.n)) / 10 END AS DECIMAL(4,1)) AS success_rate,
       CAST(COALESCE(b.billed, 0) AS DECIMAL(18,2)) AS billed, CAST(COALESCE(b.paid, 0) AS DECIMAL(18,2)) AS paid,
       CAST(COALESCE(b.billed, 0) - COALESCE(b.paid, 0) AS DECIMAL(18,2)) AS billed_minus_paid
FROM customers c LEFT JOIN t ON t.customer_id = c.customer_id LEFT JOIN b ON b.customer_id = c.customer_id
"""


def history_line(cfg: Config = DEFAULT):
    """One digest line for a transaction."""
    def text(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    return F.concat(
        F.lit("Date: "), F.coalesce(F.date_format("transaction_date", "yyyy-MM-dd"), F.lit("")),
        F.lit(", Type: "), text("transaction_type"),
        F.lit(", Amount: "), money_text("total_amount", "western", cfg.currency_symbol),
        F.lit(", Status: "), text("status"),
    )


def history_digest(
    transactions: DataFrame, k: int = 20, cfg: Config = DEFAULT, ranked: DataFrame | None = None
) -> DataFrame:
    """``ranked`` may hold an existing ranking of at least the latest k."""
    top = (ranked if ranked is not None else ranked_transactions(transactions, k)).where(F.col("_rank") <= k)
    lines = top.select("customer_id", "_rank", history_line(cfg).alias("line"))
    return (
        lines.groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(F.struct("_rank", "line"))).alias("_l"))
        .select(
            "customer_id",
            F.size("_l").cast("int").alias("line_count"),
            F.array_join(F.transform("_l", lambda x: x["line"]), "\n").alias("digest"),
        )
    )


HISTORY_DIGEST_SQL = """
WITH r AS (
  SELECT customer_id, transaction_date, transaction_type, total_amount, status,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC, transaction_id DESC) AS rn
  FROM ledger_txns WHERE customer_id IS NOT NULL)
SELECT customer_id, CAST(COUNT(*) AS INTEGER) AS line_count,
       string_agg('Date: ' || COALESCE(strftime(transaction_date, '%Y-%m-%d'), '') || ', Type: ' || COALESCE(transaction_type, '')
                  || ', Amount: ₹' || CASE WHEN total_amount < 0 THEN '-' ELSE '' END
                  || format('{:,.2f}', abs(COALESCE(total_amount, 0))) || ', Status: ' || COALESCE(status, ''),
                  chr(10) ORDER BY rn) AS digest
FROM r WHERE rn <= $k GROUP BY 1
"""
