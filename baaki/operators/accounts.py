"""Pages and reminders for chosen accounts, credit history and the cash forecast.

Where a job is for chosen customers, their ids select the rows of every table
before anything is sorted or summed, so its cost follows the choice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baaki.config import DEFAULT, Config
from baaki.functions.money import money_text
from baaki.operators import balances
from baaki.operators.messages import REMINDER_SUBJECT
from baaki.operators.ordering import group_scan
from baaki.operators.settlement import DAYS_TO_PAY_SQL
from baaki.sources.schemas import MONEY

ENTRY = ("entry_id", "entry_date", "label", "total_amount", "due_date", "status")


def customer_page(chosen: DataFrame, customers: DataFrame, transactions: DataFrame, bills: DataFrame) -> DataFrame:
    """Transactions and bills of the customers in ``chosen``, numbered newest
    first within each section, with the account's totals on every row.

    A customer without either has one row of section ``none``. One customer may
    hold most of the rows, so they are numbered by a range-partitioned scan.
    """
    ids = chosen.select("customer_id").distinct()
    who = customers.join(ids, "customer_id", "left_semi")
    own_bills = bills.join(ids, "customer_id", "left_semi")

    def section(rows: DataFrame, name: str, entry_id: str, date: str, label: str) -> DataFrame:
        return rows.select(
            "customer_id", F.lit(name).alias("section"), F.col(entry_id).alias("entry_id"),
            F.col(date).alias("entry_date"), F.col(label).alias("label"), "total_amount", "due_date", "status",
        )

    own_transactions = transactions.join(ids, "customer_id", "left_semi")
    entries = section(own_transactions, "transaction", "transaction_id", "transaction_date", "transaction_type")
    entries = entries.unionByName(section(own_bills, "bill", "bill_id", "bill_date", "bill_number"))
    newest_first = [F.desc_nulls_last("entry_date"), F.desc("entry_id")]
    numbered = group_scan(entries, ["customer_id", "section"], newest_first)
    head = who.select("customer_id", "name").join(balances.account_summary(who, own_bills), "customer_id")
    return head.join(numbered, "customer_id", "left").select(
        "customer_id",
        "name",
        F.coalesce("section", F.lit("none")).alias("section"),
        F.coalesce("position", F.lit(0)).cast("long").alias("position"),
        *ENTRY,
        "total_billed",
        "total_paid",
        "total_outstanding",
    )


CUSTOMER_PAGE_SQL = """
WITH e AS (
  SELECT customer_id, 'transaction' AS section, transaction_id AS entry_id, transaction_date AS entry_date,
         transaction_type AS label, total_amount, due_date, status FROM ledger_txns
  UNION ALL
  SELECT customer_id, 'bill', bill_id, bill_date, bill_number, total_amount, due_date, status FROM monthly_bills),
n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id, section ORDER BY entry_date DESC NULLS LAST, entry_id DESC) AS position
      FROM e),
t AS (SELECT customer_id, SUM(total_amount) AS billed, SUM(COALESCE(paid_amount, 0)) AS paid,
             SUM(due_amount) FILTER (WHERE status = 'Unpaid') AS owed
      FROM monthly_bills GROUP BY 1)
SELECT c.customer_id, c.name, COALESCE(n.section, 'none') AS section, CAST(COALESCE(n.position, 0) AS BIGINT) AS position,
       n.entry_id, n.entry_date, n.label, n.total_amount, n.due_date, n.status,
       CAST(COALESCE(t.billed, 0) AS DECIMAL(18,2)) AS total_billed, CAST(COALESCE(t.paid, 0) AS DECIMAL(18,2)) AS total_paid,
       CAST(COALESCE(t.owed, 0) AS DECIMAL(18,2)) AS total_outstanding
FROM customers c LEFT JOIN n ON n.customer_id = c.customer_id LEFT JOIN t ON t.customer_id = c.customer_id
"""


def selected_payment_reminders(
    chosen: DataFrame, customers: DataFrame, bills: DataFrame, template: str, cfg: Config = DEFAULT
) -> DataFrame:
    """What becomes of a reminder for each chosen customer: ``queued`` with its
    message, ``owes_nothing``, or ``unknown_customer``."""
    ids = chosen.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    owed = balances.unpaid_by_customer(bills.join(ids, "customer_id", "left_semi"))
    known = customers.select("customer_id", "name", "email", F.lit(True).alias("known"))
    rows = ids.join(known, "customer_id", "left").join(owed, "customer_id", "left")
    rows = rows.withColumn("outstanding", F.when(F.col("known"), F.coalesce("outstanding", balances.zero())).cast(MONEY))
    queued = F.col("outstanding") > 0
    outcome = F.when(F.col("known").isNull(), "unknown_customer").when(queued, "queued").otherwise("owes_nothing")
    named = F.replace(F.lit(template), F.lit("[Customer Name]"), F.coalesce("name", F.lit("")))
    body = F.replace(named, F.lit("[Amount]"), money_text("outstanding", "plain", cfg.currency_symbol))
    return rows.select(
        "customer_id",
        outcome.alias("outcome"),
        "outstanding",
        F.when(queued, F.col("email")).alias("recipient"),
        F.when(queued, REMINDER_SUBJECT).alias("subject"),
        F.when(queued, body).alias("body"),
    )


SELECTED_PAYMENT_REMINDERS_SQL = """
WITH i AS (SELECT customer_id FROM customers UNION SELECT customer_id FROM monthly_bills WHERE customer_id IS NOT NULL),
o AS (SELECT customer_id, SUM(due_amount) AS s FROM monthly_bills WHERE status = 'Unpaid' GROUP BY 1),
r AS (SELECT i.customer_id, c.name, c.email, c.customer_id IS NOT NULL AS known,
             CASE WHEN c.customer_id IS NOT NULL THEN CAST(COALESCE(o.s, 0) AS DECIMAL(18,2)) END AS outstanding
      FROM i LEFT JOIN customers c ON c.customer_id = i.customer_id LEFT JOIN o ON o.customer_id = i.customer_id)
SELECT customer_id, CASE WHEN NOT known THEN 'unknown_customer' WHEN outstanding > 0 THEN 'queued' ELSE 'owes_nothing' END AS outcome,
       outstanding, CASE WHEN outstanding > 0 THEN email END AS recipient,
       CASE WHEN outstanding > 0 THEN 'Payment Reminder - Outstanding Balance' END AS subject,
       CASE WHEN outstanding > 0
            THEN replace(replace($template, '[Customer Name]', name), '[Amount]', '₹' || CAST(outstanding AS VARCHAR)) END AS body
FROM r
"""


def credit_limit_episodes(
    customers: DataFrame, bills: DataFrame, transactions: DataFrame, cfg: Config = DEFAULT
) -> DataFrame:
    """Every unbroken run of days on which a customer owed more than its limit.

    The balance is what was billed less what was paid up to the end of a day.
    Rows are first summed to one per customer and day, so the window of a
    customer is bounded by the calendar. A run that still lasts has no end.
    """
    paid = transactions.where(F.col("transaction_type") == "Payment")
    moves = bills.select("customer_id", F.col("bill_date").alias("day"), F.col("total_amount").alias("change")).unionAll(
        paid.select("customer_id", "transaction_date", -F.col("amount"))
    )
    moves = moves.where(F.col("customer_id").isNotNull() & F.col("day").isNotNull())
    daily = moves.groupBy("customer_id", "day").agg(F.coalesce(F.sum("change"), F.lit(0)).alias("change"))
    limits = customers.select("customer_id", balances.effective_limit(cfg).alias("limit"))

    by_day = Window.partitionBy("customer_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = daily.join(limits, "customer_id").select(
        "customer_id", "day", "limit", F.sum("change").over(so_far).alias("balance"), F.lead("day").over(by_day).alias("next_day")
    )
    # Days within the limit so far: the same number for all days of one run above it.
    within = F.count(F.when(F.col("balance") <= F.col("limit"), 1)).over(so_far)
    runs = days.withColumn("run", within).where(F.col("balance") > F.col("limit")).groupBy("customer_id", "run")
    found = runs.agg(
        F.min("day").alias("start_date"),
        F.date_sub(F.max_by("next_day", "day"), 1).alias("end_date"),
        F.max("balance").cast(MONEY).alias("peak_balance"),
    )
    length = F.datediff("end_date", "start_date") + 1
    return found.select("customer_id", "start_date", "end_date", length.alias("days"), "peak_balance")


CREDIT_LIMIT_EPISODES_SQL = """
WITH m AS (
  SELECT customer_id, bill_date AS d, total_amount AS a FROM monthly_bills
  UNION ALL SELECT customer_id, transaction_date, -amount FROM ledger_txns WHERE transaction_type = 'Payment'),
days AS (SELECT DISTINCT m.customer_id, m.d, COALESCE(c.credit_limit, 5000) AS lim FROM m JOIN customers c USING (customer_id)),
b AS (SELECT days.*, (SELECT SUM(m.a) FROM m WHERE m.customer_id = days.customer_id AND m.d <= days.d) AS bal FROM days),
calm AS (SELECT customer_id, d FROM b WHERE bal <= lim),
e AS (SELECT b.*, (SELECT MIN(calm.d) FROM calm WHERE calm.customer_id = b.customer_id AND calm.d > b.d) AS stop
      FROM b WHERE bal > lim)
SELECT customer_id, MIN(d) AS start_date, CAST(stop - 1 AS DATE) AS end_date,
       CAST(date_diff('day', MIN(d), stop) AS INTEGER) AS days, CAST(MAX(bal) AS DECIMAL(18,2)) AS peak_balance
FROM e GROUP BY customer_id, stop
"""


def collections_forecast(bills: DataFrame, payment_days: DataFrame, as_of: dt.date) -> DataFrame:
    """Money owed on open bills by the week in which it is likely to come in.

    ``payment_days`` has ``avg_days``, the days each customer usually takes from
    bill to settlement; bills of others are expected when due. ``late`` marks
    money that should have come before ``as_of``.
    """
    unpaid = bills.where(F.col("status") == "Unpaid").select("customer_id", "bill_date", "due_date", "due_amount")
    usual = payment_days.select("customer_id", F.floor(F.col("avg_days") + 0.5).cast("int").alias("usual_days"))
    expected = F.coalesce(F.date_add("bill_date", F.col("usual_days")), F.col("due_date"))
    dated = unpaid.join(usual, "customer_id", "left").withColumn("expected", expected)
    return dated.groupBy(
        F.date_trunc("week", "expected").cast("date").alias("week_start"), (F.col("expected") < F.lit(as_of)).alias("late")
    ).agg(F.count("*").alias("bills"), F.sum("due_amount").cast(MONEY).alias("expected_amount"))


COLLECTIONS_FORECAST_SQL = (
    "WITH p AS (" + DAYS_TO_PAY_SQL + """),
x AS (SELECT COALESCE(b.bill_date + CAST(floor(p.avg_days + 0.5) AS INTEGER), b.due_date) AS d, b.due_amount
      FROM monthly_bills b LEFT JOIN p ON p.customer_id = b.customer_id WHERE b.status = 'Unpaid')
SELECT CAST(date_trunc('week', d) AS DATE) AS week_start, d < $as_of AS late, COUNT(*) AS bills,
       CAST(SUM(due_amount) AS DECIMAL(18,2)) AS expected_amount
FROM x GROUP BY 1, 2
"""
)
