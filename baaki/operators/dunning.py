"""Overdue bills, credit-limit breaches and the notices they trigger.

A bill is overdue when its status is exactly ``Unpaid`` and it was due before
the as-of day; a bill due on the day is not yet overdue. Notices respect a
quiet period: a bill or customer reminded fewer than ``quiet_days`` days ago is
skipped, and on day ``quiet_days`` the next notice goes out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baaki.config import DEFAULT, Config
from baaki.operators.balances import zero, effective_limit, unpaid_by_customer
from baaki.sources.schemas import MONEY

CREDIT_ALERT = "credit_limit_exceeded"
OVERDUE_NOTICE = "overdue_notice"


def overdue_only(bills: DataFrame, as_of: dt.date) -> DataFrame:
    """Bills with status exactly Unpaid and due before ``as_of``."""
    return bills.where((F.col("status") == "Unpaid") & (F.col("due_date") < F.lit(as_of)))


def overdue_bills(bills: DataFrame, customers: DataFrame, as_of: dt.date, with_reminder_date: bool = False) -> DataFrame:
    """Overdue bills of existing customers with contact details and days overdue."""
    b = overdue_only(bills, as_of).select(
        "bill_id", "customer_id", "bill_number", "due_amount", "due_date", "last_reminder_date"
    )
    c = customers.select("customer_id", "name", "email", "credit_limit")
    joined = b.join(c, "customer_id", "inner")
    cols = [
        "bill_id",
        "customer_id",
        "name",
        "email",
        "credit_limit",
        "bill_number",
        "due_amount",
        "due_date",
        F.datediff(F.lit(as_of), "due_date").alias("days_overdue"),
    ]
    if with_reminder_date:
        cols.append("last_reminder_date")
    return joined.select(*cols)


OVERDUE_BILLS_SQL = """
SELECT b.bill_id, b.customer_id, c.name, c.email, c.credit_limit, b.bill_number, b.due_amount, b.due_date,
       CAST(date_diff('day', b.due_date, $as_of) AS INTEGER) AS days_overdue
FROM monthly_bills b JOIN customers c ON c.customer_id = b.customer_id
WHERE b.status = 'Unpaid' AND b.due_date < $as_of
"""


def overdue_reminders(bills: DataFrame, customers: DataFrame, as_of: dt.date, cfg: Config = DEFAULT) -> DataFrame:
    """Overdue bills never reminded or last reminded ``quiet_days`` or more days ago."""
    due = overdue_bills(bills, customers, as_of, with_reminder_date=True)
    quiet_over = F.datediff(F.lit(as_of), "last_reminder_date") >= cfg.quiet_days
    return due.where(F.col("last_reminder_date").isNull() | quiet_over).drop("credit_limit")


OVERDUE_REMINDERS_SQL = """
SELECT b.bill_id, b.customer_id, c.name, c.email, b.bill_number, b.due_amount, b.due_date,
       CAST(date_diff('day', b.due_date, $as_of) AS INTEGER) AS days_overdue, b.last_reminder_date
FROM monthly_bills b JOIN customers c ON c.customer_id = b.customer_id
WHERE b.status = 'Unpaid' AND b.due_date < $as_of
  AND (b.last_reminder_date IS NULL OR date_diff('day', b.last_reminder_date, $as_of) >= 7)
"""


def credit_breaches(customers: DataFrame, bills: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Customers over their limit. The unpaid filter sits on the bill side of
    a left join, so a customer without bills and a negative limit qualifies."""
    joined = customers.select("customer_id", "name", "email", "credit_limit").join(
        unpaid_by_customer(bills), "customer_id", "left"
    )
    total_due = F.coalesce("outstanding", zero()).cast(MONEY)
    limit = effective_limit(cfg)
    return (
        joined.select("customer_id", "name", "email", limit.alias("credit_limit"), total_due.alias("total_due"))
        .where(F.col("total_due") > F.col("credit_limit"))
        .withColumn("exceeded_by", (F.col("total_due") - F.col("credit_limit")).cast(MONEY))
    )


CREDIT_BREACHES_SQL = """
WITH o AS (SELECT customer_id, SUM(due_amount) AS s FROM monthly_bills WHERE status = 'Unpaid' GROUP BY 1)
SELECT c.customer_id, c.name, c.email, CAST(COALESCE(c.credit_limit, 5000) AS DECIMAL(18,2)) AS credit_limit,
       CAST(COALESCE(o.s, 0) AS DECIMAL(18,2)) AS total_due,
       CAST(COALESCE(o.s, 0) - COALESCE(c.credit_limit, 5000) AS DECIMAL(18,2)) AS exceeded_by
FROM customers c LEFT JOIN o ON o.customer_id = c.customer_id
WHERE COALESCE(o.s, 0) > COALESCE(c.credit_limit, 5000)
"""


def last_credit_alert(log: DataFrame) -> DataFrame:
    """Latest credit-limit alert date per customer, whatever the log status."""
    return (
        log.where((F.col("email_type") == CREDIT_ALERT) & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("sent_date").alias("last_sent_date"))
    )


LAST_CREDIT_ALERT_SQL = """
SELECT customer_id, MAX(sent_date) AS last_sent_date FROM email_log
WHERE email_type = 'credit_limit_exceeded' AND customer_id IS NOT NULL GROUP BY 1
"""


def credit_alerts(
    customers: DataFrame, bills: DataFrame, log: DataFrame, as_of: dt.date, cfg: Config = DEFAULT
) -> DataFrame:
    """Breaches whose latest alert is missing or ``quiet_days`` or more days old."""
    breaches = credit_breaches(customers, bills, cfg)
    last = last_credit_alert(log).withColumnRenamed("last_sent_date", "last_alert_date")
    joined = breaches.join(last, "customer_id", "left")
    due = F.col("last_alert_date").isNull() | (F.col("last_alert_date") <= F.lit(as_of - dt.timedelta(days=cfg.quiet_days)))
    return joined.where(due).select(
        "customer_id", "email", "credit_limit", "total_due", "exceeded_by", "last_alert_date"
    )


CREDIT_ALERTS_SQL = """
WITH o AS (SELECT customer_id, SUM(due_amount) AS s FROM monthly_bills WHERE status = 'Unpaid' GROUP BY 1),
l AS (SELECT customer_id, MAX(sent_date) AS d FROM email_log WHERE email_type = 'credit_limit_exceeded' GROUP BY 1)
SELECT c.customer_id, c.email, CAST(COALESCE(c.credit_limit, 5000) AS DECIMAL(18,2)) AS credit_limit,
       CAST(COALESCE(o.s, 0) AS DECIMAL(18,2)) AS total_due,
       CAST(COALESCE(o.s, 0) - COALESCE(c.credit_limit, 5000) AS DECIMAL(18,2)) AS exceeded_by,
       l.d AS last_alert_date
FROM customers c LEFT JOIN o ON o.customer_id = c.customer_id LEFT JOIN l ON l.customer_id = c.customer_id
WHERE COALESCE(o.s, 0) > COALESCE(c.credit_limit, 5000)
  AND (l.d IS NULL OR l.d <= $as_of - INTERVAL 7 DAY)
"""


def collection_summary(bills: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Per existing customer with overdue bills: total, count and oldest age in days."""
    per_customer = (
        overdue_only(bills, as_of)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("due_amount").cast(MONEY).alias("total_overdue"),
            F.count(F.lit(1)).alias("overdue_bills"),
            F.min("due_date").alias("_oldest"),
        )
    )
    known = per_customer.join(customers.select("customer_id"), "customer_id", "left_semi")
    return known.select(
        "customer_id",
        "total_overdue",
        F.col("overdue_bills").cast("long"),
        F.datediff(F.lit(as_of), "_oldest").alias("oldest_days"),
    )


COLLECTION_SUMMARY_SQL = """
SELECT b.customer_id, CAST(SUM(b.due_amount) AS DECIMAL(18,2)) AS total_overdue,
       COUNT(*) AS overdue_bills, CAST(date_diff('day', MIN(b.due_date), $as_of) AS INTEGER) AS oldest_days
FROM monthly_bills b
WHERE b.status = 'Unpaid' AND b.due_date < $as_of
  AND b.customer_id IN (SELECT customer_id FROM customers)
GROUP BY 1
"""


AGE_BUCKETS = (("1-7", 1, 7), ("8-15", 8, 15), ("16-30", 16, 30), ("31+", 31, None))


def age_bucket(days):
    """The age bucket label of a number of days overdue."""
    expr = None
    for label, lo, hi in AGE_BUCKETS:
        cond = days >= lo if hi is None else days.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def overdue_aging(bills: DataFrame, as_of: dt.date) -> DataFrame:
    """Overdue count and amount per customer and age bucket."""
    days = F.datediff(F.lit(as_of), "due_date")
    return (
        overdue_only(bills, as_of)
        .where(F.col("customer_id").isNotNull())
        .withColumn("bucket", age_bucket(days))
        .groupBy("customer_id", "bucket")
        .agg(F.count(F.lit(1)).alias("bill_count"), F.sum("due_amount").cast(MONEY).alias("amount"))
    )


OVERDUE_AGING_SQL = """
SELECT customer_id,
       CASE WHEN d <= 7 THEN '1-7' WHEN d <= 15 THEN '8-15' WHEN d <= 30 THEN '16-30' ELSE '31+' END AS bucket,
       COUNT(*) AS bill_count, CAST(SUM(due_amount) AS DECIMAL(18,2)) AS amount
FROM (SELECT customer_id, due_amount, date_diff('day', due_date, $as_of) AS d FROM monthly_bills
      WHERE status = 'Unpaid' AND customer_id IS NOT NULL AND due_date < $as_of)
GROUP BY 1, 2
"""


def notification_history(log: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer and notice type: count, first and last date, and the name."""
    per = (
        log.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "email_type")
        .agg(
            F.count(F.lit(1)).alias("notice_count"),
            F.min("sent_date").alias("first_sent"),
            F.max("sent_date").alias("last_sent"),
        )
    )
    names = customers.select("customer_id", "name")
    return per.join(names, "customer_id", "left").select(
        "customer_id", "email_type", "name", "notice_count", "first_sent", "last_sent"
    )


NOTIFICATION_HISTORY_SQL = """
WITH p AS (SELECT customer_id, email_type, COUNT(*) AS notice_count, MIN(sent_date) AS first_sent,
                  MAX(sent_date) AS last_sent
           FROM email_log WHERE customer_id IS NOT NULL GROUP BY 1, 2)
SELECT p.customer_id, p.email_type, c.name, p.notice_count, p.first_sent, p.last_sent
FROM p LEFT JOIN customers c ON c.customer_id = p.customer_id
"""


def mark_reminded(bills: DataFrame, reminders: DataFrame, as_of: dt.date) -> DataFrame:
    """The next bills table: reminded bills get ``last_reminder_date`` =
    as_of and one more reminder (a null count counts as 0)."""
    hit = reminders.select("bill_id").distinct().withColumn("_hit", F.lit(True))
    joined = bills.join(hit, "bill_id", "left")
    reminded = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.withColumn(
        "last_reminder_date", F.when(reminded, F.lit(as_of)).otherwise(F.col("last_reminder_date"))
    ).withColumn(
        "reminder_count",
        F.when(reminded, F.coalesce("reminder_count", F.lit(0)) + 1).otherwise(F.col("reminder_count")).cast("int"),
    ).select(*bills.columns)


def notification_log_rows(
    reminders: DataFrame, alerts: DataFrame, as_of: dt.date, base_log_id: DataFrame | None = None, symbol: str = "₹"
) -> DataFrame:
    """One ``sent`` log row per notice: ``Overdue by {n} days`` for each
    reminded bill and ``Exceeded by {money}`` for each credit alert. Log
    ids continue from ``base_log_id`` (one row, column ``base``) in
    (type, entity) order."""
    from baaki.functions.money import money_text
    from baaki.operators.ordering import global_position

    rows = reminders.select(
        "customer_id",
        F.lit(OVERDUE_NOTICE).alias("email_type"),
        F.concat(F.lit("Overdue by "), F.col("days_overdue").cast("string"), F.lit(" days")).alias("message"),
        F.col("bill_id").alias("_entity"),
    ).unionByName(
        alerts.select(
            "customer_id",
            F.lit(CREDIT_ALERT).alias("email_type"),
            F.concat(F.lit("Exceeded by "), money_text("exceeded_by", "western", symbol)).alias("message"),
            F.col("customer_id").alias("_entity"),
        )
    )
    numbered = global_position(rows, [F.asc("email_type"), F.asc("_entity")], name="_n")
    base = base_log_id if base_log_id is not None else numbered.sparkSession.range(1).select(F.lit(0).alias("base"))
    return numbered.crossJoin(F.broadcast(base)).select(
        (F.col("base") + F.col("_n")).cast("long").alias("log_id"),
        "customer_id",
        "email_type",
        F.lit(as_of).alias("sent_date"),
        F.lit("sent").alias("status"),
        "message",
    )
