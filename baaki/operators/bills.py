"""Bill listings, display status and the reminder plan around due dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baaki.config import DEFAULT, Config
from baaki.operators.ordering import global_position


def bill_register(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Every bill of a known customer with name and e-mail, newest first."""
    joined = bills.join(
        customers.select("customer_id", F.col("name").alias("customer_name"), "email"), "customer_id", "inner"
    )
    ranked = global_position(joined, [F.desc_nulls_last("bill_date"), F.desc("bill_id")])
    return ranked.select(
        "position", "bill_id", "bill_number", "bill_month", "customer_id", "customer_name", "email",
        "total_amount", "due_amount", "bill_date", "due_date", "status",
    )


BILL_REGISTER_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY b.bill_date DESC, b.bill_id DESC) AS position,
       b.bill_id, b.bill_number, b.bill_month, b.customer_id, c.name AS customer_name, c.email,
       b.total_amount, b.due_amount, b.bill_date, b.due_date, b.status
FROM monthly_bills b JOIN customers c ON c.customer_id = b.customer_id
"""


def display_status(as_of: dt.date):
    """Paid, Overdue or Unpaid for display on ``as_of``."""
    return (
        F.when(F.col("status") == "Paid", "Paid")
        .when(F.col("due_date") < F.lit(as_of), "Overdue")
        .otherwise("Unpaid")
    )


def bill_display_status(bills: DataFrame, as_of: dt.date) -> DataFrame:
    """Each bill with its display status."""
    return bills.select("bill_id", "status", display_status(as_of).alias("display_status"))


BILL_DISPLAY_STATUS_SQL = """
SELECT bill_id, status,
       CASE WHEN status = 'Paid' THEN 'Paid' WHEN due_date < $as_of THEN 'Overdue' ELSE 'Unpaid' END AS display_status
FROM monthly_bills
"""


def bill_history(bills: DataFrame) -> DataFrame:
    """Each customer's bills, newest first. A customer has one bill per
    billed month, so a window per customer stays small."""
    w = Window.partitionBy("customer_id").orderBy(F.desc_nulls_last("bill_date"), F.desc("bill_id"))
    return bills.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.row_number().over(w).cast("int").alias("position"),
        "bill_id", "bill_number", "bill_month", "total_amount", "paid_amount", "due_amount", "bill_date", "status",
    )


BILL_HISTORY_SQL = """
SELECT customer_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY bill_date DESC, bill_id DESC) AS INTEGER) AS position,
       bill_id, bill_number, bill_month, total_amount, paid_amount, due_amount, bill_date, status
FROM monthly_bills WHERE customer_id IS NOT NULL
"""


def next_open_day(holidays: DataFrame) -> DataFrame:
    """``holiday_date -> open_date``: the first later day that is no holiday.

    Consecutive holidays form a run (a date minus its rank is constant along
    a run); every holiday of a run opens on the day after the run's last
    day. The window ranks the holiday calendar itself, a fixed table of at
    most a few hundred days per year.
    """
    h = holidays.select(F.col("holiday_date")).where(F.col("holiday_date").isNotNull()).distinct()
    ranked = h.withColumn("_rank", F.row_number().over(Window.orderBy("holiday_date")))
    runs = ranked.withColumn("_run", F.date_sub("holiday_date", F.col("_rank")))
    last = F.max("holiday_date").over(Window.partitionBy("_run"))
    return runs.select("holiday_date", F.date_add(last, 1).alias("open_date"))


def build_reminder_schedule(bills: DataFrame, holidays: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Five pending reminders per unpaid bill, moved off holidays."""
    ladder = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(o).alias("o")) for t, o in cfg.reminder_ladder])
    planned = (
        bills.where(F.col("status") == "Unpaid")
        .select("bill_id", "due_date", F.explode(ladder).alias("step"))
        .select(
            "bill_id",
            F.col("step.t").alias("reminder_type"),
            F.date_add("due_date", F.col("step.o")).alias("planned"),
        )
    )
    # The calendar is a fixed, small table; broadcasting it avoids shuffling
    # the planned reminders, which grow with the bills.
    moves = F.broadcast(next_open_day(holidays))
    moved = planned.join(moves, planned["planned"] == moves["holiday_date"], "left")
    return moved.select(
        "bill_id",
        "reminder_type",
        F.coalesce("open_date", "planned").alias("reminder_date"),
        F.lit("pending").alias("status"),
        F.lit(None).cast("date").alias("sent_date"),
    )


BUILD_REMINDER_SCHEDULE_SQL = """
WITH h AS (SELECT DISTINCT holiday_date AS d FROM holidays WHERE holiday_date IS NOT NULL),
e AS (SELECT CAST(d + 1 AS DATE) AS o FROM h WHERE CAST(d + 1 AS DATE) NOT IN (SELECT d FROM h)),
nx AS (SELECT h.d, MIN(e.o) AS o FROM h JOIN e ON e.o > h.d GROUP BY 1),
p AS (SELECT b.bill_id, v.t, CAST(b.due_date + v.off AS DATE) AS pd
      FROM monthly_bills b,
           (VALUES ('friendly', -3), ('due_today', 0), ('first_overdue', 7), ('second_overdue', 15), ('final', 30)) v(t, off)
      WHERE b.status = 'Unpaid')
SELECT p.bill_id, p.t AS reminder_type, COALESCE(nx.o, p.pd) AS reminder_date, 'pending' AS status,
       CAST(NULL AS DATE) AS sent_date
FROM p LEFT JOIN nx ON nx.d = p.pd
"""


def reminders_due(
    bills: DataFrame, customers: DataFrame, holidays: DataFrame, as_of: dt.date, cfg: Config = DEFAULT
) -> DataFrame:
    """The planned reminders falling on ``as_of``: which unpaid bill gets
    which step of the reminder ladder today, with the customer's contact.
    Bills of unknown customers are left out."""
    plan = build_reminder_schedule(bills, holidays, cfg).where(F.col("reminder_date") == F.lit(as_of))
    b = bills.select("bill_id", "customer_id", "bill_number", "due_amount", "due_date")
    c = customers.select("customer_id", "name", "email", "reminder_preference")
    return plan.join(b, "bill_id").join(c, "customer_id").select(
        "bill_id", "customer_id", "name", "email", "reminder_preference", "bill_number", "reminder_type",
        "reminder_date", "due_date", "due_amount",
    )


REMINDERS_DUE_SQL = (
    "WITH s AS ("
    + BUILD_REMINDER_SCHEDULE_SQL
    + """)
SELECT s.bill_id, b.customer_id, c.name, c.email, c.reminder_preference, b.bill_number, s.reminder_type,
       s.reminder_date, b.due_date, b.due_amount
FROM s JOIN monthly_bills b ON b.bill_id = s.bill_id JOIN customers c ON c.customer_id = b.customer_id
WHERE s.reminder_date = $as_of
"""
)
