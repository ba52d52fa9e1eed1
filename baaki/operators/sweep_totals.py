"""What a notification sweep sends at each of its dates, counted without running it.

After a notice, a bill or customer is quiet until the first tick a week later. That
jump is the same for all, so it is enough to find at which tick each gets its first
notice, and to hand the sums of every tick on along the jumps.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baaki.config import DEFAULT, Config
from baaki.operators import dunning
from baaki.sources.schemas import MONEY


def _sums(rows: DataFrame, earliest: Column, amount: str, ticks: list[dt.date], quiet_days: int) -> list[tuple[int, Decimal]]:
    """Number and amount of the notices at each tick, for rows that are due from the day ``earliest`` on."""
    if not ticks:
        return []
    places = F.array(*(F.struct(F.lit(day).alias("day"), F.lit(at).alias("at")) for at, day in enumerate(ticks)))
    first = F.get(F.filter(places, lambda tick: tick["day"] >= earliest), F.lit(0))["at"]
    found = rows.select(first.alias("at"), F.col(amount).alias("amount")).where(F.col("at").isNotNull())
    sums = [(0, Decimal(0))] * len(ticks)
    for row in found.groupBy("at").agg(F.count("*").alias("n"), F.sum("amount").alias("amount")).collect():
        sums[row["at"]] = row.n, row.amount or Decimal(0)
    for at, day in enumerate(ticks):
        later = next((n for n, other in enumerate(ticks) if (other - day).days >= quiet_days), None)
        if later is not None:
            sums[later] = sums[later][0] + sums[at][0], sums[later][1] + sums[at][1]
    return sums


def notification_sweep_totals(
    ticks: list[dt.date], customers: DataFrame, bills: DataFrame, log: DataFrame, cfg: Config = DEFAULT
) -> DataFrame:
    """Per tick date: overdue notices and credit alerts, and their amounts; repeated dates count once."""
    days, quiet = sorted(set(ticks)), cfg.quiet_days
    unpaid = bills.where((F.col("status") == "Unpaid") & F.col("due_date").isNotNull())
    unpaid = unpaid.join(customers.select("customer_id"), "customer_id", "left_semi")
    due = F.greatest(F.date_add("due_date", 1), F.date_add("last_reminder_date", quiet))
    overdue = _sums(unpaid, due, "due_amount", days, quiet)
    last = dunning.last_credit_alert(log).select("customer_id", F.col("last_sent_date").alias("alerted"))
    breaches = dunning.credit_breaches(customers, bills, cfg).select("customer_id", "exceeded_by").join(last, "customer_id", "left")
    again = F.coalesce(F.date_add("alerted", quiet), F.lit(dt.date(1900, 1, 1)))
    credit = _sums(breaches, again, "exceeded_by", days, quiet)
    rows = [(day, *a, *b) for day, a, b in zip(days, overdue, credit, strict=True)]
    found = customers.sparkSession.createDataFrame(
        rows, "as_of date, overdue_notices long, overdue_amount decimal(38,2), credit_alerts long, credit_amount decimal(38,2)"
    )
    return found.withColumns({name: F.col(name).cast(MONEY) for name in ("overdue_amount", "credit_amount")})
