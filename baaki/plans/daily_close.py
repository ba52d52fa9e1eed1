"""The daily close: post the day's feed, bill the closed month, send the
notices due and refresh the dashboard, in that order.

Each step is one of the rerunnable jobs, so running the close twice for a
day changes nothing the second time. Returns one row per step with the
number of rows it produced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baaki.config import DEFAULT, Config
from baaki.plans import jobs, month_end


def previous_month(as_of: dt.date) -> str:
    """The yyyy-MM month before the month of ``as_of``."""
    return (as_of.replace(day=1) - dt.timedelta(days=1)).strftime("%Y-%m")


def daily_close_run(spark: SparkSession, warehouse: str, as_of: dt.date, cfg: Config = DEFAULT) -> DataFrame:
    """Run the daily close for ``as_of`` on a warehouse; one row per step with its count."""
    counts: list[tuple[str, int]] = []

    entries = jobs.run_feed_intake(spark, warehouse, as_of, cfg)
    posted = entries.agg(
        F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("p"), F.count(F.col("reject_reason")).alias("r")
    ).first()
    counts += [("posted_entries", posted["p"]), ("quarantined_entries", posted["r"])]

    month = previous_month(as_of)
    new_bills = jobs.run_monthly_billing(spark, warehouse, month, as_of, cfg)
    counts.append((f"bills_for_{month}", new_bills.count()))

    sent = month_end.send_notices(spark, warehouse, as_of, cfg).groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    by_kind = {r["kind"]: r["n"] for r in sent.collect()}
    counts += [("overdue_notices", by_kind.get("overdue_notice", 0)), ("credit_alerts", by_kind.get("credit_alert", 0))]

    jobs.refresh_dashboard(spark, warehouse, as_of)
    counts.append(("dashboard_rows", 1))
    return spark.createDataFrame(
        [(as_of, step_name, int(n)) for step_name, n in counts], "as_of date, step string, rows long"
    )
