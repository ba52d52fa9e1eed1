"""Totals of a sweep against the notices that it sends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from baaki.operators.sweep_totals import notification_sweep_totals
from baaki.sources.ledger import load_ledger
from baaki.streaming.sweep import NotificationSweep
from tests.helpers import bag


def test_totals_equal_the_notices_of_uneven_dates(spark, small_root, work_dir):
    L = load_ledger(spark, small_root)
    days = [dt.date(2025, 4, 1) + dt.timedelta(days=n) for n in (0, 3, 8, 10)]
    sweep = NotificationSweep(L.bills, L.customers, L.email_log, work_dir)
    for step, day in enumerate(days):
        sweep.tick(spark, day, step)
    overdue = F.col("notice_kind") == "overdue"
    expected = sweep.notices(spark).groupBy("as_of").agg(
        F.count(F.when(overdue, 1)), F.coalesce(F.sum(F.when(overdue, F.col("amount"))), F.lit(0)).cast("decimal(18,2)"),
        F.count(F.when(~overdue, 1)), F.coalesce(F.sum(F.when(~overdue, F.col("amount"))), F.lit(0)).cast("decimal(18,2)"),
    )
    found = notification_sweep_totals([*days[::-1], days[0]], L.customers, L.bills, L.email_log)
    assert found.count() == 4
    assert bag(found.where("overdue_notices + credit_alerts > 0").collect()) == bag(expected.collect())
