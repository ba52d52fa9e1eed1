"""How each day's manual changes moved the headline figures.

Every edited record is followed from one day of edits to the next. The difference
that a day makes to it is a signed change, and the changes added up to a day are what
separates that day's figures from those of the stored tables. So only edited records
are worked through, however many days there are, and the books are read once.

Edits take effect in ``seq`` order whatever day they were made on: among those made
up to a day, the one with the highest ``seq`` sets a field. A toggle counts from its
day until the first day that has an edit of the status with a higher ``seq``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from baaki.functions.dates import utc_date
from baaki.operators.balances import dashboard_kpis, zero
from baaki.operators.edits import BILL_EDITS, CUSTOMER_EDITS, EditTarget, after_toggles, checked_edits, parsed_value
from baaki.operators.ordering import group_scan
from baaki.sources.schemas import MONEY

FIGURES = ["total_customers", "total_unpaid", "overdue_count", "this_month_revenue"]
BILL_FIELDS = ["status", "due_amount", "due_date", "bill_date", "paid_amount"]


def _spans() -> dict[str, WindowSpec]:
    """A record's days of edits up to a day, with it and without it."""
    days = Window.partitionBy("_id").orderBy("day")
    return {name: days.rowsBetween(Window.unboundedPreceding, last) for name, last in (("now", Window.currentRow), ("was", -1))}


def _valid_edits(spec: EditTarget, table: DataFrame, edits: DataFrame) -> DataFrame:
    """The edits that are carried out, with the UTC ``day`` on which each was made."""
    made = edits.select("seq", utc_date(F.col("edited_at")).alias("day"))
    return checked_edits(spec, table, edits).where(F.col("reason").isNull()).drop("reason").join(made, "seq")


def _bill_changes(bills: DataFrame, edits: DataFrame, as_of: dt.date) -> DataFrame:
    """What each day's edits of a bill change in the figures."""
    latest = [F.max(F.when(F.col("field") == f, F.struct("seq", "new_value"))).alias(f) for f in BILL_FIELDS]
    days = _valid_edits(BILL_EDITS, bills, edits).where(F.col("field").isin(BILL_FIELDS)).groupBy("_id", "day").agg(*latest)
    values = [F.max(f).over(w)["new_value"].alias(f"{when}_{f}") for when, w in _spans().items() for f in BILL_FIELDS]
    rows = days.select("_id", "day", *values).join(bills.withColumnRenamed("bill_id", "_id"), "_id")
    month = F.trunc(F.lit(as_of), "month")

    def figures(when: str) -> list[Column]:
        status, due, due_date, bill_date, paid = (
            F.coalesce(parsed_value(BILL_EDITS, f, F.col(f"{when}_{f}")), F.col(f)) for f in BILL_FIELDS
        )
        unpaid = F.coalesce(status == "Unpaid", F.lit(False))
        return [
            F.when(unpaid, F.coalesce(due, zero())).otherwise(zero()),
            F.when(unpaid & (due_date < F.lit(as_of)), 1).otherwise(0),
            F.when(F.trunc(bill_date, "month") == month, F.coalesce(paid, zero())).otherwise(zero()),
        ]

    moved = [(now - was).alias(name) for now, was, name in zip(figures("now"), figures("was"), FIGURES[1:], strict=True)]
    return rows.select("day", F.lit(0).alias("total_customers"), *moved)


def _customer_changes(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """How many customers each day's status edits and toggles make active, less those that they make inactive."""
    sets = _valid_edits(CUSTOMER_EDITS, customers, edits).where(F.col("field") == "status")
    sets = sets.select("_id", "seq", "day", F.struct("seq", "new_value").alias("set"))
    toggles = edits.where((F.col("target") == "customers") & (F.col("action") == "toggle") & F.col("customer_id").isNotNull())
    toggles = toggles.select(F.col("customer_id").alias("_id"), "seq", utc_date(F.col("edited_at")).alias("day"))
    # The first day of a later edit is the largest negative day number met, coming from the highest seq.
    back = F.when(F.col("set").isNotNull(), -F.unix_date("day"))
    changes = sets.unionByName(toggles, allowMissingColumns=True).withColumn("back", back)
    scanned = group_scan(changes, ["_id"], [F.desc("seq")], maxes=["back"])
    ends = F.date_from_unix_date((-F.col("max_back")).cast("int"))
    counted = scanned.where(F.col("set").isNull() & (F.col("max_back").isNull() | (ends > F.col("day"))))
    starts = counted.select("_id", "day", F.lit(1).alias("toggles"))
    stops = counted.where(F.col("max_back").isNotNull()).select("_id", ends.alias("day"), F.lit(-1).alias("toggles"))
    days = starts.unionByName(stops).unionByName(sets.select("_id", "day", "set"), allowMissingColumns=True)
    days = days.groupBy("_id", "day").agg(F.max("set").alias("set"), F.sum("toggles").alias("toggles"))
    values = []
    for when, window in _spans().items():
        values.append(F.max("set").over(window)["new_value"].alias(f"{when}_set"))
        values.append(F.coalesce(F.sum("toggles").over(window), F.lit(0)).alias(f"{when}_toggles"))
    rows = days.select("_id", "day", *values).join(customers.select(F.col("customer_id").alias("_id"), "status"), "_id")

    def active(when: str) -> Column:
        status = after_toggles(F.coalesce(f"{when}_set", "status"), F.col(f"{when}_toggles"))
        return F.when(status == "Active", 1).otherwise(0)

    return rows.select("day", (active("now") - active("was")).alias("total_customers"))


def edit_impact(edits: DataFrame, customers: DataFrame, bills: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per day with edits: the headline figures once all edits up to then are made.

    Refused edits and edits of transactions change nothing, but their day has a row.
    """
    changes = _bill_changes(bills, edits, as_of).unionByName(_customer_changes(customers, edits), allowMissingColumns=True)
    daily = changes.groupBy("day").agg(*(F.sum(name).alias(name) for name in FIGURES))
    days = edits.select(utc_date(F.col("edited_at")).alias("day")).distinct().join(daily, "day", "left")
    # One row per calendar day, so a single ordered window holds them all.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moved = days.select(
        F.col("day").alias("edit_date"),
        F.coalesce("total_unpaid", zero()).cast(MONEY).alias("unpaid_change"),
        *(F.coalesce(F.sum(name).over(upto), F.lit(0)).alias(f"moved_{name}") for name in FIGURES),
    )
    stored = dashboard_kpis(customers, bills, as_of)
    total = {name: (F.col(name) + F.col(f"moved_{name}")).cast(stored.schema[name].dataType).alias(name) for name in FIGURES}
    return moved.crossJoin(F.broadcast(stored)).select(
        "edit_date", total["total_customers"], total["total_unpaid"], "unpaid_change", total["overdue_count"], total["this_month_revenue"]
    )
