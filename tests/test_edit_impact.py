"""The figures after each day's edits, against applying the edits up to that day to the whole tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from baaki.operators import balances, edits
from baaki.operators.edit_impact import edit_impact
from baaki.sources.ledger import load_ledger
from tests.builders import bill, customer, table


def applied(changes, customers, bills, as_of):
    """Headline figures with all of ``changes`` carried out."""
    status = edits.status_in_turn(customers, changes)
    return tuple(balances.dashboard_kpis(status, edits.apply_bill_edits(bills, changes)[0], as_of).first())


def test_days_equal_the_edited_tables(spark):
    """Edits of four days, not made in ``seq`` order, with unknown ids and values that are refused."""
    rng, as_of = random.Random(5), dt.date(2024, 6, 10)
    customers = table(spark, "customers", [customer(i, status=s) for i, s in enumerate(["Active", "Inactive", None, "Suspended"])])
    bills = [bill(i, 1, due_amount=100 + i, paid_amount=None if i % 2 else 7, bill_date=f"2024-0{5 + i % 2}-03") for i in range(4)]
    bills = table(spark, "bills", [*bills, bill(9, None, status=None, due_date=None)])
    values = {
        "status": ["Unpaid", "Paid", ""], "due_amount": ["5", "60.5", "abc", None], "due_date": ["2024-06-09", "2024-07-01", "soon"],
        "bill_date": ["2024-06-30", "2024-04-01"], "paid_amount": ["11.25", "0"], "bill_number": ["INV1"],
    }
    rows = []
    for seq in range(160):
        row = {"seq": seq, "edited_at": dt.datetime(2024, 6, rng.randint(1, 4), rng.randint(0, 23), tzinfo=dt.timezone.utc)}
        field = rng.choice(list(values))
        if seq % 2:
            row |= {"target": "monthly_bills", "action": "set", "bill_id": rng.choice([0, 1, 2, 3, 9, 77]), "field": field}
            row["new_value"] = rng.choice(values[field])
        elif seq % 16:
            row |= {"target": "customers", "action": "toggle", "customer_id": rng.choice([0, 1, 2, 3, 77, None])}
        else:
            row |= {"target": "customers", "action": "set", "customer_id": rng.randint(0, 3), "field": "Status"}
            row["new_value"] = rng.choice(["Active", "Inactive", "Suspended"])
        rows.append(row)
    rows.append({"seq": 500, "target": "transactions", "action": "set", "edited_at": dt.datetime(2024, 6, 8, tzinfo=dt.timezone.utc)})
    changes = table(spark, "ledger_edits", rows).cache()
    found = edit_impact(changes, customers, bills, as_of).orderBy("edit_date").collect()
    assert [r.edit_date.day for r in found] == [1, 2, 3, 4, 8]
    before = applied(changes.limit(0), customers, bills, as_of)
    for row in found:
        upto = changes.where(F.to_date("edited_at") <= F.lit(row.edit_date))
        expected = applied(upto, customers, bills, as_of)
        assert (row.total_customers, row.total_unpaid, row.overdue_count, row.this_month_revenue) == expected
        assert row.unpaid_change == expected[1] - before[1]
        before = expected
    assert edit_impact(changes.limit(0), customers, bills, as_of).count() == 0


@pytest.mark.parametrize("root", ["small_root", "odd_root"])
def test_last_day_equals_all_edits(spark, request, root):
    L = load_ledger(spark, request.getfixturevalue(root))
    last = edit_impact(L.ledger_edits, L.customers, L.bills, L.close_date).orderBy(F.desc("edit_date")).first()
    expected = applied(L.ledger_edits, L.customers, L.bills, L.close_date)
    assert (last.total_customers, last.total_unpaid, last.overdue_count, last.this_month_revenue) == expected
