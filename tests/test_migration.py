"""Movements of open bills between month ends, and entries checked one by one."""

from __future__ import annotations

import datetime as dt
from string import Template

import pytest

from baaki.operators import migration
from baaki.sources.ledger import load_ledger
from tests.builders import bill, customer, table, txn
from tests.conftest import duck
from tests.helpers import bag


def test_bills_move_between_buckets(spark):
    """Bill 1 is paid in part in May and in full in June; bill 2 stays open; bill 3 has no customer."""
    bills = [
        bill(1, 1, bill_date="2024-04-01", due_date="2024-05-20"),
        bill(2, 1, bill_date="2024-05-02", due_date="2024-06-29"),
        bill(3, None, bill_date="2024-05-31", due_date="2024-05-31"),
    ]
    paid = [txn(i, 1, transaction_type="Payment", amount=a, transaction_date=d) for i, a, d in ((1, 18, "2024-05-31"), (2, 120, "2024-06-01"))]
    found = migration.overdue_migration(table(spark, "bills", bills), table(spark, "transactions", paid), dt.date(2024, 6, 30))
    assert sorted((*r[:4], str(r.amount)) for r in found.collect()) == [
        ("2024-04", "current", "8-15", 1, "118.00"),
        ("2024-05", "8-15", "settled", 1, "100.00"),
        ("2024-05", "current", "1-7", 1, "118.00"),
        ("2024-05", "current", "16-30", 1, "118.00"),
    ]


@pytest.mark.parametrize("root", ["small_root", "odd_root"])
def test_equals_sql(spark, request, root):
    books = request.getfixturevalue(root)
    L = load_ledger(spark, books)
    found = migration.overdue_migration(L.bills, L.transactions, L.close_date)
    sql = Template(migration.OVERDUE_MIGRATION_SQL).substitute(as_of=f"DATE '{L.close_date}'")
    assert bag(found.collect()) == bag(duck(books).execute(sql).fetchall())
