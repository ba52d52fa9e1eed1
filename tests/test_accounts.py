"""Account pages, chosen reminders, credit history and forecast, worked by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from baaki.operators import accounts
from tests.builders import bill, customer, table, txn


def day(number: int) -> dt.date:
    return dt.date(2024, 4, number)


def test_episodes_last_until_a_payment_brings_the_balance_within_the_limit(spark):
    customers = table(spark, "customers", [customer(1, credit_limit=100), customer(2, credit_limit=None)])
    bills = table(
        spark,
        "bills",
        [
            bill(1, 1, total_amount=150, bill_date="2024-04-01"),
            bill(2, 1, total_amount=50, bill_date="2024-04-03"),
            bill(3, 1, total_amount=90, bill_date="2024-04-20"),
            bill(4, 2, total_amount=5000, bill_date="2024-04-01"),
            bill(5, 9, total_amount=9000, bill_date="2024-04-01"),
        ],
    )
    paid = [txn(i, 1, transaction_type="Payment", amount=a, transaction_date=d) for i, a, d in ((1, 100, "2024-04-05"), (2, 20, "2024-04-07"))]
    found = accounts.credit_limit_episodes(customers, bills, table(spark, "transactions", paid)).orderBy("start_date").collect()
    assert [tuple(row) for row in found] == [
        (1, day(1), day(4), 4, Decimal("200.00")),
        (1, day(20), None, None, Decimal("170.00")),
    ]


def test_forecast_uses_usual_days_or_the_due_date(spark):
    bills = table(
        spark,
        "bills",
        [
            bill(1, 1, due_amount=10, bill_date="2024-04-01", due_date="2024-05-01"),
            bill(2, None, due_amount=20, bill_date="2024-04-01", due_date="2024-04-09"),
            bill(3, 2, due_amount=40, bill_date="2024-04-01", due_date="2024-04-10"),
            bill(4, 2, due_amount=80, status="Paid"),
        ],
    )
    usual = spark.createDataFrame([(1, 6.5)], "customer_id long, avg_days double")
    found = accounts.collections_forecast(bills, usual, day(10)).orderBy("late").collect()
    # 6.5 days count as 7, so the first bill is expected on the 8th.
    assert [tuple(row) for row in found] == [(day(8), False, 1, Decimal("40.00")), (day(8), True, 2, Decimal("30.00"))]


def test_page_shows_only_chosen_customers(spark):
    customers = table(spark, "customers", [customer(1), customer(2), customer(3)])
    transactions = table(spark, "transactions", [txn(1, 1), txn(2, 1), txn(3, 2)])
    chosen = spark.createDataFrame([(1,), (1,), (3,), (8,), (None,)], "customer_id long")
    page = accounts.customer_page(chosen, customers, transactions, table(spark, "bills", [bill(7, 1), bill(8, 2)]))
    found = {(r.customer_id, r.section, r.position, r.entry_id, r.total_outstanding) for r in page.collect()}
    owed = Decimal("118.00")
    assert found == {
        (1, "transaction", 1, 2, owed),
        (1, "transaction", 2, 1, owed),
        (1, "bill", 1, 7, owed),
        (3, "none", 0, None, Decimal("0.00")),
    }
