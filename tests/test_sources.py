"""The typed loader: formats, declared types, defaults for absent columns
and empty absent tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from baaki.operators import lookup
from baaki.sources.ledger import load_ledger, read_table
from baaki.sources.schemas import CUSTOMERS


def test_csv_and_json_with_absent_columns(spark, work_dir):
    rows = [(1, "A", "a@x", "1", "2024-01-02"), (2, "B", "b@x", "2", "2024-02-03")]
    raw = spark.createDataFrame(rows, "customer_id long, name string, email string, phone string, registration_date string")
    raw.coalesce(1).write.option("header", "true").csv(os.path.join(work_dir, "customers.csv"))
    raw.coalesce(1).write.json(os.path.join(work_dir, "customers.json"))
    for fmt in ("csv", "json"):
        df = read_table(spark, work_dir, "customers", fmt)
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in CUSTOMERS]
        got = {r["customer_id"]: r for r in df.collect()}
        assert got[1]["registration_date"] == dt.date(2024, 1, 2)
        assert got[1]["credit_limit"] == Decimal("5000.00") and got[1]["payment_days_limit"] == 30
        assert got[2]["status"] == "Active" and got[2]["reminder_preference"] == "email" and got[2]["address"] is None


def test_absent_table_is_empty(spark, work_dir):
    L = load_ledger(spark, work_dir)
    assert L.bills.count() == 0 and L.bills.columns[0] == "bill_id"


def test_parquet_defaults_and_directory_limit(spark, small_root):
    L = load_ledger(spark, small_root)
    assert [(f.name, f.dataType) for f in L.customers.schema] == [(f.name, f.dataType) for f in CUSTOMERS]
    top = lookup.customer_directory(L.customers, limit=20).collect()
    full = lookup.customer_directory(L.customers).where("position <= 20").orderBy("position").collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in full]


def test_reports_on_an_empty_ledger(spark, work_dir):
    from baaki.plans import catalog

    kpis = catalog.dashboard_kpis(spark, work_dir).collect()
    assert [tuple(r) for r in kpis] == [(0, Decimal("0.00"), 0, Decimal("0.00"))]
    for name in ("customer_balances", "overdue_bills", "settle_payments", "monthly_billing_run", "transaction_history"):
        assert getattr(catalog, name)(spark, work_dir).count() == 0, name
