"""Build small ledger tables from Python rows for hand-computed cases.

All names, e-mails, phones and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from baaki.sources import schemas


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Rows of logical table ``name``; unset columns are null, money given
    as numbers becomes Decimal."""
    schema = schemas.TABLES[name][1]
    out = []
    for r in rows:
        vals = []
        for f in schema.fields:
            v = r.get(f.name)
            if v is not None and f.dataType.typeName() == "decimal" and not isinstance(v, Decimal):
                v = Decimal(str(v))
            if v is not None and f.dataType.typeName() == "date" and isinstance(v, str):
                v = dt.date.fromisoformat(v)
            vals.append(v)
        out.append(tuple(vals))
    return spark.createDataFrame(out, schema)


def customer(cid: int, **kw) -> dict:
    base = {
        "customer_id": cid,
        "name": f"Customer {cid}",
        "email": f"c{cid}@example.com",
        "phone": f"+91 90000 {cid:05d}",
        "credit_limit": 5000,
        "payment_days_limit": 30,
        "registration_date": "2024-01-01",
        "status": "Active",
        "reminder_preference": "email",
    }
    base.update(kw)
    return base


def bill(bid: int, cid: int | None, **kw) -> dict:
    base = {
        "bill_id": bid,
        "customer_id": cid,
        "bill_number": f"INV2024040{bid:03d}",
        "bill_month": "2024-03",
        "subtotal": 100,
        "tax_amount": 18,
        "total_amount": 118,
        "paid_amount": 0,
        "due_amount": 118,
        "bill_date": "2024-04-01",
        "due_date": "2024-05-01",
        "status": "Unpaid",
        "reminder_count": 0,
    }
    base.update(kw)
    return base


def txn(tid: int, cid: int | None, **kw) -> dict:
    base = {
        "transaction_id": tid,
        "customer_id": cid,
        "transaction_type": "Sale",
        "amount": 100,
        "tax_amount": 18,
        "total_amount": 118,
        "transaction_date": "2024-04-10",
        "status": "Unpaid",
    }
    base.update(kw)
    return base
