"""The audit trail against replaying the edits one by one, and linked accounts on hand-made customers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from baaki.operators import edits, parties, trail
from baaki.sources.ledger import load_ledger
from tests.builders import bill, customer, table


def text(value) -> str | None:
    return None if value is None else f"{value:.2f}" if isinstance(value, Decimal) else str(value)


def stored_as(kind: str, value: str) -> str:
    """A valid new value in the form in which it is stored."""
    return f"{Decimal(value):.2f}" if kind == "money" else str(int(value)) if kind == "int" else value


@pytest.mark.parametrize("root", ["small_root", "odd_root"])
def test_trail_equals_a_replay(spark, request, root):
    L = load_ledger(spark, request.getfixturevalue(root))
    specs = {
        "customers": (edits.CUSTOMER_EDITS, L.customers),
        "transactions": (edits.TRANSACTION_EDITS, L.transactions),
        "monthly_bills": (edits.BILL_EDITS, L.bills),
    }
    books, reasons = {}, {}
    for target, (spec, rows) in specs.items():
        books |= {(target, r[spec.key], f): text(r[f]) for r in rows.collect() for f in spec.fields}
        reasons |= {r.seq: r.reason for r in edits.apply_edits(spec, rows, L.ledger_edits)[1].collect()}
    expected = []
    for e in L.ledger_edits.orderBy("seq").collect():
        toggle = e.action == "toggle" and e.target == "customers"
        if not toggle and (e.action != "set" or e.target not in specs):
            continue
        spec = specs[e.target][0]
        field = "status" if toggle else e.field and e.field.lower()
        place = (e.target, e[spec.key], field)
        reason = "unknown_id" if toggle and place not in books else reasons.get(e.seq)
        old = new = None
        if reason is None:
            old = books[place]
            new = ("Active" if old == "Inactive" else "Inactive") if toggle else stored_as(spec.fields[field], e.new_value)
            books[place] = new
        expected.append((e.seq, *place, old, new, reason or "applied", e.edited_at))
    found = trail.edit_audit_trail(L.ledger_edits, L.customers, L.transactions, L.bills)
    assert sorted(map(tuple, found.collect())) == expected


def test_many_toggles_of_one_customer(spark):
    moment = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    rows = [{"seq": i, "target": "customers", "action": "toggle", "customer_id": 1, "edited_at": moment} for i in range(1, 3000)]
    none = table(spark, "transactions", []), table(spark, "bills", [])
    found = trail.edit_audit_trail(table(spark, "ledger_edits", rows), table(spark, "customers", [customer(1)]), *none)
    assert {(r.seq % 2, r.old_value, r.new_value) for r in found.collect()} == {(1, "Active", "Inactive"), (0, "Inactive", "Active")}


def test_linked_accounts(spark):
    """1, 2 and 3 are tied by an e-mail and a phone, 5 and 6 by a tax number; short phones tie nobody."""
    rows = [
        customer(1, email=" One@x.in", phone="12345"),
        customer(2, email="one@X.in ", phone="+91 98765-43210", credit_limit=None),
        customer(3, phone="09876543210", credit_limit=200),
        customer(4, phone="12345", gst_number=" "),
        customer(5, gst_number="ab1", credit_limit=100),
        customer(6, gst_number=" AB1", credit_limit=50),
    ]
    bills = [bill(1, 1, due_amount=4000), bill(2, 3, due_amount=1000), bill(3, 6, due_amount=101), bill(4, 5, status="Paid")]
    found = parties.linked_accounts(table(spark, "customers", rows), table(spark, "bills", bills)).collect()
    money = Decimal("5000.00"), Decimal("101.00"), Decimal("100.00")
    first, second = (1, 3, money[0], money[0], False), (5, 2, money[1], money[2], True)
    assert {tuple(r) for r in found} == {(1, *first), (2, *first), (3, *first), (5, *second), (6, *second)} and len(found) == 5
