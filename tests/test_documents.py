"""Texts, exports, approximations and the model: data fields, round trips,
error bounds and held-out accuracy."""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
import re
import os
from decimal import Decimal

from pyspark.sql import functions as F

from baaki.operators import messages, replies, reports, risk
from baaki.operators.risk_model import late_payment_risk_model
from baaki.plans import catalog
from baaki.sources.ledger import load_ledger
from tests.builders import bill, customer, table, txn
from tests.conftest import duck
from tests.helpers import bag

AS_OF = dt.date(2025, 6, 1)


def test_invoice_messages_fields(spark):
    c = table(spark, "customers", [customer(1, name="Ravi <Traders> & Co", address="", gst_number="GST1"), customer(2, address=None)])
    b = table(
        spark,
        "bills",
        [
            bill(1, 1, bill_month="2025-05", bill_number="INV2025060001", subtotal=100000, tax_amount=18000, total_amount=118000,
                 bill_date="2025-06-01", due_date="2025-07-01"),
            bill(2, 2, bill_month="2025-05", bill_number="INV2025060002"),
            bill(3, 9, bill_month="2025-05"),
            bill(4, 1, bill_month="2025-04"),
        ],
    )
    rows = {r["bill_id"]: r for r in messages.invoice_messages(b, c, "2025-05").collect()}
    assert set(rows) == {1, 2}
    r = rows[1]
    assert "2025-05" in r["subject"] and "INV2025060001" in r["subject"] and r["recipient"] == "c1@example.com"
    for piece in ("Ravi &lt;Traders&gt; &amp; Co", "01 Jun 2025", "01 Jul 2025", "₹100,000.00", "₹18,000.00", "₹118,000.00", "GSTIN: GST1"):
        assert piece in r["body"], piece
    assert "Address:" not in r["body"] and "Address:" not in rows[2]["body"]


def test_payment_receipts(spark):
    c = table(spark, "customers", [customer(1)])
    t = table(
        spark,
        "transactions",
        [
            txn(1, 1, transaction_type="Payment", amount=D("1234.5"), payment_mode="UPI", reference_number="UTR9", transaction_date="2025-05-02"),
            txn(2, 1, transaction_type="Payment", amount=-5, payment_mode="", reference_number=None),
            txn(3, 9, transaction_type="Payment"),
            txn(4, 1),
        ],
    )
    rows = {r["transaction_id"]: r for r in messages.payment_receipts(t, c).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["amount_text"] == "₹1,234.50" and rows[2]["amount_text"] == "₹-5.00"
    for piece in ("₹1,234.50", "2025-05-02", "UPI", "UTR9"):
        assert piece in rows[1]["body"]
    assert "Mode" not in rows[2]["body"] and "Reference" not in rows[2]["body"]


def D(x):
    return Decimal(str(x))


def test_collection_and_analysis_briefs(spark, small_root):
    L = load_ledger(spark, small_root)
    briefs = messages.collection_briefs(L.bills, L.customers, AS_OF)
    summary = catalog.collection_summary(spark, small_root, AS_OF)
    with_summary = briefs.join(summary, "customer_id", "left").join(L.customers.select("customer_id", "name"), "customer_id")
    rows = with_summary.collect()
    nothing = {r["brief"] for r in rows if not r["has_overdue"]}
    assert len(nothing) == 1
    for r in rows:
        assert r["has_overdue"] == (r["overdue_bills"] is not None)
        if r["has_overdue"]:
            assert r["name"] in r["brief"] and str(r["overdue_bills"]) in r["brief"] and str(r["oldest_days"]) in r["brief"]
    analysis = {r["customer_id"]: r["brief"] for r in catalog.analysis_briefs(spark, small_root).collect()}
    digests = {r["customer_id"]: r["digest"] for r in catalog.history_digest(spark, small_root).collect()}
    for c in L.customers.collect():
        text = analysis[c["customer_id"]]
        assert c["name"] in text and c["registration_date"].isoformat() in text
        if c["customer_id"] in digests:
            assert digests[c["customer_id"]] in text


def test_fill_descriptions_brief(spark, small_root):
    rows = catalog.fill_descriptions(spark, small_root).collect()
    recent = {r["customer_id"]: r["descriptions"] for r in catalog.recent_descriptions(spark, small_root).collect()}
    names = {r["customer_id"]: r["name"] for r in load_ledger(spark, small_root).customers.collect()}
    for r in rows:
        assert names[r["customer_id"]] in r["brief"]
        if recent.get(r["customer_id"]):
            assert recent[r["customer_id"]] in r["brief"]
        if r["filled"]:
            assert r["description"].endswith(" for " + names[r["customer_id"]])


def test_extract_model_replies(spark):
    # Made-up stored replies for the test: success, search object inside
    # prose, fenced object, error code, empty candidates, broken JSON.
    def body(text):
        return json.dumps({"candidates": [{"content": {"parts": [{"text": text}]}}]}, ensure_ascii=False)

    rows = [
        (1, 10, 200, body("**Risk**: low\nPay on time ✓")),
        (2, 11, 200, body('Here: {"query_type": "list", "sql_query": "SELECT 1", "explanation": "all"} done')),
        (3, 12, 200, body('```json\n{"query_type": "sum", "sql_query": "SELECT 2"}\n```')),
        (4, 13, 500, '{"error": "boom"}'),
        (5, 14, 200, '{"candidates": []}'),
        (6, 15, 200, '{"candidates": [{"content": '),
        (7, 16, 200, body("no object {here")),
        (8, 17, 200, None),
    ]
    df = spark.createDataFrame(rows, "reply_id long, request_id long, status_code int, body string")
    out = {r["reply_id"]: r for r in replies.extract_model_replies(df).collect()}
    assert out[1]["text"] == "**Risk**: low\nPay on time ✓" and out[1]["error"] is None
    assert out[1]["display"] == "<b>Risk</b>: low<br>Pay on time ✓"
    assert (out[2]["query_type"], out[2]["sql_query"], out[2]["explanation"]) == ("list", "SELECT 1", "all")
    assert (out[3]["query_type"], out[3]["explanation"]) == ("sum", None)
    assert out[4]["error"] == "http_500" and out[4]["text"] is None
    assert out[5]["error"] == "no_candidate" and out[6]["error"] == "no_candidate" and out[8]["error"] == "no_candidate"
    assert out[7]["query_type"] is None and out[7]["text"] == "no object {here"


def test_approx_monthly_active_within_bound(spark, medium_root):
    got = {r["month"]: r["active_customers"] for r in catalog.approx_monthly_active_customers(spark, medium_root).collect()}
    exact = dict(duck(medium_root).execute(reports.APPROX_MONTHLY_ACTIVE_CUSTOMERS_SQL).fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, month


def test_approx_quantiles_within_rank_bound(spark, medium_root):
    got = catalog.approx_overdue_day_quantiles(spark, medium_root, AS_OF).collect()
    con = duck(medium_root)
    days = {}
    for month, d in con.execute(
        "SELECT bill_month, date_diff('day', due_date, DATE '2025-06-01') FROM monthly_bills "
        "WHERE status = 'Unpaid' AND due_date < DATE '2025-06-01'"
    ).fetchall():
        days.setdefault(month, []).append(d)
    assert {r["bill_month"] for r in got} == set(days)
    for r in got:
        values = sorted(days[r["bill_month"]])
        n = len(values)
        assert r["bill_count"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_overview_agrees_with_component_reports(spark, small_root):
    ov = {r["customer_id"]: r for r in catalog.customer_account_overview(spark, small_root, AS_OF).collect()}
    parts = {
        "customer_balances": ("outstanding_balance", "overdue_bills"),
        "customer_credit_status": ("credit_status", "credit_limit"),
        "account_summary": ("total_billed", "total_paid"),
        "activity_segments": ("segment",),
        "payment_profile": ("success_rate",),
        "risk_scores": ("score", "level"),
    }
    for name, cols in parts.items():
        fn = getattr(catalog, name)
        try:
            rows = fn(spark, small_root, as_of=AS_OF).collect()
        except TypeError:
            rows = fn(spark, small_root).collect()
        for r in rows:
            for c in cols:
                assert ov[r["customer_id"]][c] == r[c], (name, c)


def test_worklist_order_and_levels(spark, small_root):
    rows = catalog.collections_worklist(spark, small_root, AS_OF).orderBy("position").collect()
    summary = {r["customer_id"]: r for r in catalog.collection_summary(spark, small_root, AS_OF).collect()}
    levels = {r["customer_id"]: r["level"] for r in catalog.risk_scores(spark, small_root, AS_OF).collect()}
    assert [r["position"] for r in rows] == list(range(1, len(summary) + 1))
    keys = [(-r["total_overdue"], -r["oldest_days"], r["customer_id"]) for r in rows]
    assert keys == sorted(keys)
    for r in rows:
        assert r["level"] == levels[r["customer_id"]] and r["overdue_bills"] == summary[r["customer_id"]]["overdue_bills"]


def test_credit_precheck(spark, small_root):
    rows = catalog.credit_precheck(spark, small_root).collect()
    posted = catalog.ingest_transaction_feed(spark, small_root).where(F.col("reject_reason").isNull())
    assert len(rows) == posted.count()
    owed = {r["customer_id"]: r["outstanding"] for r in catalog.debtors(spark, small_root).collect()}
    by_id = {r["transaction_id"]: r for r in posted.collect()}
    for r in rows:
        p = by_id[r["transaction_id"]]
        extra = p["tax_amount"] if p["transaction_type"] == "Sale" else Decimal("0")
        assert r["outstanding"] == owed.get(r["customer_id"], Decimal("0.00"))
        assert r["new_balance"] == r["outstanding"] + p["amount"] + extra
        assert r["will_exceed"] == (r["new_balance"] > r["credit_limit"])


def test_late_payment_model_holdout(spark, medium_root, work_dir):
    L = load_ledger(spark, medium_root)
    scores, auc = late_payment_risk_model(L.bills, L.transactions, L.customers, AS_OF, os.path.join(work_dir, "m"))
    assert auc >= 0.75
    open_bills = L.bills.where((F.col("status") == "Unpaid") & (F.col("due_date") >= F.lit(AS_OF)))
    got = scores.collect()
    assert len(got) == open_bills.count()
    assert all(0.0 <= r["late_probability"] <= 1.0 for r in got)
    assert os.path.isdir(os.path.join(work_dir, "m", "pipeline"))


def test_risk_table_matches_overview_levels(spark, small_root):
    ov = bag(catalog.customer_account_overview(spark, small_root, AS_OF).select("customer_id", "score", "level").collect())
    rs = bag(catalog.risk_scores(spark, small_root, AS_OF).select("customer_id", "score", "level").collect())
    assert ov == rs and risk is not None


def _parse_reply(code, body):
    """Plain-Python reading of one stored reply, for comparison."""
    text = None
    if code == 200 and body is not None:
        try:
            t = json.loads(body)["candidates"][0]["content"]["parts"][0]["text"]
            text = t if isinstance(t, str) else None
        except (ValueError, KeyError, IndexError, TypeError):
            text = None
    error = None if text is not None else (f"http_{code}" if code != 200 else "no_candidate")
    members = [None, None, None]
    if text is not None:
        i, j = text.find("{"), text.rfind("}")
        if 0 <= i < j:
            try:
                obj = json.loads(text[i : j + 1])
            except ValueError:
                obj = None
            if isinstance(obj, dict):
                members = [obj.get(k) if isinstance(obj.get(k), str) else None for k in ("query_type", "sql_query", "explanation")]
    display = None if text is None else re.sub(r"\*\*([^\n]*?)\*\*", r"<b>\1</b>", text).replace("\n", "<br>")
    return (text, error, *members, display)


def test_reply_extraction_matches_plain_parser(spark, small_root, odd_root, medium_root):
    for root in (small_root, medium_root, odd_root):
        df = load_ledger(spark, root).model_replies
        got = {
            r["reply_id"]: (r["text"], r["error"], r["query_type"], r["sql_query"], r["explanation"], r["display"])
            for r in replies.extract_model_replies(df).collect()
        }
        for r in df.collect():
            assert got[r["reply_id"]] == _parse_reply(r["status_code"], r["body"]), r["reply_id"]
