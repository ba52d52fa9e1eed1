"""Hand-computed cases for the ledger's rules and boundaries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from baaki.config import Config
from baaki.functions.dates import months_back_overflowing
from baaki.functions.money import money_text
from baaki.operators import balances, billing, bills, dunning, edits, lookup, messages, profiles, risk
from baaki.operators import risk_model
from baaki.operators.sql import RefusedQuery, check_read_only, ledger_sql
from baaki.sources.schemas import TXN_FEED
from baaki.streaming.cooldown import model_call_cooldown
from tests.builders import bill, customer, table, txn

AS_OF = dt.date(2024, 5, 15)


def D(x) -> Decimal:
    return Decimal(str(x))


def feed_rows(spark, rows):
    full = []
    for r in rows:
        base = {
            "transaction_id": 1, "customer_id": 1, "transaction_type": "Sale", "amount": "100",
            "transaction_date": dt.date(2024, 11, 1), "description": "x", "payment_mode": "Cash",
            "reference_number": None, "submitted_at": dt.datetime(2024, 11, 1, 10, 0),
        }
        base.update(r)
        full.append(tuple(base[f.name] for f in TXN_FEED.fields))
    return spark.createDataFrame(full, TXN_FEED)


def test_outstanding_and_overdue_boundary(spark):
    c = table(spark, "customers", [customer(1), customer(2)])
    b = table(
        spark,
        "bills",
        [
            bill(1, 1, due_amount=100, due_date="2024-05-14"),
            bill(2, 1, due_amount=50, due_date="2024-05-15"),
            bill(3, 1, due_amount=70, status="Paid"),
        ],
    )
    rows = {r["customer_id"]: r for r in balances.customer_balances(c, b, AS_OF).collect()}
    assert rows[1]["outstanding_balance"] == D("150.00") and rows[1]["overdue_bills"] == 1
    assert rows[2]["outstanding_balance"] == D("0.00") and rows[2]["overdue_bills"] == 0


def test_credit_limit_is_strict(spark):
    c = table(spark, "customers", [customer(1), customer(2), customer(3, credit_limit=-1)])
    b = table(spark, "bills", [bill(1, 1, due_amount=5000), bill(2, 2, due_amount=D("5000.01"))])
    rows = {r["customer_id"]: r for r in dunning.credit_breaches(c, b).collect()}
    assert set(rows) == {2, 3}
    assert rows[2]["exceeded_by"] == D("0.01") and rows[3]["total_due"] == D("0.00")


def test_billing_skips_inactive_billed_and_payment_only(spark):
    c = table(
        spark,
        "customers",
        [customer(1), customer(2, status="Inactive"), customer(3), customer(4), customer(5, payment_days_limit=None)],
    )
    t = table(
        spark,
        "transactions",
        [
            txn(1, 1, transaction_date="2024-04-03"),
            txn(2, 2, transaction_date="2024-04-03"),
            txn(3, 3, transaction_date="2024-04-03"),
            txn(4, 4, transaction_type="Payment", status="Paid", tax_amount=0, transaction_date="2024-04-03"),
            txn(5, 5, transaction_date="2024-04-30", tax_amount=None),
            txn(6, 1, transaction_date="2024-05-01"),
        ],
    )
    existing = table(spark, "bills", [bill(10, 3, bill_month="2024-04", bill_date="2024-05-02")])
    new = billing.monthly_billing_run(c, t, existing, "2024-04", AS_OF).orderBy("customer_id").collect()
    assert [r["customer_id"] for r in new] == [1, 5]
    assert [r["bill_number"] for r in new] == ["INV2024050002", "INV2024050003"]
    assert [r["bill_id"] for r in new] == [11, 12]
    assert new[0]["total_amount"] == D("118.00") and new[1]["total_amount"] == D("100.00")
    assert new[1]["due_date"] == AS_OF + dt.timedelta(days=30)


def test_bill_number_pads_and_never_truncates(spark):
    cfg = Config(bill_separator="-")
    df = spark.range(1).select(billing.bill_number(F.lit(1), dt.date(2024, 11, 5), cfg).alias("n"))
    assert df.first()["n"] == "INV202411-0001"
    df = spark.range(1).select(billing.bill_number(F.lit(10000), dt.date(2024, 5, 5)).alias("n"))
    assert df.first()["n"] == "INV20240510000"


def test_quiet_period_day_six_and_seven(spark):
    c = table(spark, "customers", [customer(1), customer(2), customer(3)])
    b = table(
        spark,
        "bills",
        [
            bill(1, 1, due_date="2024-04-01", last_reminder_date="2024-05-09"),
            bill(2, 2, due_date="2024-04-01", last_reminder_date="2024-05-08"),
            bill(3, 3, due_date="2024-04-01"),
        ],
    )
    assert sorted(r["bill_id"] for r in dunning.overdue_reminders(b, c, AS_OF).collect()) == [2, 3]
    over = table(spark, "bills", [bill(i, i, due_amount=6000) for i in (1, 2, 3)])
    log = spark.createDataFrame(
        [(1, 1, "credit_limit_exceeded", dt.date(2024, 5, 9), "sent", ""), (2, 2, "credit_limit_exceeded", dt.date(2024, 5, 8), "failed", "")],
        "log_id long, customer_id long, email_type string, sent_date date, status string, message string",
    )
    assert sorted(r["customer_id"] for r in dunning.credit_alerts(c, over, log, AS_OF).collect()) == [2, 3]


def test_activity_segments_and_month_overflow(spark):
    assert months_back_overflowing(dt.date(2023, 5, 31), 3) == dt.date(2023, 3, 3)
    c = table(spark, "customers", [customer(i) for i in range(1, 7)])
    rows = []
    tid = 0
    for cid, n in zip(range(1, 7), (0, 1, 5, 6, 10, 11)):
        for _ in range(n):
            tid += 1
            rows.append(txn(tid, cid, transaction_date="2024-05-01", total_amount=D("10.005") if False else 10))
    t = table(spark, "transactions", rows or [txn(999, None)])
    seg = {r["customer_id"]: r["segment"] for r in profiles.activity_segments(c, t, AS_OF).collect()}
    assert [seg[i] for i in range(1, 7)] == ["brand_new", "new", "new", "regular", "regular", "high_value"]
    t2 = table(spark, "transactions", [txn(1, 1, transaction_date="2023-03-03"), txn(2, 1, transaction_date="2023-03-04")])
    r = profiles.activity_segments(table(spark, "customers", [customer(1)]), t2, dt.date(2023, 5, 31)).first()
    assert r["recent_count"] == 1


def test_mean_rounds_half_up(spark):
    c = table(spark, "customers", [customer(1)])
    t = table(spark, "transactions", [txn(1, 1, total_amount=D("0.01"), transaction_date="2024-05-01"),
                                      txn(2, 1, total_amount=D("0.02"), transaction_date="2024-05-01")])
    assert profiles.activity_segments(c, t, AS_OF).first()["avg_total"] == D("0.02")


def test_recent_descriptions_drop_empty_after_cut(spark):
    descs = ["a", "", None, "b", "c", "d", "e"]
    rows = [txn(i + 1, 1, description=d, transaction_date=f"2024-04-{20 - i:02d}") for i, d in enumerate(descs)]
    out = profiles.recent_descriptions(table(spark, "transactions", rows), 5).first()
    assert out["descriptions"] == "a, b, c, d"


def test_money_styles(spark):
    df = spark.createDataFrame([(D("-1234567.50"),), (None,), (D("100000"),), (D("1000000"),)], "v decimal(18,2)")
    got = df.select(
        money_text("v", "western").alias("w"), money_text("v", "indian").alias("i"), money_text("v", "plain").alias("p")
    ).collect()
    assert got[0]["w"] == "₹-1,234,567.50" and got[1]["w"] == "₹0.00"
    assert got[2]["i"] == "₹1,00,000.00" and got[3]["i"] == "₹10,00,000.00" and got[0]["i"] == "₹-12,34,567.50"
    assert got[2]["p"] == "₹100000.00"


def test_statement_lines(spark):
    t = table(spark, "transactions", [txn(1, 1, transaction_type="Payment", total_amount=1500, description="", due_date=None)])
    r = messages.statement_lines(t).first()
    assert (r["amount_text"], r["description_text"], r["due_text"]) == ("+₹1,500.00", "-", "-")


def test_toggle_counts(spark):
    c = table(spark, "customers", [customer(1, status="Suspended"), customer(2, status="Suspended"), customer(3, status="Inactive"), customer(4, status=None)])
    e = spark.createDataFrame(
        [(i, "customers", "toggle", cid) for i, cid in enumerate([1, 2, 2, 3, 4, 99])],
        "seq long, target string, action string, customer_id long",
    )
    out = {r["customer_id"]: (r["status"], r["toggle_count"]) for r in edits.toggle_customer_status(c, e).collect()}
    assert out == {1: ("Inactive", 1), 2: ("Active", 2), 3: ("Active", 1), 4: ("Inactive", 1)}


def edit_rows(spark, rows):
    return spark.createDataFrame(
        rows, "seq long, target string, action string, customer_id long, transaction_id long, bill_id long, field string, new_value string"
    )


def test_transaction_edits(spark):
    t = table(spark, "transactions", [txn(1, 1), txn(2, 1)])
    e = edit_rows(
        spark,
        [
            (1, "transactions", "set", None, 1, None, "customer_id", "5"),
            (2, "transactions", "set", None, 1, None, "AMOUNT", "250.5"),
            (3, "transactions", "set", None, 1, None, "amount", "abc"),
            (4, "transactions", "set", None, 3, None, "amount", "1"),
            (5, "transactions", "set", None, 2, None, "due_date", "2025-13-40"),
            (6, "transactions", "set", None, 2, None, "description", "new"),
            (7, "transactions", "set", None, 2, None, "description", "newer"),
            (8, "transactions", "set", None, 2, None, "status ", "Paid"),
        ],
    )
    nxt, rejects = edits.apply_transaction_edits(t, e)
    rows = {r["transaction_id"]: r for r in nxt.collect()}
    assert rows[1]["amount"] == D("250.50") and rows[1]["total_amount"] == D("118.00") and rows[1]["customer_id"] == 1
    assert rows[2]["description"] == "newer"
    reasons = {r["seq"]: r["reason"] for r in rejects.collect()}
    assert reasons == {1: "field_not_allowed", 3: "bad_value", 4: "unknown_id", 5: "bad_value", 8: "field_not_allowed"}


def test_customer_email_conflicts(spark):
    c = table(spark, "customers", [customer(1, email="a@x"), customer(2, email="b@x"), customer(3, email="c@x")])
    e = edit_rows(
        spark,
        [
            (1, "customers", "set", 2, None, None, "email", "a@x"),
            (2, "customers", "set", 3, None, None, "email", "n@x"),
            (3, "customers", "set", 2, None, None, "email", "n@x"),
            (4, "customers", "set", 1, None, None, "email", "a@x"),
            (5, "customers", "set", 1, None, None, "credit_limit", "1,200.00"),
            (6, "customers", "set", 1, None, None, "payment_days_limit", "45"),
        ],
    )
    nxt, rejects = edits.apply_customer_edits(c, e)
    reasons = {r["seq"]: r["reason"] for r in rejects.collect()}
    assert reasons == {1: "duplicate_email", 3: "duplicate_email", 5: "bad_value"}
    rows = {r["customer_id"]: r for r in nxt.collect()}
    assert rows[3]["email"] == "n@x" and rows[2]["email"] == "b@x" and rows[1]["payment_days_limit"] == 45


def test_reminder_ladder_moves_off_holidays(spark):
    b = table(spark, "bills", [bill(1, 1, due_date="2024-12-24")])
    h = spark.createDataFrame([(dt.date(2024, 12, 21), "x"), (dt.date(2024, 12, 24), "y"), (dt.date(2024, 12, 25), "z")], "holiday_date date, name string")
    got = {r["reminder_type"]: r["reminder_date"] for r in bills.build_reminder_schedule(b, h).collect()}
    assert got == {
        "friendly": dt.date(2024, 12, 22),
        "due_today": dt.date(2024, 12, 26),
        "first_overdue": dt.date(2024, 12, 31),
        "second_overdue": dt.date(2025, 1, 8),
        "final": dt.date(2025, 1, 23),
    }


def test_risk_score_rules(spark):
    c = table(spark, "customers", [customer(1), customer(2, credit_limit=100), customer(3)])
    b = table(
        spark,
        "bills",
        [
            bill(1, 1, total_amount=100, paid_amount=75, status="Paid", due_amount=25),
            bill(2, 2, total_amount=1000, paid_amount=0, due_amount=1000, due_date="2024-04-01"),
        ],
    )
    out = {r["customer_id"]: r for r in risk.risk_scores(c, b, AS_OF).collect()}
    assert (out[1]["score"], out[1]["level"], out[1]["flags"]) == (8, "Low", [])
    assert (out[2]["score"], out[2]["level"], out[2]["advice"], out[2]["flags"]) == (1, "High", "lower_limit", ["over_limit", "overdue_30"])
    assert out[3]["score"] == 10


def test_cooldown_example(spark):
    base = dt.datetime(2024, 5, 1, 12, 0, 0)
    rows = [(i, "7", "analysis", base + dt.timedelta(seconds=s)) for i, s in enumerate([0, 20, 30, 45, 59, 60])]
    req = spark.createDataFrame(rows, "request_id long, entity string, kind string, ts timestamp")
    got = [(r["allowed"], r["remaining"]) for r in model_call_cooldown(req, 30).orderBy("request_id").collect()]
    assert got == [(True, 0), (False, 10), (True, 0), (False, 15), (False, 1), (True, 0)]


@pytest.mark.parametrize("sql", ["DROP TABLE customers", "WITH a AS (SELECT 1) INSERT INTO t SELECT * FROM a", "SELECT 1; SELECT 2"])
def test_sql_guard_refuses(spark, sql):
    with pytest.raises(RefusedQuery):
        check_read_only(spark, sql)


def test_sql_runs_queries(spark):
    c = table(spark, "customers", [customer(1)])
    t = table(spark, "transactions", [txn(1, 1)])
    b = table(spark, "bills", [bill(1, 1)])
    out = ledger_sql(spark, c, t, b, "WITH x AS (SELECT * FROM monthly_bills) SELECT count(*) AS n FROM x WHERE status = :s", {"s": "Unpaid"})
    assert out.first()["n"] == 1


def test_bulk_reminder_merge_is_literal(spark):
    c = table(spark, "customers", [customer(1, name="50% [Amount] _x")])
    b = table(spark, "bills", [bill(1, 1, due_amount=12500)])
    body = messages.bulk_payment_reminders(c, b, "[Customer Name] owes [Amount]; [customer name]").first()["body"]
    assert body == "50% ₹12500.00 _x owes ₹12500.00; [customer name]"


def test_customers_by_email_keeps_nulls_in_json(spark):
    c = table(spark, "customers", [customer(1, email="a@x", address=None), customer(2, email="A@x")])
    emails = spark.createDataFrame([("a@x",), (None,), ("zz",)], "email string")
    rows = lookup.customers_by_email(c, emails).collect()
    assert [r["customer_id"] for r in rows] == [1]
    assert '"address":null' in rows[0]["row_json"] and '"customer_id":1' in rows[0]["row_json"]


def test_mark_reminded_and_log_rows(spark):
    b = table(spark, "bills", [bill(1, 1, reminder_count=None), bill(2, 1, reminder_count=2)])
    reminders = spark.createDataFrame([(1, 1, 30)], "bill_id long, customer_id long, days_overdue int")
    nxt = {r["bill_id"]: r for r in dunning.mark_reminded(b, reminders, AS_OF).collect()}
    assert (nxt[1]["last_reminder_date"], nxt[1]["reminder_count"]) == (AS_OF, 1)
    assert (nxt[2]["last_reminder_date"], nxt[2]["reminder_count"]) == (None, 2)
    alerts = spark.createDataFrame([(7, D("1234.5"))], "customer_id long, exceeded_by decimal(18,2)")
    base = spark.createDataFrame([(100,)], "base long")
    rows = dunning.notification_log_rows(reminders, alerts, AS_OF, base).orderBy("log_id").collect()
    assert [(r["log_id"], r["email_type"], r["message"], r["status"]) for r in rows] == [
        (101, "credit_limit_exceeded", "Exceeded by ₹1,234.50", "sent"),
        (102, "overdue_notice", "Overdue by 30 days", "sent"),
    ]


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT * FROM parquet.`/data/other`",
        "WITH t AS (SELECT * FROM elsewhere) SELECT * FROM t",
        "SELECT (SELECT max(x) FROM elsewhere) FROM customers",
        "SELECT reflect('java.lang.System', 'lineSeparator')",
        "SELECT `java_method`('java.lang.System', 'lineSeparator')",
        "SELECT * FROM range(5)",
    ],
)
def test_sql_reaches_only_the_ledger(spark, sql):
    with pytest.raises(RefusedQuery):
        check_read_only(spark, sql)


@pytest.mark.parametrize(
    "call",
    [
        "reflect/**/('java.lang.System', 'currentTimeMillis')",
        "`Java_Method` ('java.lang.System', 'currentTimeMillis')",
        "(SELECT max(try_reflect('java.lang.System', 'nanoTime')) FROM customers)",
        "CASE WHEN name IN (SELECT path FROM parquet.`/tmp/x`) THEN 1 END",
    ],
)
def test_sql_guard_sees_the_end_of_long_queries(spark, call):
    """Spark shortens long plans when it prints them."""
    columns = ", ".join(f"name AS c{i}" for i in range(60))
    check_read_only(spark, f"SELECT {columns} FROM customers WHERE customer_id IN (SELECT customer_id FROM transactions)")
    for query in (f"SELECT {columns}, {call} FROM customers", f"WITH t AS (SELECT {columns}, {call} FROM customers) SELECT c1 FROM t"):
        with pytest.raises(RefusedQuery):
            check_read_only(spark, query)


def test_sql_may_use_its_own_tables(spark):
    check_read_only(spark, "WITH t AS (SELECT * FROM Customers), u AS (SELECT * FROM t) SELECT * FROM u, transactions")


def test_features_of_a_prepaid_bill_leave_out_its_own_outcome(spark):
    day = dt.date
    bills = spark.createDataFrame(
        [
            (1, 7, "2025-01", day(2025, 1, 31), day(2025, 2, 15), 100.0, "Paid"),
            (2, 7, "2025-02", day(2025, 2, 28), day(2025, 3, 15), 900.0, "Paid"),
            (3, None, "2025-02", day(2025, 2, 28), day(2025, 3, 15), 50.0, "Unpaid"),
        ],
        "bill_id long, customer_id long, bill_month string, bill_date date, due_date date, total_amount double, status string",
    )
    payments = spark.createDataFrame(
        [(7, day(2025, 1, 10), 1000.0, "Payment")],
        "customer_id long, transaction_date date, amount double, transaction_type string",
    )
    customers = spark.createDataFrame([(7, 15)], "customer_id long, payment_days_limit int")
    # Both bills are settled by a payment made before either was written.
    settled = bills.select("bill_id", F.when(F.col("customer_id") == 7, F.lit(day(2025, 1, 10))).alias("settled_date"))
    rows = {r.bill_id: r for r in risk_model.bill_features(bills, payments, customers, settled).collect()}
    assert [rows[i].prior_decided for i in (1, 2, 3)] == [0.0, 1.0, 0.0]
    assert [rows[i].billed_before for i in (1, 2, 3)] == [0.0, 100.0, 0.0]
