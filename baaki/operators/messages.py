"""Customer-facing texts rendered as table jobs: statement lines, invoices,
receipts, reminders and review briefs.

Each message is a row built from column expressions, so rendering runs inside
whole-stage code generation; nothing is sent from here. Messages are queued
through ``sources.sinks.write_outbox``. Customer-supplied text is
HTML-escaped in HTML bodies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baaki.config import DEFAULT, Config
from baaki.functions.money import money_text
from baaki.functions.text import date_long, html_escape, non_empty
from baaki.operators import balances, dunning, profiles
from baaki.sources.schemas import MONEY


def _s(value) -> F.Column:
    return F.lit(value)


def statement_lines(transactions: DataFrame, style: str = "western", cfg: Config = DEFAULT) -> DataFrame:
    """Date, amount, description and due-date texts for every transaction."""
    money = money_text("total_amount", style, cfg.currency_symbol)
    amount = F.when(F.col("transaction_type") == "Payment", F.concat(_s("+"), money)).otherwise(money)
    return transactions.select(
        "transaction_id",
        F.date_format("transaction_date", "yyyy-MM-dd").alias("date_text"),
        "transaction_type",
        F.when(non_empty("description"), F.col("description")).otherwise(_s("-")).alias("description_text"),
        amount.alias("amount_text"),
        F.coalesce(F.date_format("due_date", "yyyy-MM-dd"), _s("-")).alias("due_text"),
        "status",
    )


STATEMENT_LINES_SQL = """
SELECT transaction_id, strftime(transaction_date, '%Y-%m-%d') AS date_text, transaction_type,
       CASE WHEN description IS NULL OR description = '' THEN '-' ELSE description END AS description_text,
       CASE WHEN transaction_type = 'Payment' THEN '+' ELSE '' END || '₹'
         || CASE WHEN COALESCE(total_amount, 0) < 0 THEN '-' ELSE '' END
         || format('{:,.2f}', abs(COALESCE(total_amount, 0))) AS amount_text,
       COALESCE(strftime(due_date, '%Y-%m-%d'), '-') AS due_text, status
FROM ledger_txns
"""


def _business_footer(cfg: Config) -> str:
    lines = [f"<p>Regards,<br>{cfg.business_name}</p>"]
    for label, value in (("Phone", cfg.business_phone), ("Email", cfg.business_email), ("Address", cfg.business_address)):
        if value:
            lines.append(f"<p>{label}: {value}</p>")
    if cfg.business_gst:
        lines.append(f"<p>GSTIN: {cfg.business_gst}</p>")
    return "".join(lines)


def invoice_messages(bills: DataFrame, customers: DataFrame, month: str, cfg: Config = DEFAULT) -> DataFrame:
    """An HTML invoice per bill of ``month`` whose customer exists."""
    b = bills.where(F.col("bill_month") == month)
    c = customers.select("customer_id", "name", "email", "address", "gst_number")
    joined = b.join(c, "customer_id", "inner")

    def money(col):
        return money_text(col, "western", cfg.currency_symbol)

    address = F.when(non_empty("address"), F.concat(_s("<p>Address: "), html_escape("address"), _s("</p>"))).otherwise(_s(""))
    gst = F.when(non_empty("gst_number"), F.concat(_s("<p>GSTIN: "), html_escape("gst_number"), _s("</p>"))).otherwise(_s(""))
    body = F.concat(
        _s("<html><body><h2>Invoice "), html_escape("bill_number"), _s("</h2>"),
        _s("<p>Dear "), html_escape(F.coalesce("name", _s(""))), _s(",</p>"),
        address, gst,
        _s("<p>Bill date: "), F.coalesce(date_long("bill_date"), _s("")), _s("</p>"),
        _s("<p>Billing period: "), F.coalesce(html_escape("bill_month"), _s("")), _s("</p>"),
        _s("<p>Due date: "), F.coalesce(date_long("due_date"), _s("")), _s("</p>"),
        _s("<table><tr><td>Subtotal</td><td>"), money("subtotal"), _s("</td></tr>"),
        _s("<tr><td>Tax</td><td>"), money("tax_amount"), _s("</td></tr>"),
        _s("<tr><td>Total</td><td>"), money("total_amount"), _s("</td></tr></table>"),
        _s(_business_footer(cfg)),
        _s("</body></html>"),
    )
    subject = F.concat(
        _s("Invoice for "), F.coalesce("bill_month", _s("")), _s(" - "), F.coalesce("bill_number", _s(""))
    )
    return joined.select("bill_id", "customer_id", F.col("email").alias("recipient"), subject.alias("subject"), body.alias("body"))


def payment_receipts(transactions: DataFrame, customers: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """A receipt per payment of a known customer, with its amount text."""
    pays = transactions.where(F.col("transaction_type") == "Payment")
    joined = pays.join(customers.select("customer_id", "name", "email"), "customer_id", "inner")
    amount = money_text("amount", "western", cfg.currency_symbol)
    mode = F.when(non_empty("payment_mode"), F.concat(_s("\nMode: "), F.col("payment_mode"))).otherwise(_s(""))
    ref = F.when(non_empty("reference_number"), F.concat(_s("\nReference: "), F.col("reference_number"))).otherwise(_s(""))
    body = F.concat(
        _s("Dear "), F.coalesce("name", _s("")), _s(",\nWe have received your payment of "), amount,
        _s(" on "), F.coalesce(F.date_format("transaction_date", "yyyy-MM-dd"), _s("")), _s("."),
        mode, ref, _s(f"\nThank you,\n{cfg.business_name}"),
    )
    return joined.select(
        "transaction_id",
        "customer_id",
        F.col("email").alias("recipient"),
        amount.alias("amount_text"),
        F.concat(_s("Payment receipt - "), amount).alias("subject"),
        body.alias("body"),
    )


PAYMENT_RECEIPT_AMOUNTS_SQL = """
SELECT t.transaction_id, t.customer_id, c.email AS recipient,
       '₹' || CASE WHEN t.amount < 0 THEN '-' ELSE '' END || format('{:,.2f}', abs(t.amount)) AS amount_text
FROM ledger_txns t JOIN customers c ON c.customer_id = t.customer_id
WHERE t.transaction_type = 'Payment'
"""

REMINDER_SUBJECT = "Payment Reminder - Outstanding Balance"


def bulk_payment_reminders(customers: DataFrame, bills: DataFrame, template: str, cfg: Config = DEFAULT) -> DataFrame:
    """Mail-merge ``template`` for every debtor: literal replacement of
    ``[Customer Name]``, then of ``[Amount]``."""
    owing = balances.debtors(customers, bills)
    amount = money_text("outstanding", "plain", cfg.currency_symbol)
    body = F.replace(
        F.replace(_s(template), _s("[Customer Name]"), F.coalesce("name", _s(""))), _s("[Amount]"), amount
    )
    return owing.select(
        "customer_id", F.col("email").alias("recipient"), _s(REMINDER_SUBJECT).alias("subject"), body.alias("body")
    )


BULK_PAYMENT_REMINDERS_SQL = """
WITH o AS (SELECT customer_id, SUM(due_amount) AS s FROM monthly_bills WHERE status = 'Unpaid' GROUP BY 1)
SELECT c.customer_id, c.email AS recipient, 'Payment Reminder - Outstanding Balance' AS subject,
       replace(replace($template, '[Customer Name]', c.name), '[Amount]', '₹' || CAST(CAST(o.s AS DECIMAL(18,2)) AS VARCHAR)) AS body
FROM customers c JOIN o ON o.customer_id = c.customer_id WHERE o.s > 0
"""


def collection_briefs(bills: DataFrame, customers: DataFrame, as_of: dt.date, cfg: Config = DEFAULT) -> DataFrame:
    """A brief per customer: its overdue position, or one fixed line when nothing is overdue."""
    summary = dunning.collection_summary(bills, customers, as_of)
    joined = customers.select("customer_id", "name").join(summary, "customer_id", "left")
    has = F.col("overdue_bills").isNotNull()
    text = F.concat(
        _s("Collection brief for "), F.coalesce("name", _s("")), _s(": "),
        money_text("total_overdue", "western", cfg.currency_symbol), _s(" overdue across "),
        F.col("overdue_bills").cast("string"), _s(" bill(s); the oldest is "),
        F.col("oldest_days").cast("string"), _s(" days past due."),
    )
    return joined.select(
        "customer_id",
        has.alias("has_overdue"),
        F.when(has, text).otherwise(_s(NOTHING_OVERDUE)).alias("brief"),
    )


NOTHING_OVERDUE = "No overdue bills: nothing to collect."


def analysis_briefs(
    customers: DataFrame, transactions: DataFrame, bills: DataFrame, cfg: Config = DEFAULT
) -> DataFrame:
    """A credit-review text per customer: account terms, payment profile and
    the history digest."""
    # One ranking definition serves the profile (50 rows) and the digest
    # (20 rows). Catalyst narrows each use to its own partial top-k and
    # columns, so each shuffles at most k rows per customer and partition.
    ranked = profiles.ranked_transactions(transactions, 50)
    profile = profiles.payment_profile(customers, transactions, bills, ranked=ranked)
    digest = profiles.history_digest(transactions, 20, cfg, ranked=ranked)
    c = customers.select("customer_id", "name", "credit_limit", "payment_days_limit", "registration_date")
    joined = c.join(profile, "customer_id", "left").join(digest, "customer_id", "left")
    limit = F.coalesce("credit_limit", F.lit(cfg.default_credit_limit).cast(MONEY))
    terms = F.coalesce("payment_days_limit", F.lit(cfg.default_payment_days))
    history = F.when(F.col("digest").isNotNull(), F.concat(_s("\nRecent transactions:\n"), F.col("digest"))).otherwise(
        _s("\nNo transactions recorded.")
    )
    brief = F.concat(
        _s("Customer: "), F.coalesce("name", _s("")),
        _s("\nCredit limit: "), money_text(limit, "western", cfg.currency_symbol),
        _s("\nPayment terms: "), terms.cast("string"), _s(" days"),
        _s("\nRegistered: "), F.coalesce(F.date_format("registration_date", "yyyy-MM-dd"), _s("")),
        _s("\nLatest transactions: "), F.col("txn_count").cast("string"),
        _s(", paid: "), F.col("paid_count").cast("string"),
        _s(", success rate: "), F.col("success_rate").cast("string"), _s("%"),
        _s("\nLatest bills: billed "), money_text("billed", "western", cfg.currency_symbol),
        _s(", paid "), money_text("paid", "western", cfg.currency_symbol),
        _s(", billed minus paid "), money_text("billed_minus_paid", "western", cfg.currency_symbol),
        history,
    )
    return joined.select("customer_id", brief.alias("brief"))


def overdue_notice_messages(reminders: DataFrame, as_of: dt.date, cfg: Config = DEFAULT) -> DataFrame:
    """An HTML reminder per overdue bill (rows of ``overdue_reminders``)."""
    body = F.concat(
        _s("<html><body><p>Dear "), html_escape(F.coalesce("name", _s(""))), _s(",</p>"),
        _s("<p>Your bill "), html_escape(F.coalesce("bill_number", _s(""))), _s(" of "),
        money_text("due_amount", cfg.money_style, cfg.currency_symbol), _s(" was due on "),
        F.coalesce(date_long("due_date"), _s("")), _s(" and is now "), F.col("days_overdue").cast("string"),
        _s(" days overdue. Please arrange payment.</p>"), _s(_business_footer(cfg)), _s("</body></html>"),
    )
    return reminders.select(
        _s("overdue_notice").alias("kind"),
        F.col("bill_id").alias("entity_id"),
        F.lit(as_of).alias("message_date"),
        F.col("email").alias("recipient"),
        F.concat(_s("Payment overdue: bill "), F.coalesce("bill_number", _s(""))).alias("subject"),
        body.alias("body"),
    )


def credit_notice_messages(alerts: DataFrame, as_of: dt.date, cfg: Config = DEFAULT) -> DataFrame:
    """An HTML alert per customer over the credit limit (rows of
    ``credit_alerts`` with the customer's name)."""

    def money(c):
        return money_text(c, cfg.money_style, cfg.currency_symbol)

    body = F.concat(
        _s("<html><body><p>Dear "), html_escape(F.coalesce("name", _s(""))), _s(",</p>"),
        _s("<p>Your outstanding balance of "), money("total_due"), _s(" exceeds your credit limit of "),
        money("credit_limit"), _s(" by "), money("exceeded_by"), _s(". Please make a payment.</p>"),
        _s(_business_footer(cfg)), _s("</body></html>"),
    )
    return alerts.select(
        _s("credit_alert").alias("kind"),
        F.col("customer_id").alias("entity_id"),
        F.lit(as_of).alias("message_date"),
        F.col("email").alias("recipient"),
        _s("Credit limit exceeded").alias("subject"),
        body.alias("body"),
    )
