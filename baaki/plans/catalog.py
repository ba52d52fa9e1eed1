"""One function per report, taking a session and a ledger folder.

Defaults come from the data: ``as_of`` is the day after the latest posted
transaction (the ledger's close), the billing month is the month before
``as_of``, and intake runs use the day of the latest feed submission.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baaki.config import DEFAULT, Config
from baaki.operators import (
    accounts,
    audit,
    balances,
    billing,
    bills,
    dunning,
    edits,
    intake,
    lookup,
    messages,
    parties,
    profiles,
    replies,
    reports,
    risk,
    settlement,
)
from baaki.operators import sql as ledger_sql_ops
from baaki.functions.dates import utc_date
from baaki.session import new_work_dir
from baaki.sources.ledger import Ledger, load_ledger
from baaki.operators import edit_impact as impact
from baaki.operators import migration, risk_model, sweep_totals, trail
from baaki.plans import daily_close, jobs, month_end
from baaki.sources import sinks
from baaki.streaming import cooldown, feed, kpis, sweep


def previous_month(as_of: dt.date) -> str:
    """The yyyy-MM month before the month of ``as_of``."""
    first = as_of.replace(day=1)
    return (first - dt.timedelta(days=1)).strftime("%Y-%m")


def _as_of(ledger: Ledger, as_of: dt.date | None) -> dt.date:
    return as_of or ledger.close_date


# Balances ---------------------------------------------------------------


def customer_balances(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Every customer's outstanding balance and number of overdue bills."""
    L = load_ledger(spark, root)
    return balances.customer_balances(L.customers, L.bills, _as_of(L, as_of))


def customer_credit_status(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Each customer as exceeded, owing or clear against the credit limit."""
    L = load_ledger(spark, root)
    return balances.customer_credit_status(L.customers, L.bills, cfg)


def active_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Credit limit and outstanding balance of every active customer."""
    L = load_ledger(spark, root)
    return balances.active_exposure(L.customers, L.bills)


def account_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: total billed, total paid and total outstanding over all bills."""
    L = load_ledger(spark, root)
    return balances.account_summary(L.customers, L.bills)


def debtors(spark: SparkSession, root: str) -> DataFrame:
    """Customers who owe money, with contact details and the amount owed."""
    L = load_ledger(spark, root)
    return balances.debtors(L.customers, L.bills)


def top_debtors(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k customers with the largest positive balances, numbered 1..k."""
    L = load_ledger(spark, root)
    return balances.top_debtors(L.customers, L.bills, k)


def sort_customers(spark: SparkSession, root: str, by: str = "name", as_of: dt.date | None = None) -> DataFrame:
    """The balance list numbered by name, outstanding amount or overdue count."""
    L = load_ledger(spark, root)
    return balances.sort_customers(L.customers, L.bills, _as_of(L, as_of), by)


def dashboard_kpis(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """One row: active customers, total unpaid, overdue bills and this month's revenue."""
    L = load_ledger(spark, root)
    return balances.dashboard_kpis(L.customers, L.bills, _as_of(L, as_of))


# Dunning ----------------------------------------------------------------


def overdue_bills(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Unpaid bills due before ``as_of`` with contact details and days overdue."""
    L = load_ledger(spark, root)
    return dunning.overdue_bills(L.bills, L.customers, _as_of(L, as_of))


def overdue_reminders(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Overdue bills due a reminder: never reminded, or at least 7 days ago."""
    L = load_ledger(spark, root)
    return dunning.overdue_reminders(L.bills, L.customers, _as_of(L, as_of))


def credit_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose unpaid bills exceed their credit limit, with the excess."""
    L = load_ledger(spark, root)
    return dunning.credit_breaches(L.customers, L.bills)


def credit_alerts(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Credit-limit breaches due an alert: none yet, or the last one 7 or more days ago."""
    L = load_ledger(spark, root)
    return dunning.credit_alerts(L.customers, L.bills, L.email_log, _as_of(L, as_of))


def last_credit_alert(spark: SparkSession, root: str) -> DataFrame:
    """Latest credit-limit alert date per customer."""
    return dunning.last_credit_alert(load_ledger(spark, root).email_log)


def collection_summary(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Per customer with overdue bills: amount, count and age of the oldest."""
    L = load_ledger(spark, root)
    return dunning.collection_summary(L.bills, L.customers, _as_of(L, as_of))


def overdue_aging(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Overdue count and amount per customer in 1-7, 8-15, 16-30 and 31+ day buckets."""
    L = load_ledger(spark, root)
    return dunning.overdue_aging(L.bills, _as_of(L, as_of))


def notification_history(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and notice type: count, first and last date."""
    L = load_ledger(spark, root)
    return dunning.notification_history(L.email_log, L.customers)


# Bills and billing ------------------------------------------------------


def bill_register(spark: SparkSession, root: str) -> DataFrame:
    """Every bill of a known customer with name and e-mail, numbered newest first."""
    L = load_ledger(spark, root)
    return bills.bill_register(L.bills, L.customers)


def bill_display_status(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Each bill labelled Paid, Overdue or Unpaid for display on ``as_of``."""
    L = load_ledger(spark, root)
    return bills.bill_display_status(L.bills, _as_of(L, as_of))


def bill_history(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's bills, numbered newest first."""
    return bills.bill_history(load_ledger(spark, root).bills)


def build_reminder_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Five reminder dates around each unpaid bill's due date, off holidays."""
    L = load_ledger(spark, root)
    return bills.build_reminder_schedule(L.bills, L.holidays)


def billable_totals(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Per customer, the unpaid transactions of a month a bill would carry."""
    L = load_ledger(spark, root)
    return billing.billable_totals(L.transactions, month or previous_month(L.close_date))


def unbilled_customers(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Active customers without a bill for the month."""
    L = load_ledger(spark, root)
    return billing.unbilled_customers(L.customers, L.bills, month or previous_month(L.close_date))


def monthly_billing_run(
    spark: SparkSession, root: str, month: str | None = None, as_of: dt.date | None = None
) -> DataFrame:
    """The bills a run would add; ``plans.billing`` stores them."""
    L = load_ledger(spark, root)
    as_of = _as_of(L, as_of)
    return billing.monthly_billing_run(
        L.customers, L.transactions, L.bills, month or previous_month(as_of), as_of
    )


# Look-ups ---------------------------------------------------------------


def search_customers(spark: SparkSession, root: str, term: str = "a", status: str = "all") -> DataFrame:
    """Customers whose name, e-mail or phone contains ``term``."""
    return lookup.search_customers(load_ledger(spark, root).customers, term, status)


def customer_directory(spark: SparkSession, root: str) -> DataFrame:
    """All customers numbered in binary name order."""
    return lookup.customer_directory(load_ledger(spark, root).customers)


def requested_customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Full records of customers named in model-call requests, with request counts."""
    L = load_ledger(spark, root)
    return lookup.requested_customer_profiles(L.customers, L.api_requests)


def existing_signup_matches(spark: SparkSession, root: str) -> DataFrame:
    """Existing customers whose e-mail exactly equals a sign-up's."""
    L = load_ledger(spark, root)
    return lookup.existing_signup_matches(L.signups, L.customers)


def transaction_history(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's transactions, numbered newest first."""
    return lookup.transaction_history(load_ledger(spark, root).transactions)


def recent_transactions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The latest k transactions overall, with customer names."""
    L = load_ledger(spark, root)
    return lookup.recent_transactions(L.transactions, L.customers, k)


# Profiles ---------------------------------------------------------------


def activity_segments(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Customers segmented by transactions in the last three months."""
    L = load_ledger(spark, root)
    return profiles.activity_segments(L.customers, L.transactions, _as_of(L, as_of))


def frequent_sales(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per customer, the k most frequent (amount, description) pairs among sales."""
    return profiles.frequent_sales(load_ledger(spark, root).transactions, k)


def recent_descriptions(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per customer, the latest few non-empty descriptions as one text."""
    return profiles.recent_descriptions(load_ledger(spark, root).transactions, k)


def payment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, payment behaviour over the latest 50 transactions and 12 bills."""
    L = load_ledger(spark, root)
    return profiles.payment_profile(L.customers, L.transactions, L.bills)


def history_digest(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Per customer, a line per latest transaction, newest first."""
    return profiles.history_digest(load_ledger(spark, root).transactions, k)


# Reports ----------------------------------------------------------------


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per bill-date month: revenue, billed, outstanding and change from the month before."""
    return reports.monthly_revenue(load_ledger(spark, root).bills)


def monthly_tax_summary(spark: SparkSession, root: str) -> DataFrame:
    """Output tax per month from posted sales."""
    return reports.monthly_tax_summary(load_ledger(spark, root).transactions)


def receivables_rollforward(spark: SparkSession, root: str) -> DataFrame:
    """Month by month: opening, invoiced, received, credited and closing."""
    return reports.receivables_rollforward(load_ledger(spark, root).transactions)


def bill_transaction_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Bills whose totals differ from their month's unpaid transactions."""
    L = load_ledger(spark, root)
    return reports.bill_transaction_reconciliation(L.bills, L.transactions)


def notice_payment_response(spark: SparkSession, root: str) -> DataFrame:
    """For each overdue notice, whether and how soon a payment followed."""
    L = load_ledger(spark, root)
    return reports.notice_payment_response(L.email_log, L.transactions)


def hsn_tax_summary(spark: SparkSession, root: str) -> DataFrame:
    """Taxable value and GST of product lines by HSN code and tax rate."""
    L = load_ledger(spark, root)
    return reports.hsn_tax_summary(L.invoice_lines, L.products)


def approx_monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct transacting customers per month."""
    return reports.approx_monthly_active_customers(load_ledger(spark, root).transactions)


def approx_overdue_day_quantiles(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Approximate median, p90 and p99 of days overdue per billing month."""
    L = load_ledger(spark, root)
    return reports.approx_overdue_day_quantiles(L.bills, _as_of(L, as_of))


# Settlement -------------------------------------------------------------


def settle_payments(spark: SparkSession, root: str) -> DataFrame:
    """Bills with paid, due, status and settlement date from payments applied oldest first."""
    L = load_ledger(spark, root)
    return settlement.settle_payments(L.bills, L.transactions)


def days_to_pay(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: settled bills, mean days to settle and on-time share."""
    L = load_ledger(spark, root)
    return settlement.days_to_pay(settlement.settle_payments(L.bills, L.transactions), L.bills)


# Risk and overview ------------------------------------------------------


def risk_scores(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """A rule-based risk score, level, limit advice and flags per customer."""
    L = load_ledger(spark, root)
    return risk.risk_scores(L.customers, L.bills, _as_of(L, as_of))


def customer_account_overview(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """One wide row per customer: balance, status, billing, segment, profile and risk."""
    L = load_ledger(spark, root)
    return risk.customer_account_overview(L.customers, L.transactions, L.bills, _as_of(L, as_of))


def collections_worklist(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Customers with overdue bills, numbered by priority, with contact and risk level."""
    L = load_ledger(spark, root)
    return risk.collections_worklist(L.customers, L.bills, _as_of(L, as_of))


# Messages ---------------------------------------------------------------

DEFAULT_REMINDER_TEMPLATE = (
    "Dear [Customer Name],\n\nThis is a friendly reminder that your outstanding balance is [Amount]. "
    "Please arrange payment at your earliest convenience.\n\nThank you."
)


def statement_lines(spark: SparkSession, root: str, style: str = "western") -> DataFrame:
    """Print-ready statement lines for every transaction in a money style."""
    return messages.statement_lines(load_ledger(spark, root).transactions, style)


def invoice_messages(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Invoices of ``month``; by default the latest month that has bills."""
    L = load_ledger(spark, root)
    if month is None:
        month = L.bills.agg({"bill_month": "max"}).first()[0]
    return messages.invoice_messages(L.bills, L.customers, month)


def payment_receipts(spark: SparkSession, root: str) -> DataFrame:
    """A receipt message for every recorded payment of a known customer."""
    L = load_ledger(spark, root)
    return messages.payment_receipts(L.transactions, L.customers)


def bulk_payment_reminders(spark: SparkSession, root: str, template: str = DEFAULT_REMINDER_TEMPLATE) -> DataFrame:
    """The reminder template merged for every customer who owes money."""
    L = load_ledger(spark, root)
    return messages.bulk_payment_reminders(L.customers, L.bills, template)


def collection_briefs(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """A collection brief per customer from its overdue position."""
    L = load_ledger(spark, root)
    return messages.collection_briefs(L.bills, L.customers, _as_of(L, as_of))


def analysis_briefs(spark: SparkSession, root: str) -> DataFrame:
    """A credit-review text per customer from its profile and history."""
    L = load_ledger(spark, root)
    return messages.analysis_briefs(L.customers, L.transactions, L.bills)


# Intake -----------------------------------------------------------------


def ingest_transaction_feed(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Feed entries validated and posted once per id, the rest with a reason."""
    L = load_ledger(spark, root)
    return intake.ingest_transaction_feed(L.txn_feed, L.customers, as_of or L.intake_date)


def credit_precheck(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Per posted feed entry, whether it would take its customer over the limit."""
    L = load_ledger(spark, root)
    return intake.credit_precheck(L.txn_feed, L.customers, L.bills, as_of or L.intake_date)


def fill_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Feed entries with a default description where missing, and a brief for a model."""
    L = load_ledger(spark, root)
    return intake.fill_descriptions(L.txn_feed, L.customers, L.transactions)


def register_signups(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Sign-up forms turned into accounts with fresh ids, or rejected with a reason."""
    L = load_ledger(spark, root)
    if as_of is None:
        as_of = L.signups.agg(utc_date(F.max("submitted_at")).alias("d")).first()["d"] or L.close_date
    return intake.register_signups(L.signups, L.customers, as_of)


# Edits ------------------------------------------------------------------


def apply_customer_edits(spark: SparkSession, root: str) -> DataFrame:
    """The customers table after the batch of customer edits."""
    L = load_ledger(spark, root)
    return edits.apply_customer_edits(L.customers, L.ledger_edits)[0]


def apply_transaction_edits(spark: SparkSession, root: str) -> DataFrame:
    """The transactions table after the batch of transaction edits."""
    L = load_ledger(spark, root)
    return edits.apply_transaction_edits(L.transactions, L.ledger_edits)[0]


def apply_bill_edits(spark: SparkSession, root: str) -> DataFrame:
    """The bills table after the batch of bill edits."""
    L = load_ledger(spark, root)
    return edits.apply_bill_edits(L.bills, L.ledger_edits)[0]


def toggle_customer_status(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's status after its Active/Inactive toggles."""
    L = load_ledger(spark, root)
    return edits.toggle_customer_status(L.customers, L.ledger_edits)


# Replies, SQL and audit -------------------------------------------------


def extract_model_replies(spark: SparkSession, root: str) -> DataFrame:
    """Answer text, errors and embedded query objects of stored model replies."""
    return replies.extract_model_replies(load_ledger(spark, root).model_replies)


def ledger_sql(spark: SparkSession, root: str, sql: str = ledger_sql_ops.UNPAID_BY_CUSTOMER, args: dict | None = None) -> DataFrame:
    """A caller's read-only SQL over customers, transactions and bills."""
    L = load_ledger(spark, root)
    return ledger_sql_ops.ledger_sql(spark, L.customers, L.transactions, L.bills, sql, args)


def audit_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every broken key, not-null, unique or reference rule, one row per offending row."""
    L = load_ledger(spark, root)
    return audit.audit_ledger(L.customers, L.transactions, L.bills, L.email_log, L.products)


# Streams ----------------------------------------------------------------
# Each run gets a fresh folder under the session's shared folder for its
# checkpoint and output; the result is read back from the sinks.


def model_call_cooldown(spark: SparkSession, root: str, seconds: int = 30) -> DataFrame:
    """Each model-call request allowed or denied by the per-key cooldown."""
    return cooldown.model_call_cooldown(load_ledger(spark, root).api_requests, seconds)


def model_call_cooldown_stream(spark: SparkSession, root: str, seconds: int = 30) -> DataFrame:
    """The cooldown decisions, computed by reading the requests as a stream."""
    return cooldown.run_cooldown_stream(spark, root, new_work_dir(spark, "cooldown"), seconds)


def stream_transaction_feed(spark: SparkSession, root: str) -> DataFrame:
    """The feed posted once per id by a stream, read back after it drains."""
    L = load_ledger(spark, root)
    poster = feed.run_feed_stream(spark, root, new_work_dir(spark, "feed"), L.customers)
    return poster.entries(spark)


def daily_sales_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running daily sale totals from the feed stream, late entries left out."""
    L = load_ledger(spark, root)
    poster = feed.run_feed_stream(spark, root, new_work_dir(spark, "feed"), L.customers)
    return poster.daily_totals(spark)


def live_dashboard_kpis(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The dashboard row kept current by a stream of bills, read after it drains."""
    L = load_ledger(spark, root)
    out = new_work_dir(spark, "kpis")
    kpis.run_live_kpis(spark, root, out, _as_of(L, as_of), L.customers)
    return kpis.current_kpis(spark, out)


def sweep_ticks(ledger: Ledger, weeks: int = 3) -> DataFrame:
    """Weekly sweep dates from the ledger's close: close, +7 and +14 days."""
    first = ledger.transactions.agg(F.date_add(F.max("transaction_date"), 1).alias("d"))
    return first.select(F.explode(F.sequence("d", F.date_add("d", 7 * (weeks - 1)), F.expr("INTERVAL 7 DAYS"))).alias("as_of"))


def notification_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Notices of a weekly sweep stream of tick dates from the ledger's close."""
    L = load_ledger(spark, root)
    work = new_work_dir(spark, "sweep")
    ticks_dir = work + "/ticks"
    sweep.write_ticks(spark, sweep_ticks(L), ticks_dir)
    handler = sweep.run_sweep(spark, ticks_dir, work, L.bills, L.customers, L.email_log)
    return handler.notices(spark)


def late_payment_risk_model(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Scores of open bills; the model and its holdout score are saved in a
    fresh folder under the shared folder."""
    L = load_ledger(spark, root)
    scores, _ = risk_model.late_payment_risk_model(
        L.bills, L.transactions, L.customers, _as_of(L, as_of), new_work_dir(spark, "late-payment-model")
    )
    return scores


# Writing jobs -----------------------------------------------------------


def export_customer_ledgers(spark: SparkSession, root: str, generated_at: dt.datetime | None = None) -> DataFrame:
    """Write one CSV ledger per customer into a fresh folder; returns the
    manifest. ``generated_at`` defaults to midnight of the ledger's close."""
    L = load_ledger(spark, root)
    if generated_at is None:
        generated_at = dt.datetime.combine(L.close_date, dt.time())
    folder = new_work_dir(spark, "ledger-export")
    return sinks.export_customer_ledgers(L.transactions, L.customers, folder, generated_at)


def daily_close_run(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Copy the ledger into a fresh warehouse and run the daily close on it
    for the intake day (by default the day of the latest feed entry)."""
    warehouse = new_work_dir(spark, "warehouse")
    L = jobs.init_warehouse(spark, root, warehouse, ("customers", "transactions", "bills", "email_log", "txn_feed"))
    return daily_close.daily_close_run(spark, warehouse, as_of or L.intake_date)


# Further reports ----------------------------------------------------------


def customer_statement(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and month: opening, invoiced, received, credited and closing."""
    return reports.customer_statement(load_ledger(spark, root).transactions)


def gst_return_by_rate(spark: SparkSession, root: str) -> DataFrame:
    """Output tax per sale month and product tax rate."""
    L = load_ledger(spark, root)
    return reports.gst_return_by_rate(L.invoice_lines, L.transactions, L.products)


def payment_mode_mix(spark: SparkSession, root: str) -> DataFrame:
    """Payments per month and payment mode with each mode's share."""
    return reports.payment_mode_mix(load_ledger(spark, root).transactions)


def reminders_due(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The planned reminders falling on ``as_of``, with contact details."""
    L = load_ledger(spark, root)
    return bills.reminders_due(L.bills, L.customers, L.holidays, _as_of(L, as_of))


# Chosen accounts, credit history and forecast ------------------------------


def _chosen(ledger: Ledger, customer_ids: list[int] | None) -> DataFrame:
    """The given ids, or every customer id on the books and on bills."""
    if customer_ids is not None:
        return ledger.spark.createDataFrame([(i,) for i in customer_ids], "customer_id long")
    return ledger.customers.select("customer_id").unionByName(ledger.bills.select("customer_id"))


def customer_page(spark: SparkSession, root: str, customer_ids: list[int] | None = None) -> DataFrame:
    """Transactions, bills and totals of chosen customers; of all without a choice."""
    L = load_ledger(spark, root)
    return accounts.customer_page(_chosen(L, customer_ids), L.customers, L.transactions, L.bills)


def selected_payment_reminders(
    spark: SparkSession,
    root: str,
    customer_ids: list[int] | None = None,
    template: str = DEFAULT_REMINDER_TEMPLATE,
    outbox: str | None = None,
) -> DataFrame:
    """A reminder to chosen customers, queued in ``outbox`` (by default a fresh
    folder under the shared one), and what became of each of them."""
    L = load_ledger(spark, root)
    outbox = outbox or new_work_dir(spark, "selected-reminders")
    return jobs.run_selected_reminders(L, _chosen(L, customer_ids), template, L.close_date, outbox)


def credit_limit_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which a customer owed more than its credit limit."""
    L = load_ledger(spark, root)
    return accounts.credit_limit_episodes(L.customers, L.bills, L.transactions)


def collections_forecast(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Money owed on open bills by the week in which it is likely to come in."""
    L = load_ledger(spark, root)
    return accounts.collections_forecast(L.bills, days_to_pay(spark, root), _as_of(L, as_of))


def month_end_close(spark: SparkSession, root: str, month: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Every bill after closing the month: edits, billing, settlement and reminders.

    The books of ``root`` stay as they are; the run writes to a fresh warehouse.
    """
    day = _as_of(load_ledger(spark, root), as_of)
    warehouse = new_work_dir(spark, "month-end")
    closed = month_end.month_end_close(spark, warehouse, month or previous_month(day), day, base=root)
    return closed.drop("subtotal", "tax_amount", "sent_date")


def apply_incoming_payments(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Every bill that the payments of the feed change, with what was paid before and after.

    The books of ``root`` stay as they are; payments and bills go to a fresh warehouse.
    """
    day = as_of or load_ledger(spark, root).intake_date
    return jobs.run_incoming_payments(spark, new_work_dir(spark, "cash-application"), day, base=root)


def overdue_migration(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """How many open bills were paid or slid into a later bucket, from each month end to the next."""
    L = load_ledger(spark, root)
    return migration.overdue_migration(L.bills, L.transactions, _as_of(L, as_of))


def edit_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """Every edit and toggle with the value before and after it, or why it was refused."""
    L = load_ledger(spark, root)
    return trail.edit_audit_trail(L.ledger_edits, L.customers, L.transactions, L.bills)


def edit_impact(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The headline figures after each day's manual changes, and how far unpaid money moved."""
    L = load_ledger(spark, root)
    return impact.edit_impact(L.ledger_edits, L.customers, L.bills, _as_of(L, as_of))


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that share contact details, and the joint debt of their party."""
    L = load_ledger(spark, root)
    return parties.linked_accounts(L.customers, L.bills)


def notification_sweep_totals(spark: SparkSession, root: str, ticks: list[dt.date] | None = None) -> DataFrame:
    """Notices and amounts per date of a sweep, by default that of ``notification_sweep``."""
    L = load_ledger(spark, root)
    days = ticks if ticks is not None else [r["as_of"] for r in sweep_ticks(L).collect()]
    return sweep_totals.notification_sweep_totals(days, L.customers, L.bills, L.email_log)
