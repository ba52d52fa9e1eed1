"""Closing a month: edits, billing, settlement and reminders as one run.

Each step works on what the one before left, and everything that the run changes is
published by one commit record. A run that stops before it has no effect and can be
started again; messages are queued from the record, so a stop after it loses none.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from baaki.config import DEFAULT, Config
from baaki.operators import billing, dunning, edits, messages, settlement
from baaki.session import shared_dir
from baaki.sources import commits, sinks
from baaki.sources.ledger import load_ledger
from baaki.sources.schemas import BILLS, CUSTOMERS

MESSAGES = T.StructType([f for f in sinks.OUTBOX_SCHEMA.fields if f.name != "message_key"])
CLOSED_BILLS = T.StructType([*BILLS.fields, T.StructField("settled_date", T.DateType())])


def deliver_messages(spark: SparkSession, warehouse: str) -> None:
    """Queue the messages of the last finished run, unless they are queued already."""
    last = commits.read_parts(spark, warehouse, "messages", MESSAGES, last_only=True)
    sinks.write_outbox(last, os.path.join(warehouse, "outbox"), counts=False)


def due_notices(
    bills: DataFrame, customers: DataFrame, log: DataFrame, as_of: dt.date, cfg: Config = DEFAULT
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The bills to remind of on a day, and the log rows and messages of all notices due on it."""
    reminders = dunning.overdue_reminders(bills, customers, as_of, cfg).dropDuplicates(["bill_id"]).checkpoint(eager=True)
    alerts = dunning.credit_alerts(customers, bills, log, as_of, cfg).dropDuplicates(["customer_id"])
    alerts = alerts.join(customers.select("customer_id", "name"), "customer_id").checkpoint(eager=True)
    last_id = log.agg(F.coalesce(F.max("log_id"), F.lit(0)).alias("base"))
    log_rows = dunning.notification_log_rows(reminders, alerts, as_of, last_id, cfg.currency_symbol)
    notices = messages.overdue_notice_messages(reminders, as_of, cfg)
    notices = notices.unionByName(messages.credit_notice_messages(alerts, as_of, cfg))
    return reminders, log_rows, notices


def send_notices(spark: SparkSession, warehouse: str, as_of: dt.date, cfg: Config = DEFAULT) -> DataFrame:
    """Send the notices due on a day and record them in the ledger; returns all messages of the day.

    Only the reminded bills and the new log rows are written. A second run on the day
    finds them recorded and sends only what has become due since.
    """
    deliver_messages(spark, warehouse)
    L = load_ledger(spark, warehouse)
    reminders, log_rows, notices = due_notices(L.bills, L.customers, L.email_log, as_of, cfg)
    if not notices.isEmpty():
        reminded = L.bills.join(reminders.select("bill_id"), "bill_id", "left_semi")
        parts = {
            "monthly_bills_changed": dunning.mark_reminded(reminded, reminders, as_of).select(*BILLS.fieldNames()),
            "email_log_added": log_rows,
            "messages": notices.select(*MESSAGES.fieldNames()),
        }
        commits.commit(spark, warehouse, {}, parts)
        deliver_messages(spark, warehouse)
    return commits.read_parts(spark, warehouse, "messages", MESSAGES).where(F.col("message_date") == F.lit(as_of))


def month_end_close(
    spark: SparkSession, warehouse: str, month: str, as_of: dt.date, cfg: Config = DEFAULT, base: str | None = None
) -> DataFrame:
    """Close ``month`` on the books of ``warehouse``; returns every bill as it then stands.

    All open edits and toggles are applied, the month is billed, payments are settled
    and the reminders of ``as_of`` go out. A second run with nothing new changes no row
    and sends nothing. Tables that the warehouse doesn't hold yet are read from ``base``.
    """
    shared_dir(spark)
    deliver_messages(spark, warehouse)
    L = load_ledger(spark, warehouse, base=base)
    taken = commits.read_parts(spark, warehouse, "edits_taken", T.StructType([L.ledger_edits.schema["seq"]]))
    pending = L.ledger_edits.join(taken, "seq", "left_anti").checkpoint(eager=True)

    customers, customer_rejects = edits.apply_customer_edits(L.customers, pending)
    in_turn = edits.status_in_turn(L.customers, pending).withColumnRenamed("status", "final_status")
    customers = customers.join(in_turn, "customer_id", "left").withColumn("status", F.col("final_status"))
    customers = customers.select(*CUSTOMERS.fieldNames()).checkpoint(eager=True)
    transactions, transaction_rejects = edits.apply_transaction_edits(L.transactions, pending)
    edited_bills, bill_rejects = edits.apply_bill_edits(L.bills, pending)
    edited_bills = edited_bills.checkpoint(eager=True)

    new_bills = billing.monthly_billing_run(customers, transactions, edited_bills, month, as_of, cfg).checkpoint(eager=True)
    bills = edited_bills.unionByName(new_bills)
    settled = settlement.settle_payments(bills, transactions)
    bills = settlement.with_settlement(bills, settled).checkpoint(eager=True)

    reminders, log_rows, notices = due_notices(bills, customers, L.email_log, as_of, cfg)
    invoices = messages.invoice_messages(new_bills, customers, month, cfg).select(
        F.lit("invoice").alias("kind"), F.col("bill_id").alias("entity_id"), F.lit(as_of).alias("message_date"),
        "recipient", "subject", "body",
    )

    rejects = customer_rejects.unionByName(transaction_rejects).unionByName(bill_rejects)
    paths = commits.commit(
        spark,
        warehouse,
        {
            "customers": customers,
            "ledger_txns": transactions,
            "monthly_bills": dunning.mark_reminded(bills, reminders, as_of),
        },
        {
            "edits_taken": pending.select("seq"),
            "rejects": rejects,
            "email_log_added": log_rows,
            "messages": invoices.unionByName(notices).select(*MESSAGES.fieldNames()),
        },
    )
    deliver_messages(spark, warehouse)
    return spark.read.schema(CLOSED_BILLS).parquet(paths["monthly_bills"])
