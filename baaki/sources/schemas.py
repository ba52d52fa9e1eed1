"""Declared schemas of the ledger tables, with column defaults.

Money is decimal(18,2), tax rates decimal(5,2), ids bigint and dates date.
A column absent from a stored table reads as its default (or null).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(5, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_id", T.LongType()),
    ("name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("address", T.StringType()),
    ("gst_number", T.StringType()),
    ("credit_limit", MONEY),
    ("payment_days_limit", T.IntegerType()),
    ("registration_date", T.DateType()),
    ("status", T.StringType()),
    ("reminder_preference", T.StringType()),
)

TRANSACTIONS = _schema(
    ("transaction_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("transaction_type", T.StringType()),
    ("amount", MONEY),
    ("tax_amount", MONEY),
    ("total_amount", MONEY),
    ("description", T.StringType()),
    ("transaction_date", T.DateType()),
    ("due_date", T.DateType()),
    ("status", T.StringType()),
    ("payment_mode", T.StringType()),
    ("reference_number", T.StringType()),
)

BILLS = _schema(
    ("bill_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("bill_number", T.StringType()),
    ("bill_month", T.StringType()),
    ("subtotal", MONEY),
    ("tax_amount", MONEY),
    ("total_amount", MONEY),
    ("paid_amount", MONEY),
    ("due_amount", MONEY),
    ("bill_date", T.DateType()),
    ("due_date", T.DateType()),
    ("status", T.StringType()),
    ("sent_date", T.DateType()),
    ("last_reminder_date", T.DateType()),
    ("reminder_count", T.IntegerType()),
)

EMAIL_LOG = _schema(
    ("log_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("email_type", T.StringType()),
    ("sent_date", T.DateType()),
    ("status", T.StringType()),
    ("message", T.StringType()),
)

PRODUCTS = _schema(
    ("product_id", T.LongType()),
    ("name", T.StringType()),
    ("description", T.StringType()),
    ("hsn_code", T.StringType()),
    ("price", MONEY),
    ("tax_rate", RATE),
    ("category", T.StringType()),
    ("stock_quantity", T.IntegerType()),
    ("unit", T.StringType()),
)

HOLIDAYS = _schema(("holiday_date", T.DateType()), ("name", T.StringType()))

INVOICE_LINES = _schema(
    ("line_id", T.LongType()),
    ("transaction_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("amount", MONEY),
)

TXN_FEED = _schema(
    ("transaction_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("transaction_type", T.StringType()),
    ("amount", T.StringType()),
    ("transaction_date", T.DateType()),
    ("description", T.StringType()),
    ("payment_mode", T.StringType()),
    ("reference_number", T.StringType()),
    ("submitted_at", T.TimestampType()),
)

SIGNUPS = _schema(
    ("seq", T.LongType()),
    ("name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("address", T.StringType()),
    ("gst_number", T.StringType()),
    ("credit_limit", T.StringType()),
    ("payment_days", T.StringType()),
    ("submitted_at", T.TimestampType()),
)

LEDGER_EDITS = _schema(
    ("seq", T.LongType()),
    ("target", T.StringType()),
    ("action", T.StringType()),
    ("customer_id", T.LongType()),
    ("transaction_id", T.LongType()),
    ("bill_id", T.LongType()),
    ("field", T.StringType()),
    ("new_value", T.StringType()),
    ("edited_at", T.TimestampType()),
)

API_REQUESTS = _schema(
    ("request_id", T.LongType()),
    ("entity", T.StringType()),
    ("kind", T.StringType()),
    ("ts", T.TimestampType()),
)

MODEL_REPLIES = _schema(
    ("reply_id", T.LongType()),
    ("request_id", T.LongType()),
    ("status_code", T.IntegerType()),
    ("body", T.StringType()),
    ("received_at", T.TimestampType()),
)

REMINDER_SCHEDULE = _schema(
    ("bill_id", T.LongType()),
    ("reminder_type", T.StringType()),
    ("reminder_date", T.DateType()),
    ("status", T.StringType()),
    ("sent_date", T.DateType()),
)

# Logical table name -> (stored table name, schema, column defaults).
# Defaults are those of the ledger's declared DDL.
TABLES: dict[str, tuple[str, T.StructType, dict[str, object]]] = {
    "customers": (
        "customers",
        CUSTOMERS,
        {"credit_limit": "5000", "payment_days_limit": 30, "status": "Active", "reminder_preference": "email"},
    ),
    "transactions": ("ledger_txns", TRANSACTIONS, {"tax_amount": "0", "status": "Unpaid"}),
    "bills": (
        "monthly_bills",
        BILLS,
        {"tax_amount": "0", "paid_amount": "0", "status": "Unpaid", "reminder_count": 0},
    ),
    "email_log": ("email_log", EMAIL_LOG, {}),
    "products": ("products", PRODUCTS, {"tax_rate": "18", "stock_quantity": 0, "unit": "piece"}),
    "holidays": ("holidays", HOLIDAYS, {}),
    "invoice_lines": ("invoice_lines", INVOICE_LINES, {}),
    "txn_feed": ("txn_feed", TXN_FEED, {}),
    "signups": ("signups", SIGNUPS, {}),
    "ledger_edits": ("ledger_edits", LEDGER_EDITS, {}),
    "api_requests": ("api_requests", API_REQUESTS, {}),
    "model_replies": ("model_replies", MODEL_REPLIES, {}),
}
