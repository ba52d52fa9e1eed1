"""Integrity audit of the ledger: every broken key, not-null, unique or
reference rule, one row per offending row.

Parquet cannot enforce the ledger's declared constraints, so they are
checked after the fact. Each table is scanned once for its null checks;
duplicates are found by a grouped count and the offending rows by a semi join
against the repeated values, so no list of offending rows gathers in one task.
Values are dealt into partitions of bounded size first. References are looked
up in a hash table of a part of the customers, so the rows aren't sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baaki.session import dealt

NOT_NULL = {
    "customers": ("name", "email", "phone", "registration_date"),
    "transactions": ("transaction_type", "amount", "total_amount", "transaction_date"),
    "monthly_bills": ("bill_number", "bill_month", "subtotal", "total_amount", "due_amount", "bill_date", "due_date"),
    "email_log": ("email_type", "sent_date", "status"),
    "products": ("name", "price"),
}
KEYS = {
    "customers": "customer_id",
    "transactions": "transaction_id",
    "monthly_bills": "bill_id",
    "email_log": "log_id",
    "products": "product_id",
}
UNIQUE = {"customers": "email", "monthly_bills": "bill_number"}
WITH_CUSTOMER = ("transactions", "monthly_bills", "email_log")


def _repeated(df: DataFrame, column: str, key: str, count: int) -> DataFrame:
    """``row_key`` of the rows whose value in ``column`` is on more than one row."""
    values = df.where(F.col(column).isNotNull()).select(F.col(column).alias("value"), F.col(key).alias("row_key"))
    values = dealt(values, "value", count)
    repeated = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("value")
    return values.join(repeated.hint("shuffle_hash"), "value", "left_semi").select("row_key")


def _violations(name: str, df: DataFrame, customer_ids: DataFrame) -> DataFrame:
    key = KEYS[name]
    checks = [F.when(F.col(key).isNull(), F.lit("pk_null"))]
    checks += [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL[name]]
    nulls = df.select(
        F.col(key).alias("row_key"), F.explode(F.filter(F.array(*checks), lambda r: r.isNotNull())).alias("rule")
    )
    count = df.count()
    parts = [nulls, _repeated(df, key, key, count).withColumn("rule", F.lit("pk_duplicate"))]
    if name in UNIQUE:
        col = UNIQUE[name]
        parts.append(_repeated(df, col, key, count).withColumn("rule", F.lit(f"unique:{col}")))
    if name in WITH_CUSTOMER:
        parts.append(
            df.where(F.col("customer_id").isNotNull())
            .join(customer_ids.hint("shuffle_hash"), "customer_id", "left_anti")
            .select(F.col(key).alias("row_key"), F.lit("fk:customer_id").alias("rule"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(name).alias("table_name"), "rule", F.col("row_key").cast("long"))


def audit_ledger(
    customers: DataFrame, transactions: DataFrame, bills: DataFrame, email_log: DataFrame, products: DataFrame
) -> DataFrame:
    """All rule violations of the five ledger tables."""
    tables = {
        "customers": customers,
        "transactions": transactions,
        "monthly_bills": bills,
        "email_log": email_log,
        "products": products,
    }
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull())
    out = None
    for name, df in tables.items():
        v = _violations(name, df, ids)
        out = v if out is None else out.unionByName(v)
    return out


AUDIT_LEDGER_SQL = """
SELECT 'customers' AS table_name, 'not_null:name' AS rule, customer_id AS row_key FROM customers WHERE name IS NULL
UNION ALL SELECT 'customers', 'pk_null', customer_id FROM customers WHERE customer_id IS NULL
UNION ALL SELECT 'customers', 'not_null:email', customer_id FROM customers WHERE email IS NULL
UNION ALL SELECT 'customers', 'not_null:phone', customer_id FROM customers WHERE phone IS NULL
UNION ALL SELECT 'customers', 'not_null:registration_date', customer_id FROM customers WHERE registration_date IS NULL
UNION ALL SELECT 'customers', 'pk_duplicate', customer_id FROM customers
  WHERE customer_id IN (SELECT customer_id FROM customers GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'customers', 'unique:email', customer_id FROM customers
  WHERE email IN (SELECT email FROM customers WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'transactions', 'pk_null', transaction_id FROM ledger_txns WHERE transaction_id IS NULL
UNION ALL SELECT 'transactions', 'pk_duplicate', transaction_id FROM ledger_txns
  WHERE transaction_id IN (SELECT transaction_id FROM ledger_txns GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'transactions', 'not_null:transaction_type', transaction_id FROM ledger_txns WHERE transaction_type IS NULL
UNION ALL SELECT 'transactions', 'not_null:amount', transaction_id FROM ledger_txns WHERE amount IS NULL
UNION ALL SELECT 'transactions', 'not_null:total_amount', transaction_id FROM ledger_txns WHERE total_amount IS NULL
UNION ALL SELECT 'transactions', 'not_null:transaction_date', transaction_id FROM ledger_txns WHERE transaction_date IS NULL
UNION ALL SELECT 'transactions', 'fk:customer_id', transaction_id FROM ledger_txns
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'monthly_bills', 'pk_null', bill_id FROM monthly_bills WHERE bill_id IS NULL
UNION ALL SELECT 'monthly_bills', 'pk_duplicate', bill_id FROM monthly_bills
  WHERE bill_id IN (SELECT bill_id FROM monthly_bills GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'monthly_bills', 'not_null:' || c, bill_id FROM (
  SELECT bill_id, unnest([CASE WHEN bill_number IS NULL THEN 'bill_number' END, CASE WHEN bill_month IS NULL THEN 'bill_month' END,
                          CASE WHEN subtotal IS NULL THEN 'subtotal' END, CASE WHEN total_amount IS NULL THEN 'total_amount' END,
                          CASE WHEN due_amount IS NULL THEN 'due_amount' END, CASE WHEN bill_date IS NULL THEN 'bill_date' END,
                          CASE WHEN due_date IS NULL THEN 'due_date' END]) AS c FROM monthly_bills) WHERE c IS NOT NULL
UNION ALL SELECT 'monthly_bills', 'unique:bill_number', bill_id FROM monthly_bills
  WHERE bill_number IN (SELECT bill_number FROM monthly_bills WHERE bill_number IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'monthly_bills', 'fk:customer_id', bill_id FROM monthly_bills
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'email_log', 'pk_null', log_id FROM email_log WHERE log_id IS NULL
UNION ALL SELECT 'email_log', 'pk_duplicate', log_id FROM email_log
  WHERE log_id IN (SELECT log_id FROM email_log GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'email_log', 'not_null:email_type', log_id FROM email_log WHERE email_type IS NULL
UNION ALL SELECT 'email_log', 'not_null:sent_date', log_id FROM email_log WHERE sent_date IS NULL
UNION ALL SELECT 'email_log', 'not_null:status', log_id FROM email_log WHERE status IS NULL
UNION ALL SELECT 'email_log', 'fk:customer_id', log_id FROM email_log
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'products', 'pk_null', product_id FROM products WHERE product_id IS NULL
UNION ALL SELECT 'products', 'pk_duplicate', product_id FROM products
  WHERE product_id IN (SELECT product_id FROM products GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'products', 'not_null:name', product_id FROM products WHERE name IS NULL
UNION ALL SELECT 'products', 'not_null:price', product_id FROM products WHERE price IS NULL
"""
