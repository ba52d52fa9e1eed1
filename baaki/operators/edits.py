"""Field edits to customers, transactions and bills, and status toggles.

An edit batch is a table of ``(seq, id, field, new_value)``. Field names are
lower-cased (not trimmed) and checked against the editable fields of the
table; the id must exist; the value must parse for the field's type. Per
``(id, field)`` the valid edit with the highest ``seq`` wins. Nothing is
recomputed from the edited columns. The result is the next version of the
table plus the rejected edits with the first reason that applies.

Winning edits are chosen with ``max_by`` in a grouped aggregate and spread
into columns with a pivot over the fixed editable field list, so no step
needs the edits of one record in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from baaki.functions.parsing import parse_int, parse_iso_date, parse_money
from baaki.sources.schemas import BILLS, CUSTOMERS, TRANSACTIONS

TEXT, MONEY_FIELD, DATE, INT = "text", "money", "date", "int"


@dataclass(frozen=True)
class EditTarget:
    target: str
    key: str
    schema: T.StructType
    fields: dict[str, str]


CUSTOMER_EDITS = EditTarget(
    "customers",
    "customer_id",
    CUSTOMERS,
    {
        "name": TEXT, "email": TEXT, "phone": TEXT, "address": TEXT, "gst_number": TEXT,
        "credit_limit": MONEY_FIELD, "payment_days_limit": INT, "status": TEXT, "reminder_preference": TEXT,
    },
)
TRANSACTION_EDITS = EditTarget(
    "transactions",
    "transaction_id",
    TRANSACTIONS,
    {
        "amount": MONEY_FIELD, "tax_amount": MONEY_FIELD, "total_amount": MONEY_FIELD, "description": TEXT,
        "transaction_date": DATE, "due_date": DATE, "status": TEXT, "payment_mode": TEXT, "reference_number": TEXT,
    },
)
BILL_EDITS = EditTarget(
    "monthly_bills",
    "bill_id",
    BILLS,
    {
        "bill_month": TEXT, "subtotal": MONEY_FIELD, "tax_amount": MONEY_FIELD, "total_amount": MONEY_FIELD,
        "paid_amount": MONEY_FIELD, "due_amount": MONEY_FIELD, "bill_date": DATE, "due_date": DATE, "status": TEXT,
        "sent_date": DATE, "last_reminder_date": DATE, "reminder_count": INT,
    },
)


def _parse(kind: str, value: Column) -> Column:
    if kind == MONEY_FIELD:
        return parse_money(value)
    if kind == DATE:
        return parse_iso_date(value)
    if kind == INT:
        return parse_int(value)
    return value


def _parses(spec: EditTarget, field: Column, value: Column) -> Column:
    """True when ``value`` parses for the type of ``field``."""
    expr = None
    for name, kind in spec.fields.items():
        ok = _parse(kind, value).isNotNull()
        expr = F.when(field == name, ok) if expr is None else expr.when(field == name, ok)
    return F.coalesce(expr, F.lit(False))


def checked_edits(spec: EditTarget, table: DataFrame, edits: DataFrame) -> DataFrame:
    """The batch's ``set`` edits for this table with ``reason`` (null when
    valid)."""
    e = edits.where((F.col("target") == spec.target) & (F.col("action") == "set")).select(
        "seq", F.col(spec.key).alias("_id"), F.lower("field").alias("field"), "new_value"
    )
    ids = table.select(F.col(spec.key).alias("_id")).where(F.col("_id").isNotNull()).distinct()
    e = e.join(ids.withColumn("_exists", F.lit(True)), "_id", "left")
    allowed = F.coalesce(F.col("field").isin(*spec.fields), F.lit(False))
    reason = (
        F.when(~allowed, "field_not_allowed")
        .when(F.col("_exists").isNull(), "unknown_id")
        .when(F.col("new_value").isNull() | ~_parses(spec, F.col("field"), F.col("new_value")), "bad_value")
    )
    return e.withColumn("reason", reason).drop("_exists")


def _email_conflicts(checked: DataFrame, customers: DataFrame) -> DataFrame:
    """Mark e-mail edits that would give a customer an address another
    customer holds at batch start or claimed with a lower seq."""
    holders = (
        customers.where(F.col("email").isNotNull())
        .groupBy(F.col("email").alias("new_value"))
        .agg(F.min("customer_id").alias("_h_lo"), F.max("customer_id").alias("_h_hi"))
    )
    is_email = (F.col("field") == "email") & F.col("reason").isNull()
    c = checked.join(holders, "new_value", "left")
    held_by_other = F.col("_h_lo").isNotNull() & ((F.col("_h_lo") != F.col("_id")) | (F.col("_h_hi") != F.col("_id")))
    c = c.withColumn("reason", F.when(is_email & held_by_other, "duplicate_email").otherwise(F.col("reason")))
    claims = (
        c.where((F.col("field") == "email") & F.col("reason").isNull())
        .groupBy("new_value")
        .agg(F.min_by("_id", "seq").alias("_claimer"))
    )
    c = c.join(claims, "new_value", "left")
    lost = (F.col("field") == "email") & F.col("reason").isNull() & (F.col("_claimer") != F.col("_id"))
    return c.withColumn("reason", F.when(lost, "duplicate_email").otherwise(F.col("reason"))).drop(
        "_h_lo", "_h_hi", "_claimer"
    )


def reviewed_edits(spec: EditTarget, table: DataFrame, edits: DataFrame) -> DataFrame:
    """The batch's ``set`` edits for a table with the ``reason`` of those that are refused."""
    checked = checked_edits(spec, table, edits)
    return _email_conflicts(checked, table) if spec is CUSTOMER_EDITS else checked


def parsed_text(spec: EditTarget, field: Column, value: Column) -> Column:
    """A valid new value as it is stored, written as text."""
    text = value
    for name, kind in spec.fields.items():
        if kind != TEXT:
            text = F.when(field == name, _parse(kind, value).cast("string")).otherwise(text)
    return text


def parsed_value(spec: EditTarget, field: str, value: Column) -> Column:
    """A valid new value in the type of its field."""
    return _parse(spec.fields[field], value).cast(spec.schema[field].dataType)


def apply_edits(spec: EditTarget, table: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(next table, rejects) for one edit batch."""
    checked = reviewed_edits(spec, table, edits)
    rejects = checked.where(F.col("reason").isNotNull()).select(
        "seq", F.lit(spec.target).alias("target"), F.col("_id").alias("record_id"), "field", "new_value", "reason"
    )
    winners = (
        checked.where(F.col("reason").isNull())
        .groupBy("_id", "field")
        .agg(F.max_by("new_value", "seq").alias("v"))
        .groupBy("_id")
        .pivot("field", list(spec.fields))
        .agg(F.first("v"))
    )
    winners = winners.select("_id", *[F.col(f).alias(f"_new_{f}") for f in spec.fields])
    joined = table.join(winners, table[spec.key] == winners["_id"], "left")
    cols = []
    for f in spec.schema.fields:
        if f.name in spec.fields:
            new = parsed_value(spec, f.name, F.col(f"_new_{f.name}"))
            col = F.when(F.col(f"_new_{f.name}").isNotNull(), new).otherwise(F.col(f.name))
        else:
            col = F.col(f.name)
        cols.append(col.cast(f.dataType).alias(f.name))
    return joined.select(*cols), rejects


def apply_customer_edits(customers: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(next customers table, rejected edits)."""
    return apply_edits(CUSTOMER_EDITS, customers, edits)


def apply_transaction_edits(transactions: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(next transactions table, rejected edits)."""
    return apply_edits(TRANSACTION_EDITS, transactions, edits)


def apply_bill_edits(bills: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(next bills table, rejected edits)."""
    return apply_edits(BILL_EDITS, bills, edits)


def toggle_customer_status(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each toggle in turn: ``Inactive`` becomes ``Active`` and any
    other status, null included, becomes ``Inactive``. After the first
    toggle the status alternates, so only the count matters."""
    counts = (
        edits.where((F.col("target") == "customers") & (F.col("action") == "toggle") & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("toggle_count"))
    )
    joined = customers.select("customer_id", "status").join(counts, "customer_id", "left")
    n = F.coalesce("toggle_count", F.lit(0)).cast("long")
    first = F.when(F.col("status") == "Inactive", "Active").otherwise("Inactive")
    flipped_first = F.when(first == "Active", "Inactive").otherwise("Active")
    status = F.when(n == 0, F.col("status")).when(n % 2 == 1, first).otherwise(flipped_first)
    return joined.select("customer_id", status.alias("status"), n.alias("toggle_count"))


def after_toggles(status: Column, toggles: Column) -> Column:
    """A status after a number of toggles: the first one makes ``Inactive`` of all but itself, then they alternate."""
    first = F.when(status.eqNullSafe(F.lit("Inactive")), "Active").otherwise("Inactive")
    other = F.when(status.eqNullSafe(F.lit("Inactive")), "Inactive").otherwise("Active")
    return F.when(toggles == 0, status).when(toggles % 2 == 1, first).otherwise(other)


def status_in_turn(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """Each customer's ``status`` after its status edits and toggles, taken together in ``seq`` order."""
    checked = checked_edits(CUSTOMER_EDITS, customers, edits).where((F.col("field") == "status") & F.col("reason").isNull())
    last = checked.groupBy(F.col("_id").alias("customer_id")).agg(
        F.max("seq").alias("set_seq"), F.max_by("new_value", "seq").alias("set_status")
    )
    toggles = edits.where((F.col("target") == "customers") & (F.col("action") == "toggle")).select("customer_id", "seq")
    toggles = toggles.join(last, "customer_id", "left").where(F.col("set_seq").isNull() | (F.col("seq") > F.col("set_seq")))
    counts = toggles.groupBy("customer_id").agg(F.count("*").alias("toggles"))
    found = customers.select("customer_id", "status").join(last, "customer_id", "left").join(counts, "customer_id", "left")
    start = F.coalesce("set_status", "status")
    return found.select("customer_id", after_toggles(start, F.coalesce("toggles", F.lit(0))).alias("status"))


TOGGLE_CUSTOMER_STATUS_SQL = """
WITH t AS (SELECT customer_id, COUNT(*) AS n FROM ledger_edits
           WHERE target = 'customers' AND action = 'toggle' AND customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_id,
       CASE WHEN COALESCE(t.n, 0) = 0 THEN c.status
            WHEN t.n % 2 = 1 THEN CASE WHEN c.status = 'Inactive' THEN 'Active' ELSE 'Inactive' END
            ELSE CASE WHEN c.status = 'Inactive' THEN 'Inactive' ELSE 'Active' END END AS status,
       CAST(COALESCE(t.n, 0) AS BIGINT) AS toggle_count
FROM customers c LEFT JOIN t ON t.customer_id = c.customer_id
"""


_SQL_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _sql_bad(kind: str) -> str:
    if kind == MONEY_FIELD:
        return (
            f"NOT regexp_full_match(new_value, '{_SQL_DECIMAL}') "
            "OR TRY_CAST(ROUND(TRY_CAST(new_value AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) IS NULL"
        )
    if kind == DATE:
        return "NOT regexp_full_match(new_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_STRPTIME(new_value, '%Y-%m-%d') IS NULL"
    if kind == INT:
        return "NOT regexp_full_match(new_value, '[+-]?[0-9]+') OR TRY_CAST(new_value AS INTEGER) IS NULL"
    return "false"


def _sql_value(kind: str, col: str) -> str:
    if kind == MONEY_FIELD:
        return f"CAST(ROUND(CAST({col} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))"
    if kind == DATE:
        return f"CAST(strptime({col}, '%Y-%m-%d') AS DATE)"
    if kind == INT:
        return f"CAST({col} AS INTEGER)"
    return col


def edits_sql(spec: EditTarget, stored: str) -> str:
    """DuckDB SQL stating the next table for one edit batch."""
    fields = ", ".join(f"'{f}'" for f in spec.fields)
    bad = " OR ".join(f"(field = '{f}' AND ({_sql_bad(k)}))" for f, k in spec.fields.items())
    email = spec is CUSTOMER_EDITS
    pivot = ",\n         ".join(f"MAX(CASE WHEN field = '{f}' THEN v END) AS \"{f}\"" for f in spec.fields)
    cols = []
    for f in spec.schema.fields:
        if f.name in spec.fields:
            cols.append(f"CASE WHEN p.\"{f.name}\" IS NOT NULL THEN {_sql_value(spec.fields[f.name], 'p.\"' + f.name + '\"')} ELSE t.{f.name} END AS {f.name}")
        else:
            cols.append(f"t.{f.name}")
    conflict = ""
    last = "v"
    if email:
        conflict = """,
held AS (SELECT email, MIN(customer_id) AS lo, MAX(customer_id) AS hi FROM customers WHERE email IS NOT NULL GROUP BY 1),
v2 AS (SELECT v.seq, v.id, v.field, v.new_value,
              CASE WHEN v.reason IS NULL AND v.field = 'email' AND h.email IS NOT NULL AND (h.lo <> v.id OR h.hi <> v.id)
                   THEN 'duplicate_email' ELSE v.reason END AS reason
       FROM v LEFT JOIN held h ON h.email = v.new_value),
claim AS (SELECT new_value, arg_min(id, seq) AS claimer FROM v2 WHERE field = 'email' AND reason IS NULL GROUP BY 1),
v3 AS (SELECT v2.seq, v2.id, v2.field, v2.new_value,
              CASE WHEN v2.reason IS NULL AND v2.field = 'email' AND claim.claimer <> v2.id THEN 'duplicate_email'
                   ELSE v2.reason END AS reason
       FROM v2 LEFT JOIN claim ON claim.new_value = v2.new_value)"""
        last = "v3"
    return f"""
WITH e AS (
  SELECT seq, {spec.key} AS id, lower(field) AS field, new_value FROM ledger_edits
  WHERE target = '{spec.target}' AND action = 'set'),
v AS (
  SELECT e.*, CASE
      WHEN field IS NULL OR field NOT IN ({fields}) THEN 'field_not_allowed'
      WHEN id IS NULL OR id NOT IN (SELECT {spec.key} FROM {stored} WHERE {spec.key} IS NOT NULL) THEN 'unknown_id'
      WHEN new_value IS NULL OR {bad} THEN 'bad_value' END AS reason
  FROM e){conflict},
w AS (SELECT id, field, arg_max(new_value, seq) AS v FROM {last} WHERE reason IS NULL GROUP BY 1, 2),
p AS (SELECT id,
         {pivot}
      FROM w GROUP BY 1)
SELECT {", ".join(cols)}
FROM {stored} t LEFT JOIN p ON p.id = t.{spec.key}
"""


APPLY_CUSTOMER_EDITS_SQL = edits_sql(CUSTOMER_EDITS, "customers")
APPLY_TRANSACTION_EDITS_SQL = edits_sql(TRANSACTION_EDITS, "ledger_txns")
APPLY_BILL_EDITS_SQL = edits_sql(BILL_EDITS, "monthly_bills")
