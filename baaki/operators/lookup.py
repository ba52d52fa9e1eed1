"""Customer and transaction look-ups: search, directory, histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baaki.operators.ordering import global_position, group_scan

CUSTOMER_COLUMNS = (
    "customer_id", "name", "email", "phone", "address", "gst_number", "credit_limit",
    "payment_days_limit", "registration_date", "status", "reminder_preference",
)


def customers_by_id(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """Full rows of the customers whose id appears in ``ids``."""
    return customers.join(ids.select("customer_id"), "customer_id", "left_semi")


def search_customers(customers: DataFrame, term: str, status: str = "all") -> DataFrame:
    """Literal, case-insensitive substring search over name, e-mail and phone.

    ``contains`` matches literally, so ``%`` and ``_`` in the term are plain
    characters.
    """
    needle = F.lit(term.lower())
    hit = (
        F.coalesce(F.lower("name").contains(needle), F.lit(False))
        | F.coalesce(F.lower("email").contains(needle), F.lit(False))
        | F.coalesce(F.col("phone").contains(needle), F.lit(False))
    )
    out = customers.where(hit)
    if status != "all":
        out = out.where(F.col("status") == status)
    return out.select("customer_id", "name", "email", "phone", "status")


SEARCH_CUSTOMERS_SQL = """
SELECT customer_id, name, email, phone, status FROM customers
WHERE (contains(lower(name), lower($term)) OR contains(lower(email), lower($term)) OR contains(phone, lower($term)))
"""


def customer_directory(customers: DataFrame, limit: int | None = None) -> DataFrame:
    """All customers in binary name order, then id; with ``limit``, only the
    first rows (a top-k, no full numbering)."""
    order = [F.asc_nulls_first("name"), F.asc("customer_id")]
    cols = ["customer_id", "name", "email", "phone", "status"]
    if limit is not None:
        top = customers.select(*cols).orderBy(*order).limit(limit)
        return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"), *cols)
    ranked = global_position(customers, order)
    return ranked.select("position", *cols)


CUSTOMER_DIRECTORY_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY name COLLATE C NULLS FIRST, customer_id) AS position,
       customer_id, name, email, phone, status FROM customers
"""


def requested_customer_profiles(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Customers named by request entities written as a bare decimal id."""
    named = (
        requests.where(F.col("entity").rlike(r"^(0|[1-9][0-9]*)\z"))
        .select(F.col("entity").try_cast("long").alias("customer_id"))
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("request_count"))
    )
    return customers.join(named, "customer_id", "inner").select(*CUSTOMER_COLUMNS, "request_count")


REQUESTED_CUSTOMER_PROFILES_SQL = """
WITH n AS (SELECT TRY_CAST(entity AS BIGINT) AS customer_id, COUNT(*) AS request_count
           FROM api_requests WHERE regexp_full_match(entity, '(0|[1-9][0-9]*)') GROUP BY 1)
SELECT c.*, n.request_count FROM customers c JOIN n ON n.customer_id = c.customer_id
"""


def existing_signup_matches(signups: DataFrame, customers: DataFrame) -> DataFrame:
    """Pairs of sign-up and customer with exactly equal e-mails."""
    s = signups.select("seq", F.col("email").alias("_email")).where(F.col("_email").isNotNull())
    c = customers.select("customer_id", "name", "email", "status")
    return s.join(c, s["_email"] == c["email"], "inner").select("seq", "customer_id", "name", "email", "status")


EXISTING_SIGNUP_MATCHES_SQL = """
SELECT s.seq, c.customer_id, c.name, c.email, c.status
FROM signups s JOIN customers c ON c.email = s.email
"""


def transaction_history(transactions: DataFrame) -> DataFrame:
    """Each customer's transactions numbered newest first.

    A customer's history is unbounded and one customer may hold a large share
    of all rows, so numbering uses a range-partitioned scan instead of a
    window per customer.
    """
    rows = transactions.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "transaction_id", "transaction_type", "total_amount", "transaction_date", "status"
    )
    numbered = group_scan(
        rows, ["customer_id"], [F.desc_nulls_last("transaction_date"), F.desc("transaction_id")]
    )
    return numbered.select(
        "customer_id", F.col("position").cast("int").alias("position"), "transaction_id", "transaction_type",
        "total_amount", "transaction_date", "status",
    )


TRANSACTION_HISTORY_SQL = """
SELECT customer_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC, transaction_id DESC) AS INTEGER)
         AS position,
       transaction_id, transaction_type, total_amount, transaction_date, status
FROM ledger_txns WHERE customer_id IS NOT NULL
"""


def recent_transactions(transactions: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The latest k transactions of known customers.

    Joining every transaction to customers before the cut would shuffle the
    whole table for k rows. Instead the newest ``m`` transactions are taken
    with a top-k (no shuffle of the table), checked against customers, and
    ``m`` doubles until k rows survive or every row was a candidate. The
    loop only counts candidate rows, at most a few times k.
    """
    order = [F.desc_nulls_last("transaction_date"), F.desc("transaction_id")]
    cols = ["transaction_id", "customer_id", "transaction_type", "total_amount", "transaction_date", "status"]
    names = customers.select("customer_id", F.col("name").alias("customer_name"))
    m = max(2 * k, 16)
    while True:
        candidates = transactions.select(*cols).orderBy(*order).limit(m)
        joined = candidates.join(names, "customer_id", "inner")
        enough = joined.limit(k).count() >= k
        if enough or candidates.count() < m:
            break
        m *= 4
    top = joined.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "transaction_id", "customer_id", "customer_name", "transaction_type", "total_amount",
        "transaction_date", "status",
    )


RECENT_TRANSACTIONS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY t.transaction_date DESC, t.transaction_id DESC) AS INTEGER) AS position,
       t.transaction_id, t.customer_id, c.name AS customer_name, t.transaction_type, t.total_amount,
       t.transaction_date, t.status
FROM ledger_txns t JOIN customers c ON c.customer_id = t.customer_id
ORDER BY t.transaction_date DESC, t.transaction_id DESC LIMIT $k
"""


def customers_by_email(customers: DataFrame, emails: DataFrame) -> DataFrame:
    """Customers whose e-mail exactly equals one in ``emails`` (column
    ``email``), with the whole row also as JSON text, nulls kept."""
    wanted = emails.select("email").where(F.col("email").isNotNull()).distinct()
    hits = customers.join(wanted, "email", "left_semi")
    row_json = F.to_json(F.struct(*[F.col(c) for c in CUSTOMER_COLUMNS]), {"ignoreNullFields": "false"})
    return hits.select(*CUSTOMER_COLUMNS, row_json.alias("row_json"))
