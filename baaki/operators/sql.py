"""Caller-supplied read-only SQL over the ledger.

The text must be one query (``SELECT`` or ``WITH ... SELECT``); commands,
DDL, inserts and several statements are refused before anything runs. The
check uses the session's own SQL parser. A query may name only the three ledger
tables and its own ``WITH`` tables, so it reads no files and no other views, and
it may not call functions that reach into the Java machine.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

LEDGER_VIEWS = ("customers", "transactions", "monthly_bills")
JVM_FUNCTIONS = ("reflect", "try_reflect", "java_method")
# Names that are only known once an expression is evaluated can't be checked.
COMPUTED_NAMES = ("ExpressionWithUnresolvedIdentifier", "PlanWithUnresolvedIdentifier")
TABLE_FUNCTIONS = ("UnresolvedTableValuedFunction", "UnresolvedTVFAliases")


class RefusedQuery(ValueError):
    """The SQL text is not a single read-only query."""


def check_read_only(spark: SparkSession, sql: str) -> None:
    """Raise ``RefusedQuery`` unless ``sql`` is one read-only query."""
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parseQuery(sql)
    except Exception as exc:
        raise RefusedQuery(f"not a single read-only query: {exc}") from None
    nodes = [(node.getClass().getSimpleName(), node) for node in _nodes(spark, plan)]
    own = {with_table._1().lower() for kind, node in nodes if kind == "UnresolvedWith" for with_table in _items(node.cteRelations())}
    for kind, node in nodes:
        if kind == "UnresolvedRelation":
            # A name of several parts is no ledger table.
            name = ".".join(_items(node.multipartIdentifier())).lower()
            if name not in own and name not in LEDGER_VIEWS:
                raise RefusedQuery(f"not a ledger table: {name}")
        if kind in TABLE_FUNCTIONS or kind in COMPUTED_NAMES:
            raise RefusedQuery("table functions and computed names are not allowed")
        if kind == "UnresolvedFunction" and list(_items(node.nameParts()))[-1].lower() in JVM_FUNCTIONS:
            raise RefusedQuery("calls into the Java machine are not allowed")


def _items(sequence) -> Iterator:
    return (sequence.apply(at) for at in range(sequence.size()))


def _nodes(spark: SparkSession, plan) -> Iterator:
    """Every operator and expression of a parsed query, with those of its subqueries and ``WITH`` tables."""
    holds_plan = spark._jvm.java.lang.Class.forName("org.apache.spark.sql.catalyst.expressions.PlanExpression")
    left = [(plan, True)]
    while left:
        node, is_plan = left.pop()
        yield node
        left += [(child, is_plan) for child in _items(node.children())]
        if is_plan:
            left += [(expression, False) for expression in _items(node.expressions())]
            if node.getClass().getSimpleName() == "UnresolvedWith":
                left += [(with_table._2(), True) for with_table in _items(node.cteRelations())]
        elif holds_plan.isInstance(node):
            left.append((node.plan(), True))


def register_ledger_views(customers: DataFrame, transactions: DataFrame, bills: DataFrame) -> None:
    """Register the ledger tables as temporary views for ad hoc SQL."""
    customers.createOrReplaceTempView("customers")
    transactions.createOrReplaceTempView("transactions")
    bills.createOrReplaceTempView("monthly_bills")


def ledger_sql(
    spark: SparkSession,
    customers: DataFrame,
    transactions: DataFrame,
    bills: DataFrame,
    sql: str,
    args: dict | None = None,
) -> DataFrame:
    """Run ``sql`` over views ``customers``, ``transactions`` and
    ``monthly_bills``; named parameters come from ``args``."""
    check_read_only(spark, sql)
    register_ledger_views(customers, transactions, bills)
    return spark.sql(sql, args or None)


# A sample question: unpaid bills and amount owed per customer.
UNPAID_BY_CUSTOMER = """
SELECT c.customer_id, c.name, COUNT(b.bill_id) AS unpaid_bills, CAST(SUM(b.due_amount) AS DECIMAL(18,2)) AS amount_owed
FROM customers c JOIN monthly_bills b ON b.customer_id = c.customer_id
WHERE b.status = 'Unpaid'
GROUP BY c.customer_id, c.name
"""

UNPAID_BY_CUSTOMER_SQL = UNPAID_BY_CUSTOMER
