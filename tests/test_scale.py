"""Properties that matter at scale: results do not depend on partitioning,
a hot customer is spread over many tasks, filters reach the Parquet scan
and batch plans run no Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from baaki import session
from baaki.operators import audit, billing
from baaki.operators.ordering import global_position, group_scan
from baaki.plans import catalog
from baaki.sources.ledger import load_ledger
from baaki.sources.schemas import EMAIL_LOG, PRODUCTS
from tests.builders import bill, customer, table, txn
from tests.helpers import bag


def skewed(spark, n=4000):
    """Made-up rows where customer 1 holds three quarters of the rows."""
    return spark.range(n).select(
        F.when(F.col("id") % 4 != 0, F.lit(1)).otherwise(F.col("id") % 37 + 2).cast("long").alias("customer_id"),
        F.col("id").alias("transaction_id"),
        F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 400).cast("int")).alias("transaction_date"),
        ((F.col("id") % 13) - 3).cast("decimal(18,2)").alias("amount"),
    )


def test_group_scan_matches_window_under_skew(spark):
    df = skewed(spark)
    order = [F.asc("transaction_date"), F.asc("transaction_id")]
    w = Window.partitionBy("customer_id").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    with_run = df.withColumn("run_amount", F.sum("amount").over(upto))
    expected = with_run.select(
        "transaction_id",
        F.row_number().over(w).alias("position"),
        "run_amount",
        F.max("run_amount").over(upto).alias("max_run_amount"),
        F.lag("transaction_date").over(w).alias("prev_transaction_date"),
    )
    cols = ["transaction_id", "position", "run_amount", "max_run_amount", "prev_transaction_date"]
    for parts in (1, 3, 16):
        got = group_scan(
            df, ["customer_id"], order, sums=["amount"], running_max_of="amount", previous=["transaction_date"], partitions=parts
        )
        assert bag(got.select(*cols).collect()) == bag(expected.collect())


def test_hot_customer_spans_partitions(spark):
    df = skewed(spark)
    ranged = df.repartitionByRange(16, "customer_id", "transaction_date", "transaction_id")
    parts = ranged.where(F.col("customer_id") == 1).select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 8


def test_global_position_is_gap_free(spark):
    df = skewed(spark)
    got = global_position(df, [F.desc("transaction_date"), F.asc("transaction_id")], partitions=7)
    positions = [r["position"] for r in got.orderBy("position").select("position").collect()]
    assert positions == list(range(1, df.count() + 1))
    first = got.orderBy("position").first()
    assert first["transaction_date"] == df.agg(F.max("transaction_date")).first()[0]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_scan(spark, small_root):
    L = load_ledger(spark, small_root)
    plan = _plan(billing.billable_totals(L.transactions, "2025-05"))
    assert "PushedFilters" in plan and "transaction_date" in plan.split("PushedFilters")[1][:400]


def test_batch_reports_run_no_python(spark, small_root):
    for fn in (
        catalog.customer_balances,
        catalog.dashboard_kpis,
        catalog.frequent_sales,
        catalog.payment_profile,
        catalog.statement_lines,
        catalog.risk_scores,
        catalog.audit_ledger,
        catalog.ingest_transaction_feed,
        catalog.notice_payment_response,
    ):
        plan = _plan(fn(spark, small_root))
        assert "Python" not in plan and "ArrowEval" not in plan, fn.__name__


def test_audit_deals_values_into_partitions_of_bounded_size(spark, monkeypatch):
    customers = table(spark, "customers", [customer(i) for i in range(1, 6)])
    rows = [txn(i, 1 + i % 5) for i in range(30)] + [txn(7, 1), txn(31, 9)]
    transactions, bills = table(spark, "transactions", rows), table(spark, "bills", [bill(1, 1), bill(2, 2)])
    others = [spark.createDataFrame([], schema) for schema in (EMAIL_LOG, PRODUCTS)]
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    found = audit.audit_ledger(customers, transactions, bills, *others)
    plan = _plan(found)
    assert "4), REPARTITION_BY_NUM" in plan and "SortMergeJoin" not in plan
    rules = [(r["rule"], r["row_key"]) for r in found.where("table_name = 'transactions'").collect()]
    assert sorted(rules) == [("fk:customer_id", 31), ("pk_duplicate", 7), ("pk_duplicate", 7)]


def test_latest_k_uses_partial_group_limit(spark, small_root):
    plan = _plan(catalog.history_digest(spark, small_root))
    assert "WindowGroupLimit" in plan


def test_results_do_not_depend_on_session_time_zone(spark, small_root):
    names = ("stream_transaction_feed", "daily_sales_stream", "ingest_transaction_feed", "register_signups")
    before = {n: bag(getattr(catalog, n)(spark, small_root).collect()) for n in names}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = {n: bag(getattr(catalog, n)(spark, small_root).collect()) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
