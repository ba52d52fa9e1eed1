"""Late-payment model: which open bills are likely to be paid late.

A bill due before ``as_of`` is labelled late when the payment allocation
gives it no settlement date or one after its due date. Features of a bill
use only what was known before its bill date:

* outcomes of the customer's earlier bills that were already decided: a
  bill counts as paid on time from its settlement date, or as late from the
  day after its due date;
* what the customer had been billed and had paid before the bill date, and
  the backlog between the two;
* days since the customer's last payment, payment terms and bill size.

Every as-of lookup unions dated events with the bills and runs a window per
customer over distinct days, so a window spans at most the calendar of
the data whatever a customer's row count. Training and scoring are Spark ML
(gradient-boosted trees) on the executors.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baaki.operators.settlement import settle_payments

FEATURES = (
    "prior_decided",
    "prior_late",
    "prior_late_rate",
    "billed_before",
    "paid_before",
    "backlog",
    "backlog_ratio",
    "days_since_payment",
    "terms",
)


def _as_of_sums(bills: DataFrame, events: DataFrame, value_cols: list[str]) -> DataFrame:
    """Per bill: sums of ``value_cols`` over the customer's events dated
    strictly before the bill date. ``events`` has customer_id, day and the
    value columns; it is reduced to one row per customer and day first."""
    daily = events.groupBy("customer_id", "day").agg(*[F.sum(c).alias(c) for c in value_cols])
    marks = bills.select("customer_id", F.col("bill_date").alias("day")).distinct()
    rows = daily.withColumn("_bill", F.lit(False)).unionByName(
        marks.select("customer_id", "day", *[F.lit(None).cast("double").alias(c) for c in value_cols], F.lit(True).alias("_bill")),
        allowMissingColumns=True,
    )
    # Bills sort before the same day's events, so only earlier days count.
    w = Window.partitionBy("customer_id").orderBy("day", F.desc("_bill")).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.select("customer_id", "day", "_bill", *[F.coalesce(F.sum(c).over(w), F.lit(0.0)).alias(c) for c in value_cols])
    return summed.where("_bill").drop("_bill").withColumnRenamed("day", "bill_date")


def bill_features(bills: DataFrame, transactions: DataFrame, customers: DataFrame, settled: DataFrame) -> DataFrame:
    """Features of every bill from what was known before its bill date.

    A bill paid in advance counts as decided on its own bill date, so neither its
    outcome nor that of a later bill is a feature. Bills without a customer have
    an empty history.
    """
    every = bills.select("bill_id", "customer_id", "bill_month", "bill_date", "due_date", "total_amount", "status")
    b = every.where(F.col("customer_id").isNotNull())
    s = settled.select("bill_id", "settled_date")
    decided = b.join(s, "bill_id", "left").select(
        "customer_id",
        F.when(F.col("settled_date") <= F.col("due_date"), F.greatest("settled_date", "bill_date"))
        .otherwise(F.greatest(F.date_add("due_date", 1), "bill_date"))
        .alias("day"),
        F.lit(1.0).alias("decided"),
        F.when(F.col("settled_date") <= F.col("due_date"), 0.0).otherwise(1.0).alias("late"),
    )
    billed = b.select("customer_id", F.col("bill_date").alias("day"), F.col("total_amount").cast("double").alias("billed"))
    pays = transactions.where((F.col("transaction_type") == "Payment") & F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("transaction_date").alias("day"), F.col("amount").cast("double").alias("paid"),
        F.datediff(F.col("transaction_date"), F.lit(dt.date(1970, 1, 1))).cast("double").alias("pay_day"),
    )
    outcome = _as_of_sums(b, decided, ["decided", "late"])
    money = _as_of_sums(b, billed.unionByName(pays.drop("pay_day"), allowMissingColumns=True), ["billed", "paid"])
    last_pay = pays.groupBy("customer_id", "day").agg(F.max("pay_day").alias("pay_day"))
    marks = b.select("customer_id", F.col("bill_date").alias("day")).distinct()
    w = Window.partitionBy("customer_id").orderBy("day", F.desc("_bill")).rowsBetween(Window.unboundedPreceding, 0)
    latest_pay = (
        last_pay.withColumn("_bill", F.lit(False))
        .unionByName(marks.select("customer_id", "day", F.lit(None).cast("double").alias("pay_day"), F.lit(True).alias("_bill")))
        .select("customer_id", "day", "_bill", F.max("pay_day").over(w).alias("last_pay_day"))
        .where("_bill")
        .select("customer_id", F.col("day").alias("bill_date"), "last_pay_day")
    )
    terms = customers.select("customer_id", F.coalesce("payment_days_limit", F.lit(30)).cast("double").alias("terms"))
    f = (
        every.join(outcome, ["customer_id", "bill_date"], "left")
        .join(money, ["customer_id", "bill_date"], "left")
        .join(latest_pay, ["customer_id", "bill_date"], "left")
        .join(terms, "customer_id", "left")
    )
    epoch_day = F.datediff("bill_date", F.lit(dt.date(1970, 1, 1))).cast("double")
    backlog = F.coalesce("billed", F.lit(0.0)) - F.coalesce("paid", F.lit(0.0))
    return f.select(
        "bill_id", "customer_id", "bill_month", "bill_date", "due_date", "status", "total_amount",
        F.coalesce("decided", F.lit(0.0)).alias("prior_decided"),
        F.coalesce("late", F.lit(0.0)).alias("prior_late"),
        ((F.coalesce("late", F.lit(0.0)) + 1) / (F.coalesce("decided", F.lit(0.0)) + 2)).alias("prior_late_rate"),
        F.coalesce("billed", F.lit(0.0)).alias("billed_before"),
        F.coalesce("paid", F.lit(0.0)).alias("paid_before"),
        backlog.alias("backlog"),
        (backlog / (F.abs(F.coalesce("billed", F.lit(0.0))) + 1.0)).alias("backlog_ratio"),
        F.coalesce(epoch_day - F.col("last_pay_day"), F.lit(10000.0)).alias("days_since_payment"),
        F.coalesce("terms", F.lit(30.0)).alias("terms"),
    )


def _pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxDepth=4, maxIter=20, seed=7)
    return Pipeline(stages=[assembler, gbt])


def labelled(features: DataFrame, settled: DataFrame, as_of: dt.date) -> DataFrame:
    """Bills due before ``as_of`` with label 1.0 when settled late or not at all."""
    s = settled.select("bill_id", "settled_date")
    rows = features.where(F.col("due_date") < F.lit(as_of)).join(s, "bill_id", "left")
    late = F.col("settled_date").isNull() | (F.col("settled_date") > F.col("due_date"))
    return rows.withColumn("label", late.cast("double"))


def late_payment_risk_model(
    bills: DataFrame,
    transactions: DataFrame,
    customers: DataFrame,
    as_of: dt.date,
    model_dir: str | None = None,
) -> tuple[DataFrame, float]:
    """(scores of open bills, holdout area under the ROC curve).

    Trains on labelled bills of months before the three latest bill months
    and measures the area under the curve on labelled bills of those three
    months. With ``model_dir`` the fitted pipeline and its holdout score
    are saved there.
    """
    settled = settle_payments(bills, transactions).checkpoint(eager=True)
    feats = bill_features(bills, transactions, customers, settled).checkpoint(eager=True)
    latest = bills.select("bill_month").distinct().orderBy(F.desc("bill_month")).limit(3)
    cutoff = latest.agg(F.min("bill_month").alias("_cut"))
    data = labelled(feats, settled, as_of).crossJoin(F.broadcast(cutoff))
    train = data.where(F.col("bill_month") < F.col("_cut"))
    holdout = data.where(F.col("bill_month") >= F.col("_cut"))
    model = _pipeline().fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    auc = float(evaluator.evaluate(model.transform(holdout)))
    if model_dir:
        model.write().overwrite().save(os.path.join(model_dir, "pipeline"))
        spark = bills.sparkSession
        spark.createDataFrame([(json.dumps({"holdout_auc": auc, "as_of": as_of.isoformat()}),)], "value string").coalesce(
            1
        ).write.mode("overwrite").text(os.path.join(model_dir, "holdout"))
    open_bills = feats.where((F.col("status") == "Unpaid") & (F.col("due_date") >= F.lit(as_of)))
    scored = model.transform(open_bills).select(
        "bill_id", vector_to_array("probability")[1].cast("double").alias("late_probability")
    )
    return scored, auc


def load_model(model_dir: str) -> PipelineModel:
    """The pipeline saved by ``late_payment_risk_model``."""
    return PipelineModel.load(os.path.join(model_dir, "pipeline"))
