"""The notification sweep as a stream of tick dates.

At each tick d, in date order: an overdue notice per unpaid bill due before
d whose customer exists and that was not reminded in the last 7 days; the
bill's reminder date and count are updated. Then a credit alert per
customer over the limit without a credit alert in the last 7 days. Every
notice appends a ``sent`` log row and queues one outbox message.

State is the base bills and log plus small snapshots written at every
step: the reminder date and count of each bill the sweep reminded, the
latest alert day per alerted customer and the last log id. A tick reads
only the newest snapshot before it, so its cost follows the ledger, not
the length of the stream. A step is (batch id, tick index); each step's
writes replace a previous attempt of the same step, so a replayed
micro-batch reproduces its output exactly and the keyed outbox queues
nothing twice. A second tick with the same date finds every notice quiet
and emits nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from baaki.config import DEFAULT, Config
from baaki.operators import dunning
from baaki.operators.messages import credit_notice_messages, overdue_notice_messages
from baaki.sources import sinks
from baaki.sources.schemas import EMAIL_LOG, MONEY
from baaki.streaming.sources import stream_folder

TICK_SCHEMA = T.StructType([T.StructField("as_of", T.DateType())])
UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("bill_id", T.LongType()),
        T.StructField("last_reminder_date", T.DateType()),
        T.StructField("reminder_count", T.IntegerType()),
    ]
)
ALERT_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("last_alert_date", T.DateType())]
)
LOG_SEQ_SCHEMA = T.StructType([T.StructField("last_log_id", T.LongType())])
NOTICE_SCHEMA = T.StructType(
    [
        T.StructField("as_of", T.DateType()),
        T.StructField("notice_kind", T.StringType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("amount", MONEY),
        T.StructField("days_overdue", T.IntegerType()),
    ]
)
STEP = 1_000_000


class NotificationSweep:
    """``foreachBatch`` handler running the sweep for each tick date."""

    def __init__(self, bills: DataFrame, customers: DataFrame, log: DataFrame, work_dir: str, cfg: Config = DEFAULT):
        self.bills = bills
        self.customers = customers
        self.log = log
        self.work_dir = work_dir
        self.cfg = cfg
        self._base_alerts: DataFrame | None = None
        self._base_log_id: int | None = None

    def base_alerts(self) -> DataFrame:
        """The stored log reduced once per run to the latest alert day per
        customer: all the quiet-period rule needs from it."""
        if self._base_alerts is None:
            latest = dunning.last_credit_alert(self.log)
            self._base_alerts = latest.select("customer_id", F.col("last_sent_date").alias("last_alert_date")).checkpoint(
                eager=True
            )
        return self._base_alerts

    def base_log_id(self) -> int:
        if self._base_log_id is None:
            self._base_log_id = self.log.agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0]
        return self._base_log_id

    def path(self, name: str) -> str:
        return os.path.join(self.work_dir, name)

    def _snapshot(self, spark: SparkSession, name: str, schema: T.StructType, step: int) -> DataFrame:
        """The newest snapshot of ``name`` written before ``step``."""
        return sinks.read_latest_batch(spark, self.path(name), schema, before=step)

    def current_bills(self, spark: SparkSession, step: int) -> DataFrame:
        reminded = self._snapshot(spark, "reminder_state", UPDATE_SCHEMA, step).where(F.col("bill_id").isNotNull())
        joined = self.bills.join(reminded.select("bill_id", F.struct("last_reminder_date", "reminder_count").alias("_u")), "bill_id", "left")
        return joined.withColumn(
            "last_reminder_date", F.coalesce(F.col("_u.last_reminder_date"), F.col("last_reminder_date"))
        ).withColumn("reminder_count", F.coalesce(F.col("_u.reminder_count"), F.col("reminder_count"))).drop("_u")

    def current_log(self, spark: SparkSession, step: int) -> DataFrame:
        """One alert row per customer with its latest alert day, from the
        stored log and the sweep's own alerts: all the quiet-period rule
        reads."""
        alerted = (
            self._snapshot(spark, "alert_state", ALERT_SCHEMA, step)
            .where(F.col("customer_id").isNotNull())
            .unionByName(self.base_alerts())
        )
        return alerted.select(
            F.lit(None).cast("long").alias("log_id"),
            "customer_id",
            F.lit(dunning.CREDIT_ALERT).alias("email_type"),
            F.col("last_alert_date").alias("sent_date"),
            F.lit("sent").alias("status"),
            F.lit(None).cast("string").alias("message"),
        )

    def last_log_id(self, spark: SparkSession, step: int) -> int:
        """The highest log id so far: the stored log's, or the sweep's own."""
        seq = self._snapshot(spark, "log_seq", LOG_SEQ_SCHEMA, step).agg(F.max("last_log_id")).first()[0]
        return max(self.base_log_id(), seq or 0)

    def tick(self, spark: SparkSession, as_of: dt.date, step: int) -> None:
        cfg = self.cfg
        bills = self.current_bills(spark, step)
        log = self.current_log(spark, step)
        # One notice per bill and per customer, also if a key repeats.
        reminders = (
            dunning.overdue_reminders(bills, self.customers, as_of, cfg)
            .join(bills.select("bill_id", "reminder_count"), "bill_id")
            .dropDuplicates(["bill_id"])
        )
        # Both sets are reused several times in this tick. They derive from
        # fixed files (base tables and earlier snapshots), so a cache that
        # loses a block recomputes the same rows.
        reminders = reminders.persist()
        alerts = (
            dunning.credit_alerts(self.customers, bills, log, as_of, cfg)
            .join(self.customers.select("customer_id", "name"), "customer_id")
            .dropDuplicates(["customer_id"])
        )
        alerts = alerts.persist()

        updates = reminders.select(
            "bill_id",
            F.lit(as_of).alias("last_reminder_date"),
            (F.coalesce("reminder_count", F.lit(0)) + 1).cast("int").alias("reminder_count"),
        )
        notices = reminders.select(
            F.lit(as_of).alias("as_of"), F.lit("overdue").alias("notice_kind"), F.col("bill_id").alias("entity_id"),
            "customer_id", F.col("due_amount").cast(MONEY).alias("amount"), F.col("days_overdue").cast("int"),
        ).unionByName(
            alerts.select(
                F.lit(as_of).alias("as_of"), F.lit("credit").alias("notice_kind"),
                F.col("customer_id").alias("entity_id"), "customer_id", F.col("exceeded_by").cast(MONEY).alias("amount"),
                F.lit(None).cast("int").alias("days_overdue"),
            )
        )
        # Log ids continue from one scalar; the tick adds one row per notice.
        base_id = self.last_log_id(spark, step)
        added = reminders.count() + alerts.count()
        base = spark.createDataFrame([(base_id,)], "base long")
        log_rows = dunning.notification_log_rows(reminders, alerts, as_of, base, cfg.currency_symbol)
        messages = overdue_notice_messages(reminders, as_of, cfg).unionByName(credit_notice_messages(alerts, as_of, cfg))
        # The outbox first: a crash after it is replayed without new messages.
        sinks.write_outbox(messages, self.path("outbox"), counts=False)
        marker_u = spark.createDataFrame([(None, None, None)], UPDATE_SCHEMA)
        reminder_state = (
            self._snapshot(spark, "reminder_state", UPDATE_SCHEMA, step)
            .where(F.col("bill_id").isNotNull())
            .join(updates.select("bill_id"), "bill_id", "left_anti")
            .unionByName(updates)
            .unionByName(marker_u)
        )
        sinks.write_batch(reminder_state, self.path("reminder_state"), step)
        marker_a = spark.createDataFrame([(None, None)], ALERT_SCHEMA)
        alert_state = (
            self._snapshot(spark, "alert_state", ALERT_SCHEMA, step)
            .where(F.col("customer_id").isNotNull())
            .join(alerts.select("customer_id"), "customer_id", "left_anti")
            .unionByName(alerts.select("customer_id", F.lit(as_of).alias("last_alert_date")))
            .unionByName(marker_a)
        )
        sinks.write_batch(alert_state, self.path("alert_state"), step)
        sinks.write_batch(spark.createDataFrame([(base_id + added,)], LOG_SEQ_SCHEMA), self.path("log_seq"), step)
        sinks.write_batch(log_rows.select(*EMAIL_LOG.fieldNames()), self.path("log_rows"), step)
        sinks.write_batch(notices, self.path("notices"), step)
        reminders.unpersist()
        alerts.unpersist()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Tick dates are a tiny control stream; their order drives the loop.
        ticks = [r["as_of"] for r in batch.where(F.col("as_of").isNotNull()).orderBy("as_of").collect()]
        for i, as_of in enumerate(ticks):
            self.tick(spark, as_of, batch_id * STEP + i)

    def notices(self, spark: SparkSession) -> DataFrame:
        return sinks.read_batches(spark, self.path("notices"), NOTICE_SCHEMA).drop("batch_id")


def run_sweep(
    spark: SparkSession,
    ticks_dir: str,
    work_dir: str,
    bills: DataFrame,
    customers: DataFrame,
    log: DataFrame,
    cfg: Config = DEFAULT,
    available_now: bool = True,
) -> NotificationSweep:
    """Sweep for every tick file in ``ticks_dir`` (one tick per file is
    one micro-batch)."""
    handler = NotificationSweep(bills, customers, log, work_dir, cfg)
    stream = stream_folder(spark, ticks_dir, TICK_SCHEMA, max_files_per_trigger=1)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
        return handler
    writer.trigger(processingTime="1 hour").start()
    return handler


def write_ticks(spark: SparkSession, ticks: DataFrame, ticks_dir: str) -> None:
    """Write each tick date as its own file, in date order."""
    for row in ticks.select("as_of").orderBy("as_of").collect():
        spark.createDataFrame([(row["as_of"],)], TICK_SCHEMA).coalesce(1).write.mode("append").parquet(ticks_dir)


# With ticks 7 days apart (the quiet period), a bill or customer notified at
# one tick is due again at the next, so every tick's notices are the rules
# evaluated at that day on the stored tables. Ticks: close day, +7, +14.
NOTIFICATION_SWEEP_WEEKLY_SQL = """
WITH ticks AS (
  SELECT CAST(d + CAST(i * 7 AS INTEGER) AS DATE) AS as_of
  FROM (SELECT CAST(max(transaction_date) + 1 AS DATE) AS d FROM ledger_txns), range(3) AS t(i)),
od AS (
  SELECT t.as_of, 'overdue' AS notice_kind, b.bill_id AS entity_id, b.customer_id,
         CAST(b.due_amount AS DECIMAL(18,2)) AS amount, CAST(date_diff('day', b.due_date, t.as_of) AS INTEGER) AS days_overdue
  FROM ticks t JOIN monthly_bills b ON b.status = 'Unpaid' AND b.due_date < t.as_of
  WHERE b.customer_id IN (SELECT customer_id FROM customers)
    AND (b.last_reminder_date IS NULL OR date_diff('day', b.last_reminder_date, t.as_of) >= 7)),
o AS (SELECT customer_id, SUM(due_amount) AS s FROM monthly_bills WHERE status = 'Unpaid' GROUP BY 1),
l AS (SELECT customer_id, MAX(sent_date) AS d FROM email_log WHERE email_type = 'credit_limit_exceeded' GROUP BY 1),
c AS (SELECT DISTINCT customer_id, credit_limit FROM customers),
cr AS (
  SELECT t.as_of, 'credit' AS notice_kind, c.customer_id AS entity_id, c.customer_id,
         CAST(COALESCE(o.s, 0) - COALESCE(c.credit_limit, 5000) AS DECIMAL(18,2)) AS amount, CAST(NULL AS INTEGER) AS days_overdue
  FROM ticks t CROSS JOIN c LEFT JOIN o ON o.customer_id = c.customer_id LEFT JOIN l ON l.customer_id = c.customer_id
  WHERE COALESCE(o.s, 0) > COALESCE(c.credit_limit, 5000) AND (l.d IS NULL OR l.d <= t.as_of - INTERVAL 7 DAY))
SELECT DISTINCT * FROM od UNION ALL SELECT * FROM cr
"""
