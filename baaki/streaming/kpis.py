"""Dashboard figures kept current while bills arrive as a stream.

Bills are an append-only stream; the bill figures are one global streaming
aggregate (partial per micro-batch, merged in the state store), and the
active-customer count is read once at the start of the run. After every
micro-batch the full current row is written, keyed by batch id.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from baaki.operators.balances import zero
from baaki.sources import sinks
from baaki.sources.schemas import MONEY
from baaki.streaming.sources import read_stream

KPI_SCHEMA = T.StructType(
    [
        T.StructField("total_customers", T.LongType()),
        T.StructField("total_unpaid", MONEY),
        T.StructField("overdue_count", T.LongType()),
        T.StructField("this_month_revenue", MONEY),
    ]
)


def bill_figures(bills: DataFrame, as_of: dt.date) -> DataFrame:
    """Global aggregate of the bill figures behind the dashboard row."""
    month_start = as_of.replace(day=1)
    next_month = (month_start + dt.timedelta(days=32)).replace(day=1)
    unpaid = F.col("status") == "Unpaid"
    this_month = (F.col("bill_date") >= F.lit(month_start)) & (F.col("bill_date") < F.lit(next_month))
    return bills.agg(
        F.sum(F.when(unpaid, F.col("due_amount"))).alias("_unpaid"),
        F.count(F.when(unpaid & (F.col("due_date") < F.lit(as_of)), 1)).alias("_overdue"),
        F.sum(F.when(this_month, F.coalesce("paid_amount", zero()))).alias("_revenue"),
    )


def run_live_kpis(
    spark: SparkSession,
    root: str,
    out_dir: str,
    as_of: dt.date,
    customers: DataFrame,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
    available_now: bool = True,
):
    """Run the live dashboard stream; drains available input or keeps running."""
    active = customers.agg(F.count(F.when(F.col("status") == "Active", 1))).first()[0]
    stream = source if source is not None else read_stream(spark, root, "bills", max_files_per_trigger)
    figures = bill_figures(stream, as_of)
    current_path = os.path.join(out_dir, "kpis")

    def emit(batch: DataFrame, batch_id: int) -> None:
        row = batch.select(
            F.lit(active).cast("long").alias("total_customers"),
            F.coalesce("_unpaid", zero()).cast(MONEY).alias("total_unpaid"),
            F.col("_overdue").cast("long").alias("overdue_count"),
            F.coalesce("_revenue", zero()).cast(MONEY).alias("this_month_revenue"),
        )
        sinks.write_batch(row, current_path, batch_id)

    writer = (
        figures.writeStream.outputMode("complete")
        .foreachBatch(emit)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    )
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.trigger(processingTime="1 minute").start()


def current_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    """The dashboard row after the newest micro-batch."""
    return sinks.read_latest_batch(spark, os.path.join(out_dir, "kpis"), KPI_SCHEMA)
