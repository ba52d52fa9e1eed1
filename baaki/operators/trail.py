"""The audit trail of the books: each edit and toggle with the value before and after it.

An edit sets a value and a toggle flips a status, so the value after any row follows
from the last edit up to there and the number of toggles since. Both come from one
running scan over all changes in order, which also spreads the changes of a single
record over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baaki.operators.edits import (
    BILL_EDITS,
    CUSTOMER_EDITS,
    TRANSACTION_EDITS,
    EditTarget,
    after_toggles,
    parsed_text,
    reviewed_edits,
)
from baaki.operators.ordering import group_scan

RECORD = ["target", "record_id", "field"]


def _stored_text(spec: EditTarget) -> Column:
    """The stored value of the field that ``field`` names, as text."""
    chosen = F.lit(None).cast("string")
    for name in spec.fields:
        chosen = F.when(F.col("field") == name, F.col(f"stored.{name}").cast("string")).otherwise(chosen)
    return chosen


def _changes(spec: EditTarget, table: DataFrame, edits: DataFrame) -> DataFrame:
    """The edits and toggles of one table, each with its ``outcome``, ``new_text`` and the value ``stored`` before all."""
    rows = reviewed_edits(spec, table, edits).select(
        "seq", F.col("_id").alias("record_id"), "field", F.col("reason").alias("reason"),
        F.when(F.col("reason").isNull(), parsed_text(spec, F.col("field"), F.col("new_value"))).alias("new_text"),
        F.lit(0).alias("toggles"),
    )
    ids = table.select(F.col(spec.key).alias("record_id"), F.struct(*spec.fields).alias("stored"))
    if spec is CUSTOMER_EDITS:
        toggles = edits.where((F.col("target") == spec.target) & (F.col("action") == "toggle"))
        toggles = toggles.select("seq", F.col(spec.key).alias("record_id"))
        known = ids.select("record_id", F.lit(True).alias("known")).dropDuplicates(["record_id"])
        toggles = toggles.join(known, "record_id", "left").select(
            "seq", "record_id", F.lit("status").alias("field"), F.when(F.col("known").isNull(), "unknown_id").alias("reason"),
            F.lit(None).cast("string").alias("new_text"), F.lit(1).alias("toggles"),
        )
        rows = rows.unionByName(toggles)
    touched = rows.where(F.col("reason").isNull()).select("record_id", "field").distinct()
    before = touched.join(ids.dropDuplicates(["record_id"]), "record_id").select("record_id", "field", _stored_text(spec).alias("stored"))
    return rows.join(before, ["record_id", "field"], "left").withColumn("target", F.lit(spec.target))


def edit_audit_trail(edits: DataFrame, customers: DataFrame, transactions: DataFrame, bills: DataFrame) -> DataFrame:
    """One row per edit or toggle: the value before, the value after, or why it was refused."""
    parts = [
        _changes(spec, table, edits)
        for spec, table in ((CUSTOMER_EDITS, customers), (TRANSACTION_EDITS, transactions), (BILL_EDITS, bills))
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    applied = rows.where(F.col("reason").isNull()).withColumn("set_seq", F.when(F.col("toggles") == 0, F.col("seq")))
    scanned = group_scan(
        applied.drop("reason"), RECORD, [F.asc("seq")], sums=["toggles"], maxes=["set_seq"], previous=["seq"]
    )
    last = scanned.where("toggles = 0").select(
        F.col("seq").alias("max_set_seq"), F.col("new_text").alias("last_text"), F.col("run_toggles").alias("toggles_then")
    )
    scanned = scanned.join(last, "max_set_seq", "left")
    since = F.col("run_toggles") - F.coalesce("toggles_then", F.lit(0))
    after = after_toggles(F.coalesce("last_text", "stored"), since)
    valued = scanned.select("seq", "prev_seq", "stored", after.alias("after")).checkpoint(eager=True)
    earlier = valued.select(F.col("seq").alias("prev_seq"), F.col("after").alias("earlier"))
    valued = valued.join(earlier, "prev_seq", "left").select(
        "seq", F.when(F.col("prev_seq").isNull(), F.col("stored")).otherwise(F.col("earlier")).alias("old_value"),
        F.col("after").alias("new_value"),
    )
    found = rows.select("seq", *RECORD, F.coalesce("reason", F.lit("applied")).alias("outcome"))
    found = found.join(valued, "seq", "left").join(edits.select("seq", "edited_at"), "seq")
    return found.select("seq", *RECORD, "old_value", "new_value", "outcome", "edited_at")
