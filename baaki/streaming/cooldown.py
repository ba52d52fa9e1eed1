"""Model-call throttling: per (entity, kind), a request is allowed if it is
the first or comes at least ``seconds`` after the last allowed one; denials
do not reset the clock and report the whole seconds still to wait.

Time is cut into slots of that length, so a slot holds one allowed request at
most, and what a slot allows depends only on the slot before it.

In a table, every request points to its successor: the first one at least
``seconds`` later. The allowed ones are those that successors reach from the
start of a burst, a request after a pause. Doubling the pointers finds them in as
many joins as the longest burst has binary digits. All joins go by slot or request,
so a key that never pauses spreads over many tasks.

The stream keeps each key's requests in Spark's state store. Handing a group of rows to
Python costs far more than deciding it, and so does each access to the store. So many keys
share a group, and a key's requests are stored in stretches of time that span many slots.
A request that comes late has those after it decided anew, up to the end of a stretch whose
last allowed moment stays the same; these decisions replace the earlier ones.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from baaki.session import shared_dir
from baaki.sources import sinks
from baaki.streaming.sources import read_stream

DECISION_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("allowed", T.BooleanType()),
        T.StructField("remaining", T.IntegerType()),
    ]
)
MICROS = 1_000_000
SLOTS_PER_STRETCH = 120
# Fixed for good, as a stream finds its stored requests by the group.
KEY_GROUPS = 2048
KEY = ["entity", "kind"]
STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _slot(at: Column, width: int) -> Column:
    """When the slot of a moment starts, in microseconds."""
    return at - F.pmod(at, F.lit(width))


def _successors(requests: DataFrame, width: int) -> DataFrame:
    """Requests with ``starts``, whether they follow a pause, and ``next``, the first request a slot's length later."""
    in_slot = Window.partitionBy(*KEY, "slot")
    ends = requests.groupBy(*KEY, "slot").agg(F.max("at").alias("last"), F.min(F.struct("at", "request_id")).alias("first"))
    before = ends.select(*KEY, (F.col("slot") + width).alias("slot"), F.col("last").alias("last_before"))
    found = requests.withColumn("previous", F.lag("at").over(in_slot.orderBy("at", "request_id")))
    found = found.join(before, [*KEY, "slot"], "left")
    previous = F.coalesce("previous", "last_before")
    found = found.withColumn("starts", previous.isNull() | (F.col("at") - previous >= width))

    # From the latest moment back, each request meets the one that it waits for: in the
    # next slot, or else the first of the slot after. If that is empty, a pause follows.
    waiting = found.select(*KEY, F.col("slot") + width, F.col("at") + width, F.lit(1), "request_id", F.lit(None), "starts")
    there = found.select(*KEY, "slot", "at", F.lit(0), "request_id", F.struct("request_id", "starts"), "starts")
    both = there.toDF(*KEY, "slot", "at", "waits", "request_id", "here", "starts").unionAll(waiting)
    latest_first = in_slot.orderBy(F.desc("at"), "waits", F.desc("request_id"))
    both = both.withColumn("next", F.last("here", ignorenulls=True).over(latest_first)).where("waits = 1")
    starts = found.where("starts").select(F.col("request_id").alias("first_id"), F.lit(True).alias("first_starts"))
    after = ends.select(*KEY, (F.col("slot") - width).alias("slot"), F.col("first.request_id").alias("first_id"))
    after = after.join(starts, "first_id", "left")
    both = both.join(after, [*KEY, "slot"], "left")
    chosen = F.when(F.col("next").isNotNull(), F.when(~F.col("next.starts"), F.col("next.request_id")))
    return both.select(
        "request_id", "starts", chosen.otherwise(F.when(F.col("first_starts").isNull(), F.col("first_id"))).alias("next")
    )


def model_call_cooldown(requests: DataFrame, seconds: int = 30) -> DataFrame:
    """Decisions for a table of requests (request_id, entity, kind, ts) with unique ids."""
    shared_dir(requests.sparkSession)
    width = seconds * MICROS
    at = F.unix_micros("ts")
    r = requests.select("request_id", *KEY, at.alias("at"), _slot(at, width).alias("slot"))
    linked = _successors(r, width).checkpoint(eager=True)
    reached = linked.where("starts").select("request_id")
    jumps = linked.where(F.col("next").isNotNull()).select("request_id", "next")
    # Each turn doubles the length of the jumps; bursts that are through drop out.
    while not jumps.isEmpty():
        reached = reached.unionAll(reached.join(jumps, "request_id").select("next")).checkpoint(eager=True)
        further = jumps.select(F.col("request_id").alias("next"), F.col("next").alias("further"))
        jumps = jumps.join(further, "next").select("request_id", F.col("further").alias("next")).checkpoint(eager=True)

    allowed = r.join(reached, "request_id").select(*KEY, "slot", F.struct("at", "request_id").alias("allowed"))
    before = allowed.select(*KEY, (F.col("slot") + width).alias("slot"), F.col("allowed.at").alias("before"))
    decided = r.join(allowed, [*KEY, "slot"], "left").join(before, [*KEY, "slot"], "left")
    here = F.struct("at", "request_id")
    last = F.when(F.col("allowed") <= here, F.col("allowed.at")).otherwise(F.col("before"))
    is_allowed = F.coalesce(F.col("allowed") == here, F.lit(False))
    wait = F.when(is_allowed, 0).otherwise(F.floor((width - (F.col("at") - last)) / MICROS))
    return decided.select("request_id", *KEY, is_allowed.alias("allowed"), wait.cast("int").alias("remaining"))


class StretchDecisions(StatefulProcessor):
    """Decides the requests of each key in order, stretch by stretch, and later ones again where an earlier one changes."""

    def __init__(self, seconds: int):
        self.width = seconds * MICROS
        # No shorter than a slot, so only the stretch just before can hold one back.
        self.length = SLOTS_PER_STRETCH * self.width

    def init(self, handle) -> None:
        self.stretches = handle.getMapState(
            "stretches", "entity string, kind string, start long", "at array<long>, ids array<long>, last long"
        )

    def handleInputRows(self, key, rows, timerValues):
        arrived: dict[tuple, dict[int, set]] = {}
        for batch in rows:
            for request_id, entity, kind, at in zip(*(batch[c].tolist() for c in ["request_id", *KEY, "at"]), strict=True):
                arrived.setdefault((entity, kind), {}).setdefault(at - at % self.length, set()).add((at, request_id))
        self.any_stored = self.stretches.exists()
        decided = [(*row[:1], *own, *row[1:]) for own, new in arrived.items() for row in self._decide(own, new)]
        yield pd.DataFrame(decided, columns=DECISION_SCHEMA.fieldNames())

    def _decide(self, key: tuple, arrived: dict[int, set]) -> Iterator[tuple[int, bool, int]]:
        seen, changed = {}, None
        for start in sorted(arrived):
            # A stretch may have been reached from the one before it already.
            while start in arrived or changed == start:
                known, last_then = self._read(seen, key, start)
                new = arrived.pop(start, set())
                requests = sorted(new.union(known))
                if not requests:
                    break
                # What comes before the first new request stays as it is, unless the stretch before has changed.
                first = requests[0] if changed == start else min(new)
                last = self._read(seen, key, start - self.length)[1]
                for at, request_id in requests:
                    allowed = last is None or at - last >= self.width
                    if (at, request_id) >= first:
                        yield request_id, allowed, 0 if allowed else (self.width - (at - last)) // MICROS
                    if allowed:
                        last = at
                self.stretches.updateValue((*key, start), ([at for at, _ in requests], [i for _, i in requests], last))
                seen[start] = requests, last
                start += self.length
                changed = start if last != last_then else None

    def _read(self, seen: dict, key: tuple, start: int) -> tuple[list[tuple[int, int]], int | None]:
        """Requests of a stretch and the last allowed moment, from the store if this call hasn't met them."""
        if start not in seen:
            stored = self.any_stored and self.stretches.containsKey((*key, start))
            at, ids, last = self.stretches.getValue((*key, start)) if stored else ([], [], None)
            seen[start] = list(zip(at, ids, strict=True)), last
        return seen[start]

    def close(self) -> None:
        pass


def run_cooldown_stream(
    spark: SparkSession,
    root: str,
    work_dir: str,
    seconds: int = 30,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Throttle the ``api_requests`` table of ``root`` read as a stream until
    all available input is processed; returns the decisions so far.

    A later run with the same ``work_dir`` goes on where this one ended. Requests may
    come in any order and as late as they will: all of them stay in the state store, on
    the executors' disks and in the checkpoint.
    """
    stream = source if source is not None else read_stream(spark, root, "api_requests", max_files_per_trigger)
    group = F.pmod(F.xxhash64(*KEY), F.lit(KEY_GROUPS)).alias("key_group")
    requests = stream.select("request_id", *KEY, F.unix_micros("ts").alias("at"), group)
    # The state store that holds keyed maps; the session's own choice is put back after the start.
    setting = "spark.sql.streaming.stateStore.providerClass"
    earlier = spark.conf.get(setting)
    spark.conf.set(setting, STATE_PROVIDER)
    path = os.path.join(work_dir, "decisions")
    try:
        decided = requests.groupBy("key_group").transformWithStateInPandas(
            StretchDecisions(seconds), DECISION_SCHEMA, "Update", "None"
        )
        query = (
            decided.writeStream.foreachBatch(lambda rows, batch_id: sinks.write_batch(rows, path, batch_id))
            .outputMode("update")
            .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        spark.conf.set(setting, earlier)
    return stream_decisions(spark, work_dir)


def stream_decisions(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest decision on each request."""
    rows = sinks.read_batches(spark, os.path.join(work_dir, "decisions"), DECISION_SCHEMA)
    latest = F.max_by(F.struct(*DECISION_SCHEMA.fieldNames()), "batch_id").alias("latest")
    return rows.groupBy("request_id").agg(latest).select("latest.*")


# The fold stated in SQL: per key, rows in (ts, request_id) order, each
# deciding from the previous row's last allowed time.
MODEL_CALL_COOLDOWN_SQL = """
WITH RECURSIVE r AS (
  SELECT request_id, entity, kind, epoch_us(ts) AS us,
         ROW_NUMBER() OVER (PARTITION BY entity, kind ORDER BY ts, request_id) AS rn
  FROM api_requests),
c AS (
  SELECT entity, kind, rn, request_id, us AS last_us, true AS allowed, 0 AS remaining FROM r WHERE rn = 1
  UNION ALL
  SELECT r.entity, r.kind, r.rn, r.request_id,
         CASE WHEN r.us - c.last_us >= $window_us THEN r.us ELSE c.last_us END,
         r.us - c.last_us >= $window_us,
         CASE WHEN r.us - c.last_us >= $window_us THEN 0 ELSE ($window_us - (r.us - c.last_us)) // 1000000 END
  FROM c JOIN r ON r.entity = c.entity AND r.kind = c.kind AND r.rn = c.rn + 1)
SELECT request_id, entity, kind, allowed, CAST(remaining AS INTEGER) AS remaining FROM c
"""
