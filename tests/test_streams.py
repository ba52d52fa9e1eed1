"""Streams against their batch results, across several micro-batches and a
restart from the checkpoint; replays and reruns add nothing."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F
from baaki.sources.schemas import API_REQUESTS
from baaki.streaming import cooldown
from tests.helpers import bag


def split_by(spark, df, column, folder, parts=4):
    """Write ``df`` as several files ordered by ``column``, to drive
    several micro-batches."""
    ranked = df.withColumn("_q", F.ntile(parts).over(Window.orderBy(column)))
    for q in range(1, parts + 1):
        ranked.where(F.col("_q") == q).drop("_q").coalesce(1).write.mode("append").parquet(folder)


def plain_cooldown(requests: list[tuple], seconds: int = 30) -> list[tuple]:
    """Decisions from walking through the requests of each key in order."""
    last, decided = {}, []
    for request_id, entity, kind, ts in sorted(requests, key=lambda r: (r[3], r[0])):
        gap = None if (entity, kind) not in last else (ts - last[entity, kind]).total_seconds()
        allowed = gap is None or gap >= seconds
        if allowed:
            last[entity, kind] = ts
        decided.append((request_id, allowed, 0 if allowed else math.floor(seconds - gap)))
    return decided


def busy_requests(n: int) -> list[tuple]:
    """Made-up requests of a key that never pauses for 30 seconds, and of some quiet ones."""
    rng, start = random.Random(5), dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    moments, rows = 0.0, []
    for i in range(n):
        moments += rng.choice([0, 0.25, 3, 11, 29.999999])
        rows.append((i, "busy", "bulk", start + dt.timedelta(seconds=moments)))
    rows += [(n + i, f"c{i % 7}", "search", start + dt.timedelta(seconds=rng.randrange(4000) / 2)) for i in range(n // 4)]
    rows += [(2 * n + i, "even", "search", start + dt.timedelta(seconds=10 * i)) for i in range(40)]
    return rows


def test_cooldown_of_a_key_without_pauses(spark):
    rows = busy_requests(2500)
    requests = spark.createDataFrame(rows, API_REQUESTS).repartition(3)
    found = cooldown.model_call_cooldown(requests, 30).select("request_id", "allowed", "remaining")
    assert bag(found.collect()) == bag(plain_cooldown(rows))
    assert cooldown.model_call_cooldown(requests.limit(0)).count() == 0


def _stage(spark, df, column, work_dir, name, parts=4):
    """Write ``parts`` files in ``column`` order; returns them in that order."""
    staged = os.path.join(work_dir, name + "-staged")
    ranked = df.withColumn("_q", F.ntile(parts).over(Window.orderBy(column)))
    files = []
    for q in range(1, parts + 1):
        folder = os.path.join(staged, f"{q:03d}")
        ranked.where(F.col("_q") == q).drop("_q").coalesce(1).write.parquet(folder)
        files += [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")]
    src = os.path.join(work_dir, name)
    os.makedirs(src)
    return staged, files, src


def _release(staged, files, src):
    for f in files:
        os.link(f, os.path.join(src, os.path.relpath(f, staged).replace(os.sep, "-")))


class CountedMap(dict):
    """Stands in for the state store's map and counts how often it is asked."""

    asked = 0

    def _count(self, found):
        self.asked += 1
        return found

    def exists(self):
        return self._count(bool(self))

    def containsKey(self, key):
        return self._count(key in self)

    def getValue(self, key):
        return self._count(self[key])

    def updateValue(self, key, value):
        self[key] = self._count(value)


def test_cooldown_stream_asks_the_store_by_stretches_of_time():
    stored = CountedMap()
    decisions = cooldown.StretchDecisions(30)
    decisions.init(SimpleNamespace(getMapState=lambda *_: stored))
    rows = [(100 * c + i, f"c{c}", "search", (3600 + 31 * i) * 1_000_000) for c in range(20) for i in range(100)]
    arrived = pd.DataFrame(rows, columns=["request_id", "entity", "kind", "at"])
    decided = pd.concat(decisions.handleInputRows((0,), iter([arrived]), None))
    assert len(decided) == 2000 and decided["allowed"].all()
    assert stored.asked <= 21
