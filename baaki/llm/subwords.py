"""Hashed byte n-grams of texts, and bounded training samples of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from baaki.llm.text import utf8

SIZES = (2, 3, 4)
BUCKET_BITS = 16
PART_BYTES = 1 << 19
BASE = np.uint32(0x9E3779B1)
SAMPLE_STEPS = 1 << 30


def buckets(text: bytes, sizes: tuple[int, ...] = SIZES) -> Iterator[np.ndarray]:
    """Bucket numbers of all n-grams of a text, in parts of bounded length."""
    letters = np.frombuffer(text, np.uint8).astype(np.uint32) + np.uint32(1)
    for start in range(0, len(letters), PART_BYTES):
        for size in sizes:
            part = letters[start : start + PART_BYTES + size - 1]
            count = len(part) - size + 1
            if count < 1:
                continue
            mixed = np.full(count, size, np.uint32)
            for place in range(size):
                mixed = (mixed ^ part[place : place + count]) * BASE
            yield mixed >> np.uint32(32 - BUCKET_BITS)


def average(text: bytes, weights: np.ndarray, sizes: tuple[int, ...] = SIZES) -> np.ndarray:
    """Mean weight over all n-grams of a text; zero if it has none."""
    total, count = np.zeros(weights.shape[1:]), 0
    for part in buckets(text, sizes):
        total += weights[part].sum(axis=0, dtype=np.float64)
        count += len(part)
    return total / max(count, 1)


class Example:
    """The distinct n-grams of a training text, with their shares, its label and its weight.

    Weights give back to each label its share of all rows.
    """

    def __init__(self, packed: bytes, label, weight: float = 1.0):
        self.weight = weight
        both = np.frombuffer(packed, "<u4")
        self.buckets, self.label = both[: len(both) // 2].astype(np.int64), label
        self.shares = both[len(both) // 2 :].view("<f4").astype(np.float64)


def training_sample(
    rows: DataFrame,
    row_id: str,
    text: str,
    label: Column,
    limit: int,
    prepare: Callable[[bytes], bytes] = bytes,
    labels: DataFrame | None = None,
) -> list[Example]:
    """About ``limit`` labelled texts at most, drawn by a hash of their ids, as n-gram shares.

    ``prepare`` changes the bytes of a text before its n-grams are taken. ``label`` is
    a column of ``rows``, or of ``labels`` where they stand in a table of their own with
    one row for each id; then only the texts of the sample are joined to them.
    Rows without a label are left out. All rows are taken where there are fewer.
    Otherwise half the limit is kept for an equal share of each label, so that rare
    ones have examples too, and the rest follows their number of rows. The draw
    doesn't depend on the order or the partitions of the rows.
    """
    contents = rows.select(F.col(row_id).alias("id"), utf8(text).alias("content"))
    if labels is None:
        labelled = rows.select(F.col(row_id).alias("id"), utf8(text).alias("content"), label.alias("label"))
    else:
        labelled = contents.select("id").join(labels.select(F.col(row_id).alias("id"), label.alias("label")), "id")
    labelled = labelled.where(F.col("label").isNotNull())
    sizes = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    total, weights = sum(sizes.values()), {}
    if total > limit:
        shares = {k: min(1.0, limit / 2 / len(sizes) / size + limit / 2 / total) for k, size in sizes.items()}
        drawn = sum(shares[k] * size for k, size in sizes.items())
        weights = {k: drawn / total / share for k, share in shares.items()}
        steps = [(k, int(SAMPLE_STEPS * share)) for k, share in shares.items()]
        kept = rows.sparkSession.createDataFrame(steps, T.StructType([labelled.schema["label"], T.StructField("steps", T.LongType())]))
        labelled = labelled.join(F.broadcast(kept), "label").where(F.pmod(F.xxhash64("id"), F.lit(SAMPLE_STEPS)) < F.col("steps"))

    if labels is not None:
        # The draw leaves about ``limit`` ids at most.
        labelled = contents.join(F.broadcast(labelled.dropDuplicates(["id"])), "id")

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array((_shares(prepare(value.as_py())) for value in texts), pa.binary())

    found = labelled.select("id", packed("content").alias("packed"), "label").collect()
    found.sort(key=lambda r: (str(r.id), bytes(r.packed)[:64]))
    return [Example(bytes(r.packed), r.label, weights.get(r.label, 1.0)) for r in found]


def _shares(text: bytes) -> bytes:
    counts = np.zeros(1 << BUCKET_BITS)
    for part in buckets(text):
        counts += np.bincount(part, minlength=len(counts))
    present = np.flatnonzero(counts)
    shares = counts[present] / max(counts.sum(), 1)
    return present.astype("<u4").tobytes() + shares.astype("<f4").tobytes()
