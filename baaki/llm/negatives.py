"""Hard negatives of anchor vectors, scored exactly by the method of the Four Russians.

For every eight dimensions of an anchor, the sums of all 256 subsets of its
components are tabled once. A candidate's integers are cut into bit planes, and the
bits of eight dimensions in a plane form a byte. Looking that byte up gives the
plane's part of the inner product; doubled and added from the highest plane down,
the parts make the whole score.

Anchors go to the tasks in blocks, each against all rows: once to find the best
rows of the anchor's own label, and once for the rows of other labels whose score
lies close enough below each of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baaki.session import stored

GROUP = 8
ANCHOR_BLOCK = 1024
ROWS_AT_ONCE = 1024
# Scores of places that no row has taken yet, and scaled components that still fit.
NONE = -(2**63 - 1)
LARGEST = 2.0**62


class SubsetSums:
    """Sums of all subsets of every eight components, for several anchors at once."""

    def __init__(self, anchors: np.ndarray):
        count, width = anchors.shape
        self.groups = -(-width // GROUP)
        padded = np.zeros((count, self.groups * GROUP), np.int64)
        padded[:, :width] = anchors
        parts = padded.reshape(count, self.groups, GROUP)
        self.sums = np.zeros((self.groups, 1 << GROUP, count), np.int64)
        for bit in range(GROUP):
            self.sums[:, 1 << bit : 2 << bit] = self.sums[:, : 1 << bit] + parts[:, :, bit].T[:, None]
        self.reach = float(np.abs(padded.astype(np.float64)).sum(axis=1).max(initial=0))
        self.short = self.sums.astype(np.int32) if self.reach < 2**31 else self.sums

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Inner products of every anchor with every row, from the rows' bit planes."""
        planes = max(int(rows.max(initial=0)), int(-rows.min(initial=-1) - 1)).bit_length() + 1
        sums = self.short if self.reach * 2.0**planes < 2**31 else self.sums
        padded = np.zeros((len(rows), self.groups * GROUP), np.int64)
        padded[:, : rows.shape[1]] = rows
        total = np.zeros((len(rows), sums.shape[2]), sums.dtype)
        found = np.empty_like(total)
        for plane in range(planes - 1, -1, -1):
            keys = np.packbits((padded >> plane & 1).astype(np.uint8), axis=1, bitorder="little")
            total += total
            for group in range(self.groups):
                np.take(sums[group], keys[:, group], axis=0, out=found, mode="clip")
                # The highest plane of a two's complement number counts negative.
                (np.subtract if plane == planes - 1 else np.add)(total, found, out=total)
        return np.ascontiguousarray(total.T)


def best_places(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns and values of the k highest scores of each row; equal ones go by column. Changes ``scores``."""
    lines = np.arange(len(scores))
    places, values = np.zeros((len(scores), k), np.int64), np.full((len(scores), k), NONE, np.int64)
    lowest = int(np.iinfo(scores.dtype).min)
    for turn in range(min(k, scores.shape[1])):
        places[:, turn] = scores.argmax(axis=1)
        found = scores[lines, places[:, turn]].astype(np.int64)
        values[:, turn] = np.where(found == lowest, NONE, found)
        scores[lines, places[:, turn]] = lowest
    return places, values


class Best:
    """The best rows so far for a number of searches: highest score, then smallest id."""

    def __init__(self, searches: int, k: int):
        self.scores, self.ids = np.full((searches, k), NONE, np.int64), np.zeros((searches, k), np.int64)

    def add(self, searches: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores of rows with rising ids, one line for each search."""
        k = self.scores.shape[1]
        places, values = best_places(scores, k)
        values = np.concatenate([self.scores[searches], values], axis=1)
        near = np.concatenate([self.ids[searches], ids[places]], axis=1)
        order = np.lexsort((near, -values), axis=1)[:, :k]
        self.scores[searches] = np.take_along_axis(values, order, axis=1)
        self.ids[searches] = np.take_along_axis(near, order, axis=1)

    def found(self) -> pa.RecordBatch:
        searches, places = np.nonzero(self.scores != NONE)
        return pa.record_batch(
            {"search": searches, "vec_id": self.ids[searches, places], "score": self.scores[searches, places]}
        )


class Anchors:
    """A block of anchors with the tables of their components."""

    def __init__(self, ids: list[int], labels: list[str], vectors: list[list[int]]):
        self.ids = np.array(ids, np.int64)
        self.codes = {label: code for code, label in enumerate(dict.fromkeys(labels))}
        self.labels = np.array([self.codes[label] for label in labels], np.int64)
        self.vectors = np.zeros((len(ids), max(map(len, vectors), default=0)), np.int64)
        for row, vector in zip(self.vectors, vectors, strict=True):
            row[: len(vector)] = vector

    def parts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, label codes and vectors of some rows at a time, by rising id; -1 for labels of no anchor."""
        width = self.vectors.shape[1]
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                part = part.take(pa.array(np.argsort(part.column(0).to_numpy(), kind="stable")))
                vectors = np.zeros((part.num_rows, width), np.int64)
                for row, vector in zip(vectors, part.column(2), strict=True):
                    values = vector.values.to_numpy()[:width]
                    row[: len(values)] = values
                codes = [self.codes.get(label, -1) for label in part.column(1).to_pylist()]
                yield part.column(0).to_numpy(), np.array(codes, np.int64), vectors


def _best_of_label(anchors: Anchors, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, tables = Best(len(anchors.ids), k), {}
        for ids, labels, vectors in anchors.parts(batches):
            for label in np.unique(labels[labels >= 0]).tolist():
                mine, rows = np.flatnonzero(anchors.labels == label), np.flatnonzero(labels == label)
                if label not in tables:
                    tables[label] = SubsetSums(anchors.vectors[mine])
                scores = tables[label].scores(vectors[rows])
                scores[anchors.ids[mine][:, None] == ids[rows]] = np.iinfo(scores.dtype).min
                best.add(mine, scores, ids[rows])
        yield best.found()

    return search


def _best_below(anchors: Anchors, owners: np.ndarray, least: np.ndarray, most: np.ndarray, k: int):
    """The best rows of other labels for each search: an anchor and the scores that it allows."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, tables = Best(len(owners), k), SubsetSums(anchors.vectors)
        # The searches of an anchor follow each other; one of each anchor is done at a time.
        turns = np.arange(len(owners)) - np.searchsorted(owners, owners)
        for ids, labels, vectors in anchors.parts(batches):
            scores = tables.scores(vectors)
            lowest = np.iinfo(scores.dtype).min
            scores[anchors.labels[:, None] == labels] = lowest
            for turn in range(turns.max(initial=-1) + 1):
                searches = np.flatnonzero(turns == turn)
                mine = scores[owners[searches]]
                allowed = (mine >= least[searches, None]) & (mine <= most[searches, None]) & (mine != lowest)
                some = allowed.any(axis=1)
                if some.any():
                    best.add(searches[some], np.where(allowed[some], mine[some], lowest), ids)
        yield best.found()

    return search


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: float = 256.0,
    vec_id: str = "vec_id",
    label: str = "label",
    embedding: str = "embedding",
    anchor_block: int = ANCHOR_BLOCK,
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, close rows of other labels.

    Components become ``floor(scale * x)``; the score is the inner product of these
    integers, which must fit into 64 bits. An anchor's positives are the ``positives``
    rows of its label with the highest scores. Its negatives for one of them are the
    ``negatives`` best rows of other labels whose score is between the two percentages
    in ``window`` of the positive's. Equal scores go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with the anchor's id are no
    matches for it. Rows without an id or label take no part, nor do vectors that are
    null or empty or hold nulls, infinities, NaN or numbers too large for 64 bits;
    short vectors count as filled up with zeros. Repeated rows are rows of their own,
    but an anchor that is repeated is searched once. Each block of anchors is written
    before the next is taken.
    """
    spark = vectors.sparkSession

    def whole(rows: DataFrame) -> DataFrame:
        scaled = F.transform(F.col(embedding).cast("array<double>"), lambda x: F.floor(x * F.lit(scale)))
        sound = F.forall(
            F.col(embedding).cast("array<double>"),
            lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * F.lit(scale)) < F.lit(LARGEST)),
        )
        sound = F.coalesce(sound & (F.size(embedding) > 0), F.lit(False))
        kept = rows.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & sound)
        return kept.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"), scaled.alias("v"))

    rows = stored(whole(vectors), "vectors")
    wanted = stored(whole(anchors).dropDuplicates(["id"]), "anchors")
    blocks = -(-wanted.count() // anchor_block) or 1
    found = []
    for block in range(blocks):
        taken = wanted.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").collect()
        mine = Anchors([r.id for r in taken], [r.label for r in taken], [r.v for r in taken])
        result = "search long, vec_id long, score long"
        near = _ranked(rows.mapInArrow(_best_of_label(mine, positives), result), positives)
        near = near.orderBy("search", "rank").collect()
        least = np.array([-(-window[0] * r.score // 100) for r in near], np.int64)
        most = np.array([window[1] * r.score // 100 for r in near], np.int64)
        owners = np.array([r.search for r in near], np.int64)
        below = _ranked(rows.mapInArrow(_best_below(mine, owners, least, most, negatives), result), negatives)
        names = [(at, int(mine.ids[r.search]), r.vec_id, r.score) for at, r in enumerate(near)]
        named = spark.createDataFrame(names, "search long, anchor_id long, positive_id long, positive_score long")
        found.append(
            stored(
                below.join(F.broadcast(named), "search").select(
                    "anchor_id",
                    "positive_id",
                    "rank",
                    F.col("vec_id").alias("negative_id"),
                    "positive_score",
                    F.col("score").alias("negative_score"),
                ),
                "negatives",
            )
        )
    return reduce(DataFrame.unionAll, found)
