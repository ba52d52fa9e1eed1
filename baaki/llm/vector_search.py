"""Exact top-k search by inner product, with the MaxScore way of skipping terms.

A dimension with a sign is a term. Its postings are the rows whose component has
the query's sign there, and only they gain from it. The terms with the smallest
bounds that together can't reach the k-th best score so far are non-essential:
rows in none of the other postings are passed over. The rest are scored on the
essential dimensions first, and the others are added a few at a time while a
row can still compete. Tasks search their own rows; their best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
SHARD_ROWS = 8192
PROBE = 8
EXACT = 2.0**53


class Shard:
    """Integer vectors of some rows, with the postings and the bounds of their dimensions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], np.ascontiguousarray(vectors[order].T)
        self.postings = {1: self.vectors > 0, -1: self.vectors < 0}
        self.bounds = {1: np.maximum(self.vectors.max(axis=1), 0), -1: np.maximum(-self.vectors.min(axis=1), 0)}

    def best(self, own_id: int, query: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of up to k rows that score ``least`` or more, best first, ties by id."""
        bounds = np.abs(query) * np.where(query > 0, self.bounds[1], self.bounds[-1])
        order = np.argsort(-bounds, kind="stable")
        rest = np.concatenate([np.cumsum(bounds[order][::-1])[::-1], [0]])
        essential = max(1, int(np.searchsorted(-rest, -least, side="right"))) if least > 0 else len(order)
        rows = np.arange(len(self.ids))
        if essential < len(order):
            listed = np.zeros(len(self.ids), bool)
            for term in order[:essential]:
                listed |= self.postings[1 if query[term] > 0 else -1][term]
                if listed.all():
                    break
            rows = np.flatnonzero(listed)
        weights = np.zeros_like(query)
        weights[order[:essential]] = query[order[:essential]]
        scores = (weights @ self.vectors)[rows]
        while len(rows):
            able = scores + rest[essential] >= least
            rows, scores = rows[able], scores[able]
            if essential == len(order):
                break
            terms = order[essential : essential + PROBE]
            essential += len(terms)
            scores = scores + query[terms] @ self.vectors[np.ix_(terms, rows)]
        other = self.ids[rows] != own_id
        rows, scores = rows[other], scores[other]
        if len(rows) > k:
            among = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            rows, scores = rows[among], scores[among]
        first = np.lexsort((self.ids[rows], -scores))[:k]
        return scores[first], self.ids[rows][first]


def usable(ids: pa.Array, vectors: pa.Array, scale: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """Ids and integer vectors of the rows that take part."""
    kept, found = [], []
    for row_id, vector in zip(ids.to_pylist(), vectors, strict=True):
        if row_id is None or not vector.is_valid or vector.values.null_count:
            continue
        values = np.asarray(vector.values.to_numpy(zero_copy_only=False), np.float64)
        if np.isfinite(values).all():
            kept.append(row_id)
            found.append(np.floor(values * scale))
    return np.array(kept, np.int64), found


def stacked(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """Vectors as rows of one array; short ones are filled with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector[:width]
    return rows


def _search(queries: list[tuple[int, list[float]]], scale: float, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, vectors = usable(pa.array([q[0] for q in queries]), pa.array([q[1] for q in queries]), scale)
        width = max((len(v) for v in vectors), default=0)
        if not width:
            return
        wanted = stacked(vectors, width)
        found: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0), np.empty(0, np.int64))] * len(query_ids)
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_ROWS):
                part = batch.slice(start, SHARD_ROWS)
                ids, rows = usable(part.column(0), part.column(1), scale)
                if not len(ids):
                    continue
                matrix = stacked(rows, width)
                if np.abs(matrix).max() * np.abs(wanted).sum(axis=1).max() >= EXACT:
                    matrix, wanted = matrix.astype(np.longdouble), wanted.astype(np.longdouble)
                shard = Shard(ids, matrix)
                for number, query in enumerate(wanted):
                    scores, near = found[number]
                    least = scores[-1] if len(scores) == k else -np.inf
                    more, others = shard.best(int(query_ids[number]), query, k, least)
                    scores, near = np.concatenate([scores, more]), np.concatenate([near, others])
                    first = np.lexsort((near, -scores))[:k]
                    found[number] = scores[first], near[first]
        sizes = [len(scores) for scores, _ in found]
        yield pa.record_batch(
            {
                "query_id": np.repeat(query_ids, sizes),
                "vec_id": np.concatenate([near for _, near in found]),
                "score": np.concatenate([scores for scores, _ in found]).astype(np.int64),
            }
        )

    return search


def top_matches(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256.0,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest scores for each of ``queries``.

    Components become ``floor(scale * x)``; the score is the inner product of these
    integers, which must fit into 64 bits. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores go to the smaller id. A query never
    matches rows with its own id. Rows without an id and vectors that are null,
    empty or hold nulls, infinities or NaN take no part; short vectors count as
    filled up with zeros. Queries with no other row to match give no rows. Queries
    go to the tasks in blocks of about ``query_block``, each against all rows.
    """
    wanted = queries.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v"))
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v"))
    blocks = -(-wanted.count() // query_block) or 1
    found = []
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        found.append(
            rows.mapInArrow(_search([(r.id, r.v) for r in part], scale, k), "query_id long, vec_id long, score long")
        )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
