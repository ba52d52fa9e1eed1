"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math
import random

import numpy as np

from baaki.llm.negatives import SubsetSums, hard_negatives


def plain(rows, is_anchor):
    def whole(v):
        return bool(v) and all(x is not None and math.isfinite(x) for x in v)

    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if None not in (i, label) and whole(v)]
    for anchor, own, query in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i, label) for i, label, v in rows if i != anchor)
        for positive, near, _ in [s for s in scored if s[2] == own][:5]:
            allowed = [s for s in scored if s[2] != own and 50 * -positive <= 100 * -s[0] <= 95 * -positive]
            yield from ((anchor, near, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(allowed[:3], 1))


def test_equals_scoring_all_pairs(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([1, 1, 1, 2, 3]), [rng.gauss(0.1, 0.2) for _ in range(19)]) for i in range(500)]
    rows += [(i, i % 3, rows[i % 4][2]) for i in range(500, 540)]
    rows += [(700, 1, None), (710, 1, [None] * 19), (720, 1, [math.nan] * 19), (730, None, rows[0][2]), (None, 1, rows[0][2])]
    rows += [(740, 2, []), (750, 9, rows[3][2]), (760, 1, [0.0] * 19), (770, 2, [1e7] * 19), (780, 1, [0.5])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<double>, search int")
    frame = frame.repartition(3)
    anchors = frame.where("vec_id % 10 = 0")
    expected = sorted(plain(rows, lambda i: i % 10 == 0))
    for block in (1024, 20):
        assert sorted(map(tuple, hard_negatives(frame, anchors, anchor_block=block).collect())) == expected
    assert hard_negatives(frame.limit(0), anchors.limit(0)).count() == 0


def test_scores_from_bit_planes():
    rng = np.random.default_rng(3)
    for size in (1, 300, 2**20, 2**27):
        anchors, rows = rng.integers(-size, size, (7, 21)), rng.integers(-size, size + 1, (50, 21))
        assert (SubsetSums(anchors).scores(rows) == anchors @ rows.T).all()
        assert (SubsetSums(anchors).scores(abs(rows)) == anchors @ abs(rows).T).all()
