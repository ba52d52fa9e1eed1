"""Top matches against scoring every pair."""

from __future__ import annotations

import math
import random

from baaki.llm.vector_search import top_matches


def plain(rows, queries, k):
    def whole(v):
        return v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v)

    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and whole(v)]
    for query_id, query in usable:
        if query_id in queries:
            scored = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in usable if i != query_id)
            yield from ((query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1))


def test_equals_scoring_all_pairs(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.2) * (rng.random() < 0.7) for _ in range(24)]) for i in range(600)]
    rows += [(i, rows[i % 3][1]) for i in range(600, 640)]
    rows += [(700, None), (701, [None] * 24), (702, [math.nan] * 24), (703, [math.inf] + [0.0] * 23), (None, rows[0][1])]
    rows += [(704, []), (710, [1e6] * 24), (720, [0.0] * 24)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int").repartition(3)
    wanted = frame.where("vec_id % 10 = 0")
    expected = sorted(plain(rows, {i for i, _ in rows if i is not None and i % 10 == 0}, 5))
    for block in (4096, 20):
        assert sorted(map(tuple, top_matches(frame, wanted, query_block=block).collect())) == expected
    assert top_matches(frame.limit(0), wanted.limit(0)).count() == 0
    few = frame.where("vec_id in (0, 1, 2)")
    assert top_matches(few, few).count() == 6
