"""Shares of sources against raising them step by step, and the order of training."""

from __future__ import annotations

import random

import pytest

from baaki.llm.mixing import mix, training_order, word_count


def plain_targets(sizes: dict, weights: dict, repeats: int, words: float) -> dict:
    """Share by weight, then hand on what is above the limit until nothing is."""
    full, targets = set(), {}
    while True:
        left = words - sum(repeats * sizes[s] for s in full)
        rest = sum(weights[s] for s in sizes if s not in full)
        targets = {s: repeats * sizes[s] if s in full else left * weights[s] / rest for s in sizes}
        above = {s for s in sizes if targets[s] > repeats * sizes[s]}
        if not above - full:
            return targets
        full |= above


def test_targets_and_taken_words(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "b", "b", "b", "é", None]), rng.randrange(400)) for i in range(3000)]
    rows += [(5000, "tiny", 3), (5001, "tiny", None), (5001, "tiny", 4), (5002, "empty", 0), (5003, "none", 50)]
    weights = {"a": 5.0, "b": 1.0, "é": 2.0, None: 1.0, "tiny": 9.0, "empty": 1.0}
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, source string, size int, key string")
    steady = spark.createDataFrame([(s, [(0.3, w)]) for s, w in weights.items()], "source string, schedule array<struct<at:double,weight:double>>")
    found = mix(docs.repartition(5), steady).collect()
    sizes = {s: sum(size or 0 for _, t, size in rows if t == s) for s in [*weights, "none"]}
    expected = plain_targets({s: sizes[s] for s in weights}, weights, 3, sum(sizes.values())) | {"none": 0}
    assert sorted((r.doc_id, r.source or "", r["size"] or 0) for r in found) == sorted((i, s or "", n or 0) for i, s, n in rows)
    for source, target in expected.items():
        mine = [r for r in found if r.source == source]
        assert all(r.mix.target == pytest.approx(target) and r.mix.source_size == sizes[source] for r in mine)
        assert sum(r.mix.taken for r in mine) == round(target)
        assert sum(r.mix.taken % r["size"] > 0 for r in mine if r["size"]) <= 1
    assert all(0 <= r.mix.taken <= 3 * (r["size"] or 0) and r.key == "kept" for r in found)
    assert all((r.mix.position < 1) == (r.mix.taken > 0) for r in found)
    assert sorted(map(str, mix(docs.repartition(2), steady).collect())) == sorted(map(str, found))
    assert mix(docs.limit(0), steady).count() == 0


def test_weights_change_over_training(spark):
    docs = spark.createDataFrame([(i, "early" if i % 2 else "late", 10) for i in range(4000)], "doc_id long, source string, size int")
    schedules = [("early", [(0.0, 2.0), (1.0, 0.0)]), ("late", [(1.0, 1.0), (0.5, 1.0), (0.5, 0.0)])]
    schedules = spark.createDataFrame(schedules, "source string, schedule array<struct<at:double,weight:double>>")
    order = training_order(mix(docs, schedules, words=24_000)).collect()
    moments = [r.mix.moment for r in order]
    assert moments == sorted(moments) and sum(r.mix.words for r in order) == 24_000
    early = [r.mix.moment for r in order if r.source == "early"]
    late = [r.mix.moment for r in order if r.source == "late"]
    # The weights' integrals are 1 and 0.5; three quarters of the falling one lie in the first half.
    assert len(early) == 1600 and len(late) == 800 and min(late) == 0.5
    assert sum(m < 0.5 for m in early) / len(early) == pytest.approx(0.75, abs=0.01)


def test_words_of_texts(spark):
    texts = [("one  two three\n",), ("",), (None,), (" \t\r",), ("a " * 300_000,)]
    found = spark.createDataFrame(texts, "text string").select(word_count("text").alias("n")).collect()
    assert [r.n for r in found] == [2, 0, 0, 0, 300_000]
