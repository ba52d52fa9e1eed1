"""Trained models: language, quality, toxicity and the class-based language model."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from baaki.llm import class_model, language, quality, subwords, toxicity
from baaki.session import SHUFFLE_CLEANUP, shared_dir
from baaki.sources import storage

RNG = random.Random(11)
WORDS = {
    "aa": ["the", "house", "with", "river", "stone", "other"],
    "bb": ["das", "haus", "mit", "fluss", "stein", "andere"],
}


def prose(lang: str, n: int) -> str:
    return " ".join(RNG.choice(WORDS[lang]) for _ in range(n))


def test_language(spark):
    rows = [(i, prose(lang, 1 + i % 30), lang) for i in range(200) for lang in WORDS]
    docs = spark.createDataFrame([*rows, (None, None, "aa"), (1, "text", None)], "doc_id long, text string, lang string")
    model = language.train(docs)
    odd = [(1, None), (2, ""), (3, "12 -"), (4, prose("aa", 40_000)), (5, "Haus MIT Stein"), (5, "Haus MIT Stein")]
    frame = spark.createDataFrame([(*r, "x") for r in odd], "doc_id long, text string, language string")
    found = [tuple(r.language)[:2] for r in language.identify(frame, model).collect()]
    assert [lang for lang, _ in found] == ["und", "und", "und", "aa", "bb", "bb"]
    assert all(0 <= score <= 1 for _, score in found)
    assert language.train(docs.limit(0)) is None
    assert {r.language.lang for r in language.identify(frame, None).collect()} == {"und"}


def test_rare_labels_keep_their_examples(spark):
    rows = [(i, "text", "rare" if i % 1000 == 7 else "usual") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = subwords.training_sample(docs, "doc_id", "text", F.col("lang"), 200)
    rare = [e.weight for e in sample if e.label == "rare"]
    assert len(rare) == 4 and len(sample) < 260
    assert math.isclose(sum(rare) / sum(e.weight for e in sample), 0.001, rel_tol=0.3)


def test_quality_grades_are_ordered(spark):
    def text(grade: int) -> str:
        return " ".join(w + "#%" * (RNG.random() < (0.9, 0.4, 0.0)[grade]) for w in prose("aa", 40).split())

    rated = spark.createDataFrame([(i, text(i % 3), i % 3) for i in range(300)], "doc_id long, text string, grade int")
    model = quality.train(rated)
    assert list(model.thresholds) == sorted(model.thresholds)
    fresh = spark.createDataFrame([(i, text(i % 3), i % 3) for i in range(90)], "doc_id long, text string, quality int")
    rows = quality.grade(fresh.withColumnRenamed("quality", "truth"), model, least_grade=1).collect()
    means = [np.mean([r.quality.expected for r in rows if r.truth == g]) for g in range(3)]
    assert means[0] < 0.6 < means[1] < 1.6 < means[2]
    assert all((r.quality.acceptable >= 0.5) == (r.truth > 0) for r in rows)
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert len({r.quality for r in quality.grade(odd, model, 1).collect()}) == 1
    assert {r.quality.expected for r in quality.grade(odd, quality.train(rated.limit(0)), 1).collect()} == {None}


def test_segments_equal_their_definition():
    """A segment is maximal if no part scores as much and it can't grow without loss."""

    def plain(values: list[float], low: int, high: int) -> list[tuple[int, int]]:
        best = max(((sum(values[a:b]), a - b, -a) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        a = -best[2]
        b = a - best[1]
        return [*plain(values, low, a), (a, b), *plain(values, b, high)]

    for _ in range(300):
        values = [RNG.uniform(-3, 3) for _ in range(RNG.randint(0, 14))]
        places = [at for at, value in enumerate(values) if value > 0]
        gaps = [sum(values[last + 1 : at]) for last, at in zip([-1, *places], places, strict=False)]
        found = toxicity.segments([values[at] for at in places], gaps)
        assert [(places[a], places[b] + 1) for _, a, b in found] == plain(values, 0, len(values))
        assert all(math.isclose(s, sum(values[places[a] : places[b] + 1])) for s, a, b in found)


def test_toxicity(spark):
    """The rude words are made up."""

    def text(toxic: int, n: int) -> str:
        words = prose("aa", n).split() + [f"v{RNG.randrange(10**6)}" for _ in range(n)]
        return " ".join(words[: n // 2] + [RNG.choice(["grumbo", "flarnish", "flarned"]) for _ in range(4 * toxic)] + words[n // 2 :])

    rows = [(i, text(i % 5 == 0, 30), int(i % 5 == 0)) for i in range(1500)]
    labelled = spark.createDataFrame([*rows, (None, "x", None), (1, None, 0)], "doc_id long, text string, toxic int")
    model = toxicity.train(labelled)
    fresh = [(None, 0), ("", 0), *((text(t, n), t) for t in (0, 1) for n in (5, 60, 3000))]
    frame = spark.createDataFrame([(i, t, label) for i, (t, label) in enumerate(fresh)], "doc_id long, text string, toxic int")
    for row in toxicity.rate(frame, model).collect():
        assert (row.toxicity.score >= 0.5) == bool(row.toxic)
        for passage in row.toxicity.passages:
            assert {"grumbo", "flarnish", "flarned"} >= set(row.text.split()[passage.first : passage.last + 1])
    passage = "grumbo flarnish flarned grumbo"
    twice = f"{passage} {prose('aa', 3000)} {passage}"
    found = toxicity.rate(spark.createDataFrame([(twice,)], "text string"), model).first().toxicity.passages
    assert sorted((p.first, p.last) for p in found) == [(0, 3), (3004, 3007)]
    nothing = toxicity.rate(frame, toxicity.train(labelled.limit(0))).collect()
    assert {r.toxicity.score < 0.5 for r in nothing} == {True}


def test_class_model(spark, monkeypatch):
    monkeypatch.setattr(class_model, "FREQUENT_WORDS", 9)
    texts = [None, "", "A b\x0b c\x1cd", *(prose(lang, 30).upper() + f" rare{i % 7}" for i in range(60) for lang in WORDS)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    model = class_model.train(docs.where("doc_id % 4 != 0"))
    counts = Counter()
    for i, text in enumerate(texts):
        if i % 4:
            counts.update([*(text or "").encode().lower().split(), None])
    total, types = sum(counts.values()), len(counts)
    rows = {r.doc_id: r for r in class_model.score(docs, model).collect()}
    assert len(rows) == len(texts) and (model.tokens, model.types) == (total, types)
    for i, text in enumerate(texts):
        tokens = [*(text or "").encode().lower().split(), None]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (types + 1))) for t in tokens)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert math.isclose(rows[i].word_score, base, rel_tol=1e-9)
    held = [rows[i] for i in range(4, len(texts), 4)]
    assert sum(r.score for r in held) > sum(r.word_score for r in held)
    assert np.allclose((10**model.steps).sum(axis=1), 1)
    assert class_model.score(docs.limit(0), class_model.train(docs.limit(0))).count() == 0


def test_class_model_keeps_only_its_own_table(spark):
    folder = shared_dir(spark)
    before = set(storage.child_names(spark, folder))
    docs = spark.createDataFrame([("one two three two",), ("two one rare",), (None,)], "text string")
    model = class_model.train(docs)
    left = [name for name in storage.child_names(spark, folder) if name not in before]
    assert [name.rsplit("-", 1)[0] for name in left] == ["classed-words"]
    assert model.counts.count() == 5
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"


def test_scores_follow_the_classes_of_all_words(spark, monkeypatch):
    """Rare words, also several in a row and at both ends, take part with their own classes."""
    monkeypatch.setattr(class_model, "FREQUENT_WORDS", 5)
    rng = np.random.default_rng(4)
    # Made-up words, of which the later ones are rare.
    texts = [" ".join(f"w{int(n)}" for n in 40 * rng.random(30) ** 3) for _ in range(40)]
    texts += ["", "w39", "w38 w39 w37", "new w0 new", "w0 w0 w1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = class_model.train(docs.where("doc_id < 40"))
    words = {bytes(r.word).decode(): (r.n, r["class"]) for r in model.counts.collect()}
    end, unseen = len(model.moves) - 2, len(model.moves) - 1
    for row in class_model.score(docs, model).collect():
        found = [words.get(word, (0, unseen)) for word in texts[row.doc_id].split()]
        path = [end, *(c for _, c in found), end]
        expected = sum(math.log10(n + 0.5) for n, _ in [*found, words[""]])
        expected += sum(model.moves[a, b] for a, b in zip(path, path[1:], strict=False))
        assert math.isclose(row.score, expected, rel_tol=1e-9)


def test_classes_part_the_languages():
    names = WORDS["aa"] + WORDS["bb"]
    pairs = np.zeros((len(names) + 1, len(names) + 1))
    for lang in WORDS:
        for _ in range(100):
            places = [len(names), *(names.index(w) for w in prose(lang, 20).split()), len(names)]
            np.add.at(pairs, (places[:-1], places[1:]), 1)
    members = class_model.exchange_clusters(pairs, classes=3)
    assert len(set(members[:6])) == len(set(members[6:12])) == 1 and members[0] != members[6] and members[12] == 2


def test_rare_words_join_the_class_of_their_neighbours(spark, monkeypatch):
    """All rare words end alike, so only their neighbours tell them apart."""
    monkeypatch.setattr(class_model, "FREQUENT_WORDS", 12)
    monkeypatch.setattr(class_model, "SEED_WORDS", 12)
    monkeypatch.setattr(class_model, "class_count", lambda types: 3)
    texts = [f"{prose(lang, 6)} {lang}{i}-end {prose(lang, 6)}" for i in range(100) for lang in WORDS]
    model = class_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    classes = {bytes(r.word).decode(): r["class"] for r in model.counts.collect()}
    for lang, words in WORDS.items():
        assert {classes[f"{lang}{i}-end"] for i in range(100)} == {classes[w] for w in words}
    assert classes["the"] != classes["das"]


def test_neighbours_of_a_word_are_gathered_once(spark):
    """Each word but the most frequent one has one row, whatever the number of texts and tasks."""
    texts = spark.createDataFrame([(t.encode(),) for t in ["a b", "B a rare", "", "a\x0bb"] * 3], "content binary").repartition(3)
    frequent = class_model.Frequent(pa.chunked_array([[b"a", b"b"]]))
    assert frequent.locate(pa.array([b"b", b"b\0", b"a"], pa.large_binary())).tolist() == [1, 3, 0]
    rows = class_model.neighbours(class_model.encode(texts, frequent), frequent, seeds=1).collect()
    found = {row.key % 2: Counter(np.frombuffer(row.near, np.int32).tolist()) for row in rows}
    # Places are 0 and 1, then 2 for the end; doubled, and one more for a word before.
    assert len(rows) == 2 and found == {0: {4: 6, 1: 6, 0: 3, 5: 3}, 1: {4: 3, 1: 3}}


def test_classes_grow_with_the_vocabulary():
    assert class_model.class_count(10**6) > class_model.class_count(10**5) > class_model.class_count(100)
