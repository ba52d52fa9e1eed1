"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from baaki.llm import spelling
from baaki.llm.spelling import variant_groups


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: sorted((-counts[v], v) for v in counts if one_letter_apart(w, v)) for w in counts}
    forms = {w: v[0][1] for w, v in near.items() if v and -v[0][0] >= 10 * counts[w]}
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        yield word, form, root, n, len(near[word]), counts.get(form)


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(6)
    # Made-up words from few letters, so that many differ in one only.
    words = ["".join(rng.choice("abÉéz") for _ in range(rng.randrange(5, 10))) for _ in range(900)]
    texts = [" ".join(rng.choices(words[: 1 + int(900 * rng.random() ** 3)], k=60)) for _ in range(150)]
    texts += [None, "", "Colours, colours! COLOURS×colour", "lettersĀletters", "longlong" * 3000 + " " + "longlong" * 3000]
    texts += ["accommodate " * 2000, "acommodate " * 150, "acomodate " * 12, "acommodatte acommodatte"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    expected = sorted(plain(texts), key=str)
    for filter_words in (1 << 26, 100):
        assert sorted(map(tuple, variant_groups(docs, filter_words=filter_words).collect()), key=str) == expected
    roots = {row[0]: row[2] for row in expected}
    assert roots["acomodate"] == roots["acommodatte"] == "accommodate"
    assert variant_groups(docs.limit(0)).count() == 0


def test_derived_texts_are_computed_once(spark):
    @F.arrow_udf("string")
    def doubled(texts: pa.Array) -> pa.Array:
        return pa.array((t.as_py() and f"{t} {t}" for t in texts), pa.string())

    docs = spark.createDataFrame([("Letters words",), (None,)], "text string").select(doubled("text").alias("text"))
    counts = spelling.count_words(docs)
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert [tuple(row) for row in counts.collect()] == [("letters", 2)]


def test_edits_are_made_in_small_parts():
    # Made-up words of ten letters.
    words = [f"{n:010d}".translate(str.maketrans("0123456789", "abcdefghij")) for n in range(3000)]
    letters = bytes([*range(97, 123), *range(0xC0, 0x100)])
    neighbours = spelling.Neighbourhood({n: np.zeros(100, np.uint64) for n in (9, 10)}, letters)
    tracemalloc.start()
    assert not list(neighbours.edits(words))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 20e6
