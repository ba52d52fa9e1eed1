"""The corpus pipeline from documents to tokens, on made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_acts_and_keeps_clean_documents(spark, work_dir):
    rng = random.Random(6)

    def prose(n: int = 80) -> str:
        return " ".join(rng.choice("stone river house light winter garden".split()) + str(rng.randrange(99)) for _ in range(n))

    texts = {i: prose() for i in range(120)}
    junk = {i: " ".join("#%&" + w + "!!" for w in prose().split()) for i in range(120, 160)}
    passage = prose(12)
    special = {
        200: texts[3],
        201: f"{prose(20)} {passage} {prose(20)}",
        202: f"{prose(30)} password=notarealone {prose(30)}",
        203: None,
    }
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in (texts | junk | special).items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{work_dir}/documents.parquet")
    labels = [(i, int(i < 120), 0) for i in range(0, 160, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{work_dir}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, work_dir).collect()}
    assert set(texts) | {202} <= set(found) and not set(found) & (set(junk) | {200, 201})
    assert "[assign]" in found[202].text and found[202].n_chars == len(found[202].text)
    assert all(r.n_tokens > 0 for r in found.values() if r.text)
    names = ("quality", "hits", "secrets", "row", "fingerprint")
    clashing = docs.select("*", *(F.lit(7).alias(name) for name in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), work_dir).columns == docs.columns
        left = stage(spark, clashing.where("doc_id in (1, 2, 203)"), work_dir)
        assert left.columns == clashing.columns
        assert {(r.doc_id, *(r[name] for name in names)) for r in left.collect()} >= {(1, *[7] * 5), (2, *[7] * 5)}
