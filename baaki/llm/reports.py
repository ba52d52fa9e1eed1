"""The operators over the tables of a folder, one function per report.

Each takes a session and the folder, reads whole tables and returns one row per
document or match, with digests in place of long values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baaki.llm import (
    byte_bpe,
    class_model,
    decontamination,
    language,
    mixing,
    quality,
    secret_scan,
    simhash,
    toxicity,
    vector_search,
)
from baaki.llm import token_counts as counts
from baaki.llm.text import fold, table, tokenizer_file
from baaki.session import new_work_dir, stored

TOKEN_LIMIT = 2048


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    encoded = byte_bpe.encode(table(spark, root, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession, root: str, tokenizers: str | None = None, cache: str | None = None
) -> DataFrame:
    """Bytes and tokens of every document and whether it exceeds the context length.

    Without ``cache``, counts go to a new folder under the cluster's shared one.
    """
    found = counts.token_counts(
        table(spark, root, "documents"),
        tokenizer_file("word_bpe_49k.json", tokenizers),
        cache or new_work_dir(spark, "token-counts"),
    )
    return found.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage, and the items concerned."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.benchmark_hits(docs, table(spark, root, "benchmark"))
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        F.col("hits.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("hits.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits.spans") > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by form, and the places of all of them."""
    found = secret_scan.find_secrets(table(spark, root, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.FORM_KINDS),
        F.sha2(listed(of(*secret_scan.FORM_KINDS)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = table(spark, root, "embeddings")
    return vector_search.top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the first document of its group of near copies."""
    found = simhash.near_copies(table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of them."""
    docs = table(spark, root, "documents")
    held_out = fold("doc_id") == 0
    model = language.train(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select(
        "doc_id",
        "held_out",
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.trusted").alias("trusted"),
    )


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """A grade for each labelled document: 0 for poor texts, 1 for good but toxic ones, 2 for good ones."""
    labels = table(spark, root, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(grade).alias("grade"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to keep."""
    docs = table(spark, root, "documents").select("doc_id", "text", (fold("doc_id") == 0).alias("held_out"))
    model = quality.train(docs.where(~F.col("held_out")), ratings=document_grades(spark, root))
    found = quality.grade(docs, model, least_grade=1)
    return found.select(
        "doc_id",
        "held_out",
        F.col("quality.expected").alias("expected_grade"),
        F.col("quality.acceptable").alias("acceptable"),
        F.coalesce(F.col("quality.acceptable") >= 0.5, F.lit(True)).alias("keep"),
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labelled ones."""
    docs = table(spark, root, "documents").select("doc_id", "text", (fold("doc_id") == 0).alias("held_out"))
    labels = table(spark, root, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.train(docs.where(~F.col("held_out")).join(labels, "doc_id"))
    score = F.col("toxicity.score")
    return toxicity.rate(docs, model).select(
        "doc_id", "held_out", score.alias("score"), F.when(score >= 0.5, 1).otherwise(0).alias("predicted")
    )


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a class-based model, and under word frequencies."""
    docs = table(spark, root, "documents").select("doc_id", "text", (fold("doc_id") == 1).alias("held_out"))
    model = class_model.train(docs.where(~F.col("held_out")))
    found = class_model.score(docs, model, keep=("doc_id", "held_out"))
    return found.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("word_score").alias("base_score"),
        "score",
        "perplexity",
    )


def mixed_documents(spark: SparkSession, root: str, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Every document by its position in a training run, with the words that the run takes of it.

    Sources in code-point order, null last, have the ``weights`` in turn all the time.
    """
    docs = table(spark, root, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    docs = stored(docs, "document-sizes")
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weight = F.get(F.array(*map(F.lit, weights)), turn).cast("double")
    schedules = docs.select("source").distinct().select(
        "source", F.array(F.struct(F.lit(0.0).alias("at"), weight.alias("weight"))).alias("schedule")
    )
    mixed = mixing.mix(docs, schedules).orderBy("mix.position", "doc_id")
    return mixed.select("doc_id", "size", "mix.source_size", "mix.target", "mix.taken", "mix.position", "source")
