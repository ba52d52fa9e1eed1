"""From raw documents to training tokens, in stages that can be rerun one by one.

Each stage takes a session, the documents that the stage before left and the
folder of tables, and returns documents with the same columns. The last one adds
the token ids.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baaki.llm import byte_bpe, decontamination, quality, secret_scan, simhash
from baaki.llm.reports import document_grades
from baaki.llm.text import table, tokenizer_file
from baaki.session import stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

LEAST_GRADE = 1
LEAST_CHANCE = 0.5
# Texts may be long; with few of them at a time, Python workers stay small.
ROWS_AT_ONCE = 500


def in_small_batches(stage: Stage) -> Stage:
    """The stage, with texts handed to Python ``ROWS_AT_ONCE`` at a time; the session keeps this setting."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
        return stage(spark, docs, sf_dir)

    return run_stage


def aside(docs: DataFrame) -> DataFrame:
    """Ids and texts, with the whole row kept in one column: what a stage adds can't clash with it."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text")


@in_small_batches
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that more likely than not are of poor quality."""
    model = quality.train(docs, ratings=document_grades(spark, sf_dir))
    graded = quality.grade(aside(docs), model, LEAST_GRADE)
    return graded.where(F.coalesce(F.col("quality.acceptable") >= LEAST_CHANCE, F.lit(True))).select("row.*")


@in_small_batches
def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


@in_small_batches
def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark."""
    found = decontamination.benchmark_hits(aside(docs), table(spark, sf_dir, "benchmark"))
    return found.where(F.size("hits.spans") == 0).select("row.*")


@in_small_batches
def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark of their kind, and correct the length of those texts."""
    found = secret_scan.redact_secrets(secret_scan.find_secrets(aside(docs)))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.when(F.size("secrets") > 0, F.char_length("text").cast("long"))
        changed["n_chars"] = length.otherwise(F.col("row").getField("n_chars"))
    return found.select(*(changed.get(name, F.col("row").getField(name)).alias(name) for name in docs.columns))


@in_small_batches
def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids and their number."""
    return byte_bpe.encode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good),
    ("near copies", keep_distinct),
    ("benchmark passages", keep_unseen),
    ("secrets", hide_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
