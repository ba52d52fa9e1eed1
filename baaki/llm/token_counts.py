"""Token counts of texts, kept in a cache that is keyed by content.

A cache is a folder of Parquet files with the digest of a text, the digest of
the tokenizer file and the number of tokens. Texts are joined to it by digest;
only distinct texts that it lacks are encoded, and their counts are appended.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baaki.sources.storage import exists

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
MAX_WORDS = 400_000


class TokenCounter:
    """Counts tokens as the library of a tokenizer file does, without added specials."""

    def __init__(self, name: str, content: bytes):
        self._known: dict[bytes, int] = {}
        if name.endswith(".model"):
            import sentencepiece

            self._pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
            self._count = lambda texts: [len(ids) for ids in self._pieces.encode(texts, num_threads=1)]
            self.drops_spacing = False
            return
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._count = lambda texts: [
            len(found.ids) for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        self.drops_spacing = drops_spacing(json.loads(content))

    def counts(self, texts: list[str]) -> list[int]:
        """Token counts of texts; if white space is dropped, words are counted once and added up."""
        if not self.drops_spacing:
            return self._count(texts)
        known = self._known
        if len(known) > MAX_WORDS:
            known.clear()
        words = [text.encode("utf-8").split() for text in texts]
        if new := list({word for found in words for word in found if word not in known}):
            known.update(zip(new, self._count([word.decode("utf-8") for word in new]), strict=True))
        return [sum(map(known.__getitem__, found)) for found in words]


def drops_spacing(config: dict) -> bool:
    """Whether a tokenizer treats all white space alike and never keeps it in a token.

    True if its settings turn each run of white space into one space and then keep
    only matches of a pattern without white space. No token then spans two words.
    """
    normalizers = (config.get("normalizer") or {}).get("normalizers", [])
    steps = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    merged = any(n["type"] == "Replace" and n["pattern"] == {"Regex": r"\s+"} and n["content"] == " " for n in normalizers)
    split = steps[0] if steps else {}
    pattern = split.get("pattern", {}).get("Regex", " ")
    kept = pattern.replace(r"[^\s", "[^")
    return (
        merged
        and split.get("type") == "Split"
        and split.get("behavior") == "Removed"
        and bool(split.get("invert"))
        and " " not in kept
        and r"\s" not in kept
    )


# One tokenizer in each Python worker, for all its tasks.
@lru_cache(maxsize=1)
def _counter(name: str, content: bytes) -> TokenCounter:
    return TokenCounter(name, content)


def content_digest(text: str, merge_spacing: bool) -> Column:
    """SHA-256 of a text; with ``merge_spacing``, of the text with one space for each run of white space."""
    content = F.coalesce(F.col(text), F.lit(""))
    if merge_spacing:
        content = F.regexp_replace(content, "[ \\t\\n\\r]+", " ")
    return F.unhex(F.sha2(content.cast("binary"), 256))


def token_counts(
    docs: DataFrame, tokenizer_path: str, cache_path: str, keep: tuple[str, ...] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: the columns ``keep``, ``n_bytes`` and ``n_tokens``.

    Null texts count as empty, with no tokens. Repeated texts are encoded once.
    Counts of texts that the cache lacks are appended to it before this returns,
    so an interrupted run loses none that were written, and a repeated one finds
    them. Two runs at once may both append a text; it is read as one.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    name, version = os.path.basename(tokenizer_path), hashlib.sha256(content).hexdigest()
    merge_spacing = name.endswith(".json") and drops_spacing(json.loads(content))

    def cached() -> DataFrame:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
        return stored.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    digest = content_digest(text, merge_spacing)
    texts = docs.select(digest.alias("digest"), F.coalesce(F.col(text), F.lit("")).alias("content"))
    if exists(spark, cache_path):
        texts = texts.join(cached(), "digest", "left_anti")

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        counter = _counter(name, content)
        found: list[int] = []
        for start in range(0, len(column), 64):
            found += counter.counts(column[start : start + 64].to_pylist())
        return pa.array(found, pa.int64())

    missing = texts.groupBy("digest").agg(F.first("content").alias("content"))
    missing.select(F.lit(version).alias("tokenizer"), "digest", count("content").alias("n_tokens")).write.mode(
        "append"
    ).parquet(cache_path)

    rows = docs.select(
        *keep, F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long").alias("n_bytes"), digest.alias("digest")
    )
    return rows.join(cached(), "digest").drop("digest")
