"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its byte n-grams, and a linear
softmax over it gives the languages. Both are trained here by stochastic
gradient descent. Part of the sample is kept back to set the temperature of the
scores, and the score below which a prediction is not to be trusted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baaki.llm.subwords import BUCKET_BITS, Example, average, training_sample

UNKNOWN = "und"
MAX_TRAINING_ROWS = 3000
DIMENSIONS = 8
EPOCHS = 4
RATE = 0.5
TEMPERATURES = np.geomspace(0.05, 20, 60)
ACCURACY = 0.98


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


class LanguageModel:
    """Logits of each n-gram bucket, the languages, and the least score to trust."""

    def __init__(self, examples: list[Example], seed: int = 1):
        self.languages = sorted({example.label for example in examples})
        held = [e for n, e in enumerate(examples) if n % 5 == 0] if len(examples) >= 50 else examples
        used = [e for n, e in enumerate(examples) if n % 5] if len(examples) >= 50 else examples
        rng = np.random.default_rng(seed)
        embeddings = rng.normal(0, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS))
        classes = np.zeros((DIMENSIONS, len(self.languages)))
        steps = EPOCHS * len(used)
        for step in range(steps):
            if step % len(used) == 0:
                order = rng.permutation(len(used))
            example, rate = used[order[step % len(used)]], RATE * (1 - step / steps)
            mean = example.shares @ embeddings[example.buckets]
            error = softmax(mean @ classes)
            error[self.languages.index(example.label)] -= 1
            # Long texts spread over more n-grams; each text moves its average equally far.
            spread = example.shares / max(example.shares @ example.shares, 1e-9)
            embeddings[example.buckets] -= rate * np.outer(spread, classes @ error)
            classes -= rate * np.outer(mean, error)
        logits = embeddings @ classes
        self._calibrate(logits, held)

    def _calibrate(self, logits: np.ndarray, held: list[Example]) -> None:
        found = np.array([e.shares @ logits[e.buckets] for e in held])
        right = np.array([self.languages.index(e.label) for e in held])
        rows = np.arange(len(held))
        losses = [-np.log(softmax(found * t)[rows, right] + 1e-12).mean() for t in TEMPERATURES]
        scale = TEMPERATURES[int(np.argmin(losses))]
        self.logits = (logits * scale).astype(np.float32)
        scores = softmax(found * scale)
        hits, best = scores.argmax(axis=1) == right, scores.max(axis=1)
        order = np.argsort(-best)
        good = np.flatnonzero(np.cumsum(hits[order]) / np.arange(1, len(held) + 1) >= ACCURACY)
        self.least = float(best[order][good[-1]]) if len(good) else 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        scores = softmax(average(text.lower().encode("utf-8"), self.logits))
        best = int(scores.argmax())
        return self.languages[best], float(scores[best])


def train(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", limit: int = MAX_TRAINING_ROWS
) -> LanguageModel | None:
    """A model from about ``limit`` texts with a language; None if there are none."""
    known = docs.select(F.col(doc_id).alias("id"), F.lower(F.col(text)).alias("content"), F.col(lang).alias("label"))
    examples = training_sample(known, "id", "content", F.col("label"), limit)
    return LanguageModel(examples) if examples else None


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``language``: the predicted value, its score from 0 to 1, and whether to trust it.

    Texts that are null, empty or without a letter, and all texts if there is no
    model, give ``und`` with score 0. A column named ``language`` is replaced.
    """

    @F.arrow_udf("struct<lang:string,score:double,trusted:boolean>")
    def languages(texts: pa.Array) -> pa.Array:
        found = [model.predict(value.as_py()) if model else (UNKNOWN, 0.0) for value in texts]
        trusted = [lang != UNKNOWN and score >= model.least for lang, score in found]
        return pa.StructArray.from_arrays(
            [
                pa.array([lang for lang, _ in found], pa.string()),
                pa.array([score for _, score in found], pa.float64()),
                pa.array(trusted, pa.bool_()),
            ],
            ["lang", "score", "trusted"],
        )

    return docs.withColumn("language", languages(F.col(text)))
