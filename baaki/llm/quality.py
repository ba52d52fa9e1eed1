"""Text quality by ordinal regression on graded ratings.

All grades share one score, the average weight of a text's hashed byte n-grams;
ordered thresholds on it give the probability of each grade or better. That
gives an expected grade for ranking and a tail probability for selection.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baaki.llm.subwords import BUCKET_BITS, Example, average, training_sample
from baaki.llm.text import utf8

MAX_TRAINING_ROWS = 4000
EPOCHS = 6
RATE = 1.0
SHRINK = 1e-6
REPEATED = b"\1\1\1\1"


def marked(text: bytes) -> bytes:
    """The words of a text, with a mark in place of each that repeats the one before."""
    words = text.split()
    return b" ".join([REPEATED if word == last else word for last, word in zip([b"", *words], words)])


def sigmoid(value):
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


class GradeModel:
    """Weights of n-gram buckets and a threshold below each grade but the lowest."""

    def __init__(self, examples: list[Example], seed: int = 1):
        self.grades = sorted({example.label for example in examples})
        self.weights = np.zeros((1 << BUCKET_BITS, 1))
        weights, seen = self.weights[:, 0], np.full(1 << BUCKET_BITS, 1e-8)
        places = np.array([self.grades.index(example.label) for example in examples])
        shares = np.array([example.weight for example in examples])
        above = np.array([np.average(places >= n, weights=shares) for n in range(1, len(self.grades))])
        self.thresholds = np.log((1 - above) / above)
        cuts_seen = np.ones(len(self.thresholds))
        rng = np.random.default_rng(seed)
        for step in range(EPOCHS * len(examples) if len(self.grades) > 1 else 0):
            if step % len(examples) == 0:
                order = rng.permutation(len(examples))
            example, place = examples[order[step % len(examples)]], places[order[step % len(examples)]]
            score = example.shares @ weights[example.buckets]
            # Slope of the log probability between the thresholds around the grade.
            lower = sigmoid(score - self.thresholds[place - 1]) if place else 1.0
            upper = sigmoid(score - self.thresholds[place]) if place < len(self.thresholds) else 0.0
            chance = max(lower - upper, 1e-9)
            slopes = np.zeros(len(self.thresholds))
            if place:
                slopes[place - 1] = -lower * (1 - lower) / chance
            if place < len(self.thresholds):
                slopes[place] = upper * (1 - upper) / chance
            slopes *= example.weight
            change = -slopes.sum() * example.shares - SHRINK * weights[example.buckets]
            seen[example.buckets] += change**2
            weights[example.buckets] += RATE * change / np.sqrt(seen[example.buckets])
            cuts_seen += slopes**2
            self.thresholds = np.sort(self.thresholds + 0.1 * slopes / np.sqrt(cuts_seen))

    def at_least(self, text: bytes) -> np.ndarray:
        """Probability of each grade or a better one, without the lowest."""
        return sigmoid(average(marked(text), self.weights)[0] - self.thresholds)


def train(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    grade: str = "grade",
    limit: int = MAX_TRAINING_ROWS,
    ratings: DataFrame | None = None,
) -> GradeModel | None:
    """A model from about ``limit`` rated texts; None if there are none. Grades are whole numbers.

    They are a column of ``docs``, or of ``ratings`` with one row for each document id.
    """
    examples = training_sample(docs, doc_id, text, F.col(grade).cast("int"), limit, marked, ratings)
    return GradeModel(examples) if examples else None


def grade(docs: DataFrame, model: GradeModel | None, least_grade: int, text: str = "text") -> DataFrame:
    """Add ``quality``: the expected grade, and the probability of ``least_grade`` or better.

    Null texts are graded as empty ones, repeated rows each. Without a model both are
    null. A column named ``quality`` is replaced.
    """

    @F.arrow_udf("struct<expected:double,acceptable:double>")
    def grades(texts: pa.Array) -> pa.Array:
        if model is None:
            return pa.StructArray.from_arrays([pa.nulls(len(texts), pa.float64())] * 2, ["expected", "acceptable"])
        steps = np.diff(model.grades)
        place = int(np.searchsorted(model.grades, least_grade))
        rows = []
        for value in texts:
            tails = [1.0, *model.at_least(value.as_py()), 0.0]
            rows.append((model.grades[0] + float(np.dot(tails[1:-1], steps)), float(tails[min(place, len(tails) - 1)])))
        expected, acceptable = zip(*rows, strict=True) if rows else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(expected, pa.float64()), pa.array(acceptable, pa.float64())], ["expected", "acceptable"]
        )

    return docs.withColumn("quality", grades(utf8(text)))
