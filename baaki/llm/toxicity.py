"""Toxic passages in texts, as segments of the highest score.

Words and beginnings of words that are far more common in toxic texts get their
log-odds under a Dirichlet prior; all other words count slightly against. A scan
in linear time finds every segment whose score can't be raised by cutting or
extending it. How high chance alone lifts such scores in clean texts follows an
extreme-value law, so a text's best segments give its significance, and a
logistic curve turns that into a score from 0 to 1.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baaki.llm.decontamination import FOLD, WordHasher, grams
from baaki.llm.subwords import SAMPLE_STEPS
from baaki.llm.text import utf8
from baaki.session import stored

MAX_TRAINING_ROWS = 20_000
RUN_WORDS = 5
PRIOR = 100.0
LEAST_Z = 3.3
LEAST_ODDS = 1.5
BEGINNINGS = range(3, 9)
EDGES = b".,;:!?\"'()[]"
MAX_WORDS = 400_000

_ARROW_HITS = pa.struct([("n", pa.int32()), ("places", pa.list_(pa.int32())), ("scores", pa.list_(pa.float64()))])
_ARROW_PASSAGE = pa.struct([("score", pa.float64()), ("first", pa.int32()), ("last", pa.int32())])
_ARROW_TOXICITY = pa.struct([("score", pa.float64()), ("passages", pa.list_(_ARROW_PASSAGE))])


def terms(word: bytes) -> list[bytes]:
    """What a word counts for, longest first: the whole word and its beginnings."""
    word = word.strip(EDGES)
    return [word + b"$", *(word[:size] for size in reversed(BEGINNINGS) if size < len(word))]


def segments(scores: list[float], gaps: list[float]) -> list[tuple[float, int, int]]:
    """All maximal scoring segments, as score, first and last number of a positive score.

    ``scores`` are the positive ones in order, ``gaps`` what lies before each, zero
    or less. Each segment knows the last one before it that starts lower; if that
    one also ends lower, the two and all between them become one.
    """
    starts: list[float] = []
    ends: list[float] = []
    firsts: list[int] = []
    lasts: list[int] = []
    lower: list[int] = []
    total = 0.0
    for at, (score, gap) in enumerate(zip(scores, gaps, strict=True)):
        start, first = total + gap, at
        total = start + score
        near = len(starts) - 1
        while True:
            while near >= 0 and starts[near] >= start:
                near = lower[near]
            if near < 0 or ends[near] >= total:
                break
            start, first, keep = starts[near], firsts[near], near
            near = lower[near]
            for column in (starts, ends, firsts, lasts, lower):
                del column[keep:]
        for column, value in ((starts, start), (ends, total), (firsts, first), (lasts, at), (lower, near)):
            column.append(value)
    return [(end - start, first, last) for start, end, first, last in zip(starts, ends, firsts, lasts, strict=True)]


class WordScores(dict):
    """Log-odds of words, that of the longest known term of each; zero if it has none."""

    def __init__(self, lexicon: dict[bytes, float]):
        super().__init__()
        self._lexicon = lexicon

    def __missing__(self, word: bytes) -> float:
        if len(self) > MAX_WORDS:
            self.clear()
        score = next((self._lexicon[term] for term in terms(word) if term in self._lexicon), 0.0)
        self[word] = score
        return score

    def hits(self, text: bytes) -> tuple[int, list[int], list[float]]:
        """Number of words of a text, and the places and scores of all those with a score."""
        words = text.lower().split()
        found = [(at, score) for at, score in enumerate(map(self.__getitem__, words)) if score]
        return len(words), [at for at, _ in found], [score for _, score in found]


class ToxicityModel:
    """A lexicon with its calibration, made from the hits in labelled texts.

    Words that come again count each time, in the labelled texts too, so that the
    calibration knows how far repetition alone lifts clean texts.
    """

    def __init__(self, lexicon: dict[bytes, float], examples: list[tuple[int, list[int], list[float], int]]):
        self.lexicon = lexicon
        self.against, self.rate, self.offset, self.slope = -0.01, 1.0, -4.0, 1.0
        shares = []
        for label in (0, 1):
            words = sum(n for n, _, _, toxic in examples if toxic == label)
            shares.append((sum(len(places) for _, places, _, toxic in examples if toxic == label) + 0.5) / (words + 1))
        self.against = min(-1e-3, math.log1p(-min(shares[1], 0.5)) - math.log1p(-min(shares[0], 0.5)))
        # Log-odds have an extreme-value scale of one; clean texts give the rate.
        clean = [
            n * math.exp(-max((s for s, _, _ in self.passages(places, scores)), default=0.0))
            for n, places, scores, toxic in examples
            if n and not toxic
        ]
        self.rate = len(clean) / sum(clean) if clean else 1.0
        self._fit(np.array([self.evidence(*e[:3]) for e in examples]), np.array([e[3] for e in examples], float))

    def _fit(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic curve by Newton's method, held back a little where the labels part cleanly."""
        if not 0 < toxic.sum() < len(toxic):
            return
        inputs, found = np.stack([np.ones_like(evidence), evidence], axis=1), np.zeros(2)
        for _ in range(30):
            chance = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
            slope = inputs.T @ (toxic - chance) - 0.1 * found
            bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(2)
            found = found + np.clip(np.linalg.solve(bend, slope), -2, 2)
        self.offset, self.slope = map(float, found)

    def passages(self, places: list[int], scores: list[float]) -> list[tuple[float, int, int]]:
        """Segments between words with a score, best first, as score, first and last word."""
        gaps = [self.against * (at - last - 1) for last, at in zip([-1, *places], places, strict=False)]
        return sorted(((s, places[a], places[b]) for s, a, b in segments(scores, gaps)), key=lambda x: (-x[0], x[1]))

    def evidence(self, n_words: int, places: list[int], scores: list[float]) -> float:
        """How much the best segments together exceed what chance gives in as long a text."""
        chance = math.log(max(self.rate * n_words, 1.0)) if n_words else 0.0
        sums = accumulate(s - chance + math.log(n) for n, (s, _, _) in enumerate(self.passages(places, scores), 1))
        return min(max(0.0, *sums, 0.0), 50.0)

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.offset + self.slope * evidence))))


def _family(content: str) -> Column:
    """A number that near copies mostly share: the smallest hash of a run of words."""

    @F.arrow_udf("long")
    def smallest(texts: pa.Array) -> pa.Array:
        hasher, found = WordHasher(), []
        for value in texts:
            words = hasher.words(value.as_py().translate(FOLD))
            runs = grams(words, min(RUN_WORDS, max(1, len(words))))
            found.append(int(runs.min() >> np.uint64(1)) if len(runs) else 0)
        return pa.array(found, pa.int64())

    return smallest(F.col(content))


def _term_counts(texts: DataFrame) -> DataFrame:
    """Number of toxic and of clean texts that hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                counts: tuple[Counter, Counter] = (Counter(), Counter())
                part = batch.slice(start, 500)
                for text, toxic in zip(part.column(0), part.column(1).to_pylist(), strict=True):
                    counts[toxic].update({term for word in set(text.as_py().lower().split()) for term in terms(word)})
                every = list(counts[0].keys() | counts[1].keys())
                yield pa.record_batch(
                    {
                        "term": pa.array(every, pa.binary()),
                        "clean": pa.array([counts[0][t] for t in every], pa.int64()),
                        "toxic": pa.array([counts[1][t] for t in every], pa.int64()),
                    }
                )

    found = texts.select("content", "toxic").mapInArrow(count, "term binary, clean long, toxic long")
    return found.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def train(
    labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", limit: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """A model from about ``limit`` labelled texts at most.

    Near copies would make their chance words look toxic, so of texts with one label
    that share their smallest hash of ``RUN_WORDS`` words only one counts.
    Three quarters give the lexicon and one quarter its calibration. Rows without
    a label are left out. Without toxic texts the lexicon is empty.
    """
    rows = labelled.where(F.col(toxic).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(text), F.col(toxic))
    total = rows.select(toxic).count()
    share = int(SAMPLE_STEPS * min(1.0, limit / max(total, 1)))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLE_STEPS)) < share)
    sample = sample.select(utf8(text).alias("content"), F.col(toxic).cast("int").alias("toxic"))
    sample = sample.withColumn("draw", _family("content")).dropDuplicates(["draw", "toxic"])
    sample = stored(sample, "labelled")

    learnt = sample.where(F.col("draw") % 4 != 0)
    totals = {r.toxic: r["count"] for r in learnt.groupBy("toxic").count().collect()}
    n_clean, n_toxic = totals.get(0, 0), totals.get(1, 0)
    usual = PRIOR * (F.col("clean") + F.col("toxic")) / max(n_clean + n_toxic, 1)
    among_toxic, among_clean = F.col("toxic") + usual, F.col("clean") + usual
    odds = F.log(among_toxic / (n_toxic + PRIOR - F.col("toxic") - usual + 1)) - F.log(
        among_clean / (n_clean + PRIOR - F.col("clean") - usual + 1)
    )
    weighed = _term_counts(learnt).where(F.col("toxic") > 0).select("term", odds.alias("odds"), (1 / among_toxic + 1 / among_clean).alias("spread"))
    strong = weighed.where((F.col("odds") >= LEAST_ODDS) & (F.col("odds") >= LEAST_Z * F.sqrt("spread")))
    # Terms of the bounded sample that tell toxic texts by more than chance.
    best = strong.select("term", "odds").orderBy("term").collect()
    # Much weaker terms than the best would add up to chance hits in long texts.
    least = max((r.odds for r in best), default=0.0) / 2
    lexicon = {bytes(r.term): r.odds for r in best if r.odds >= least}

    @F.arrow_udf("struct<n:int,places:array<int>,scores:array<double>>")
    def hits(texts: pa.Array) -> pa.Array:
        scores = WordScores(lexicon)
        found = [dict(zip(("n", "places", "scores"), scores.hits(value.as_py()), strict=True)) for value in texts]
        return pa.array(found, _ARROW_HITS)

    examples = sample.where(F.col("draw") % 4 == 0).select(hits("content").alias("hits"), "toxic").collect()
    return ToxicityModel(lexicon, [(r.hits.n, list(r.hits.places), list(r.hits.scores), r.toxic) for r in examples])


def rate(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``: a score from 0 to 1 and the significant passages, best first.

    A passage has its score and its first and last word, counted from 0. Null and
    empty texts have none and get the lowest score. A column named ``toxicity`` is
    replaced.
    """

    @F.arrow_udf("struct<score:double,passages:array<struct<score:double,first:int,last:int>>>")
    def scores(texts: pa.Array) -> pa.Array:
        words = WordScores(model.lexicon)
        rows = []
        for value in texts:
            n_words, places, found = words.hits(value.as_py())
            chance = math.log(max(model.rate * n_words, 1.0)) if n_words else 0.0
            passages = [p for p in model.passages(places, found) if p[0] > chance]
            rows.append(
                {
                    "score": model.score(model.evidence(n_words, places, found)),
                    "passages": [dict(zip(("score", "first", "last"), p, strict=True)) for p in passages],
                }
            )
        return pa.array(rows, _ARROW_TOXICITY)

    return docs.withColumn("toxicity", scores(utf8(text)))
