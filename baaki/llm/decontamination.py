"""Benchmark passages in training texts, found by winnowed fingerprints.

Runs of ``GRAM`` words are hashed, and of every ``SPREAD`` neighbouring hashes
the smallest is kept. Any passage of ``WINDOW`` words that a text shares with a
benchmark item then leaves the same fingerprint in both. Shared fingerprints are
extended word by word to the whole common span, which is exact. Items that are
shorter than a window are looked up whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baaki.llm.text import utf8

WINDOW = 10
GRAM = 5
SPREAD = WINDOW - GRAM + 1

MAX_BLOCK_BYTES = 16 << 20
PART_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)

# ASCII letters fold to lower case, digits and all bytes of other characters
# stay, everything else parts words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

RESULT = "struct<n_words:long,spans:array<struct<start:int,end:int>>,item_ids:array<string>>"
_ARROW_RESULT = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("item_ids", pa.list_(pa.string())),
    ]
)


def _powers(base: np.uint64, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


class WordHasher:
    """Hashes of all words of folded bytes, from running sums of their letters."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def _part(self, folded: bytes) -> np.ndarray:
        letters = np.frombuffer(folded, np.uint8)
        if len(letters) >= len(self._up):
            self._up = _powers(BASE, len(letters) + 1)
            self._down = _powers(np.uint64(pow(int(BASE), -1, 1 << 64)), len(letters) + 1)
        inside = np.concatenate([[False], letters != 32, [False]])
        borders = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = borders[::2], borders[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * self._up[: len(letters)], dtype=np.uint64)])
        return _mix((sums[ends] - sums[starts]) * self._down[starts])

    def words(self, folded: bytes) -> np.ndarray:
        """One hash for each word; long texts are taken in parts that end between words."""
        parts, at = [], 0
        while at < len(folded):
            end = len(folded) if len(folded) - at <= PART_BYTES else folded.find(b" ", at + PART_BYTES)
            end = len(folded) if end < 0 else end
            parts.append(self._part(folded[at:end]))
            at = end
        return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    count = max(0, len(words) - size + 1)
    found = np.zeros(count, np.uint64)
    for place in range(size):
        found = found * BASE + words[place : place + count]
    return _mix(found)


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Positions of the smallest hashes of every ``SPREAD`` neighbours; equal ones are all kept."""
    count = len(hashes) - SPREAD + 1
    if count < 1:
        return np.empty(0, np.int64)
    smallest = hashes[:count].copy()
    for place in range(1, SPREAD):
        np.minimum(smallest, hashes[place : place + count], out=smallest)
    kept = np.zeros(len(hashes), bool)
    for place in range(SPREAD):
        kept[place : place + count] |= hashes[place : place + count] == smallest
    return np.flatnonzero(kept)


class BenchmarkIndex:
    """Fingerprints of a block of benchmark items, by length of the hashed runs."""

    def __init__(self, items: list[tuple[str | None, str]]):
        self.items = [(item_id, text.encode("utf-8").translate(FOLD).split()) for item_id, text in items]
        self._hasher = WordHasher()
        places: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for number, (_, words) in enumerate(self.items):
            hashes = self._hasher.words(b" ".join(words))
            if len(words) >= WINDOW:
                long = grams(hashes, GRAM)
                for at in winnow(long).tolist():
                    places[0][int(long[at])].append((number, at))
            elif words:
                places[len(words)][int(grams(hashes, len(words))[0])].append((number, 0))
        self._places = places
        self._keys = {size: np.array(sorted(found), np.uint64) for size, found in places.items()}

    def scan(self, texts: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int]], set[int]]]:
        """For each text its number of words, the spans hit and the items found."""
        folded = [text.translate(FOLD) for text in texts]
        hashes = [self._hasher.words(text) for text in folded]
        ends = np.cumsum([len(h) for h in hashes])
        every = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        matches: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for size, keys in self._keys.items():
            found = grams(every, size or GRAM)
            at = np.arange(len(found)) if size else winnow(found)
            found = found[at]
            near = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            same = keys[near] == found
            at, found = at[same], found[same]
            owners = np.searchsorted(ends, at, side="right")
            for place, owner, key in zip(at.tolist(), owners.tolist(), found.tolist(), strict=True):
                matches[owner].append((size, place - (int(ends[owner - 1]) if owner else 0), key))
        for number, text in enumerate(folded):
            yield len(hashes[number]), *(self._extend(text.split(), matches[number]) if number in matches else ([], set()))

    def _extend(self, words: list[bytes], matches: list[tuple[int, int, int]]) -> tuple[list[tuple[int, int]], set[int]]:
        spans, items = set(), set()
        done: dict[tuple[int, int], int] = {}
        for size, place, key in sorted(matches):
            for item, offset in self._places[size][key]:
                theirs = self.items[item][1]
                if size:
                    if words[place : place + size] == theirs:
                        spans.add((place, place + size))
                        items.add(item)
                    continue
                shift = (item, place - offset)
                if place < done.get(shift, 0) or words[place : place + GRAM] != theirs[offset : offset + GRAM]:
                    continue
                start, end, ours = place, place + GRAM, place - offset
                while start > max(0, ours) and words[start - 1] == theirs[start - 1 - ours]:
                    start -= 1
                while end < min(len(words), len(theirs) + ours) and words[end] == theirs[end - ours]:
                    end += 1
                done[shift] = end
                if end - start >= WINDOW:
                    spans.add((start, end))
                    items.add(item)
        return list(spans), items


def united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words in spans that neither overlap nor touch."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Add ``hits``: number of words, spans of words that a benchmark item shares, and those items' ids.

    Null, empty and wordless texts have no words and no hits. Repeated items
    count once by id; an item without id is found but not listed. An empty
    benchmark hits nothing. A column named ``hits`` is replaced. Items are sent
    to the tasks in blocks of about ``max_block_bytes``, however many it takes.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("content")).where(
        F.col("content").isNotNull()
    )
    size = items.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    blocks = -(-size // max_block_bytes) or 1
    found = docs.withColumn("hits", F.lit(None).cast(RESULT))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "content"), F.lit(blocks)) == block) if blocks > 1 else items
        found = found.withColumn("hits", _scan([tuple(row) for row in part.collect()])(utf8(text), F.col("hits")))
    return found


def _scan(items: list[tuple[str | None, str]]):
    built: list[BenchmarkIndex] = []

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        if not built:
            built.append(BenchmarkIndex(items))
        rows = []
        for start in range(0, len(texts), 128):
            known = before[start : start + 128].to_pylist()
            for old, (n_words, spans, found) in zip(known, built[0].scan(texts[start : start + 128].to_pylist()), strict=True):
                ids = {built[0].items[item][0] for item in found} - {None}
                if old:
                    spans += [(span["start"], span["end"]) for span in old["spans"]]
                    ids.update(old["item_ids"])
                rows.append(
                    {
                        "n_words": n_words,
                        "spans": [{"start": a, "end": b} for a, b in united(spans)],
                        "item_ids": sorted(ids),
                    }
                )
        return pa.array(rows, _ARROW_RESULT)

    return scan
