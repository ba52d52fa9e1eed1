"""Groups spelling variants: words that differ by one letter, led by the most usual form.

Every word's possible edits are generated and looked up in Bloom filters of the
vocabulary, one for each length of word. Only edits that a filter lets through are
joined to the vocabulary, which removes those that are no words. An edit that adds
a letter is found from the longer word, and of two words that differ in a letter the
one with the smaller letter finds the other, so each pair is met once.

Hashes of edits come from that of the word: each place and letter has a random
number, and a word's hash combines those of its letters. The filters hold a fixed
number of words at most; a larger vocabulary is looked up in several passes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baaki.session import stored

LEAST_LETTERS = 7
LEAST_COUNT = 2
LEAD = 10

BITS_PER_WORD = 16
FILTER_WORDS = 1 << 26
FLUSH_WORDS = 100_000
WORDS_PER_TASK = 20_000
EDITS_AT_ONCE = 1 << 18

# Runs of A-Z, a-z and U+00C0 to U+00FF are words; in Latin-1 each of their letters is one byte.
LETTERS = bytes([*range(65, 91), *range(97, 123), *range(0xC0, 0x100)])
FOLDED = bytes(ord(chr(b).lower()) if b < 128 else b for b in range(256))
FOLDED = bytes(FOLDED[b] if b in LETTERS else 32 for b in range(256))


def count_words(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """How often each ``word`` of enough letters occurs in all texts, as ``n``; only A-Z become lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                words = (value.as_py() or "").encode("latin-1", "replace").translate(FOLDED).split()
                counts.update(word for word in words if len(word) >= least_letters)
                if len(counts) > FLUSH_WORDS:
                    yield counted(counts)
                    counts.clear()
        yield counted(counts)

    def counted(counts: Counter) -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in counts], pa.string())
        return pa.record_batch({"word": words, "n": pa.array(counts.values(), pa.int64())})

    # Null texts are passed over here: a filter would compute a derived text column once more.
    texts = docs.select(F.col(text).cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def mixed(values: np.ndarray) -> np.ndarray:
    """Random-looking 64-bit numbers, always the same for the same values."""
    values = (values + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def letter_hashes(letters: np.ndarray, places: np.ndarray) -> np.ndarray:
    return mixed(places.astype(np.uint64) << np.uint64(8) | letters.astype(np.uint64))


def filter_places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, and its four bits in the block."""
    again = mixed(hashes)
    bits = np.zeros_like(again)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (again >> np.uint64(shift) & np.uint64(63))
    return ((again >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


def filter_part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (hashes >> np.uint64(8)) % np.uint64(parts)


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and letters of the words of each length."""
    packed = [word.encode("latin-1") for word in words]
    lengths = np.array([len(word) for word in packed], np.int64)
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        yield places, np.frombuffer(b"".join([packed[at] for at in places]), np.uint8).reshape(-1, length)


def word_filters(words: DataFrame, sizes: dict[int, int], part: int, parts: int) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each length of word, of one part of the vocabulary."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in by_length(batch.column(0).to_pylist()):
                length = letters.shape[1]
                hashes = np.bitwise_xor.reduce(letter_hashes(letters, np.arange(length)), axis=1)
                hashes = hashes[filter_part(hashes, parts) == part]
                blocks, bits = filter_places(hashes, sizes[length])
                yield pa.record_batch({"length": np.full(len(hashes), length), "block": blocks, "bits": bits.view(np.int64)})

    found = words.select("word").mapInArrow(places, "length long, block long, bits long")
    found = found.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    lengths, blocks, bits = (found.column(name).to_numpy() for name in ("length", "block", "bits"))
    filters = {length: np.zeros(size, np.uint64) for length, size in sizes.items()}
    for length in np.unique(lengths).tolist():
        mine = lengths == length
        filters[length][blocks[mine]] = bits[mine].view(np.uint64)
    return filters


class Neighbourhood:
    """Edits of words that the filters let through."""

    def __init__(self, filters: dict[int, np.ndarray], alphabet: bytes, part: int = 0, parts: int = 1):
        self.filters, self.part, self.parts = filters, part, parts
        self.alphabet = np.frombuffer(alphabet, np.uint8)

    def _passes(self, hashes: np.ndarray, length: int) -> np.ndarray:
        held = self.filters.get(length)
        if held is None:
            return np.zeros(hashes.shape, bool)
        blocks, bits = filter_places(hashes, len(held))
        passed = held[blocks] & bits == bits
        return passed if self.parts == 1 else passed & (filter_part(hashes, self.parts) == self.part)

    def shorter(self, letters: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Words without one letter, each once: of equal letters in a row the first is left out."""
        length, places = letters.shape[1], np.arange(letters.shape[1])
        kept = np.bitwise_xor.accumulate(letter_hashes(letters, places), axis=1)
        moved = letter_hashes(letters, np.maximum(places - 1, 0))
        moved = np.bitwise_xor.accumulate(moved[:, ::-1], axis=1)[:, ::-1]
        hashes = np.zeros_like(kept)
        hashes[:, 1:] = kept[:, :-1]
        hashes[:, :-1] ^= moved[:, 1:]
        passed = self._passes(hashes, length - 1)
        passed[:, 1:] &= letters[:, 1:] != letters[:, :-1]
        for row, at in zip(*np.nonzero(passed), strict=True):
            word = letters[row].tobytes()
            yield int(row), word[:at] + word[at + 1 :]

    def replaced(self, letters: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Words with one letter replaced by a larger one."""
        length = letters.shape[1]
        own = letter_hashes(letters, np.arange(length))
        whole = np.bitwise_xor.reduce(own, axis=1)
        step = max(1, EDITS_AT_ONCE // (len(letters) * len(self.alphabet)))
        for start in range(0, length, step):
            places = np.arange(start, min(start + step, length))
            others = letter_hashes(self.alphabet, places[:, None])
            rows, ats, choices = np.nonzero(letters[:, places, None] < self.alphabet)
            hashes = whole[rows] ^ own[rows, places[ats]] ^ others[ats, choices]
            for edit in np.flatnonzero(self._passes(hashes, length)):
                row, at = rows[edit], places[ats[edit]]
                word = letters[row].tobytes()
                yield int(row), word[:at] + self.alphabet[choices[edit]].tobytes() + word[at + 1 :]

    def edits(self, words: list[str]) -> Iterator[tuple[int, str]]:
        """Place of a word and an edit of it that may be a word."""
        for places, letters in by_length(words):
            step = max(1, EDITS_AT_ONCE // (letters.shape[1] * len(self.alphabet)))
            for start in range(0, len(places), step):
                part = letters[start : start + step]
                for found in (self.shorter(part), self.replaced(part)):
                    for row, edit in found:
                        yield int(places[start + row]), edit.decode("latin-1")


def near_words(words: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """Each pair of words that differ by one letter, in both directions: ``word``, ``near`` and ``near_n``.

    ``words`` has the distinct words of the vocabulary and their counts ``n``.
    """
    spark = words.sparkSession
    lengths = {r.length: r["count"] for r in words.groupBy(F.char_length("word").alias("length")).count().collect()}
    total = sum(lengths.values())
    parts = -(-total // filter_words) or 1
    sizes = {length: -(-count * BITS_PER_WORD // (64 * parts)) for length, count in lengths.items()}
    # At most the 90 letters that words are made of.
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    alphabet = "".join(sorted(r.letter for r in letters)).encode("latin-1")
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // WORDS_PER_TASK))
    dealt = words.select("word", "n").repartition(tasks, "word")
    found = []
    for part in range(parts):
        neighbours = Neighbourhood(word_filters(words, sizes, part, parts), alphabet, part, parts)
        found.append(dealt.mapInArrow(_looked_up(neighbours), "word string, n long, near string"))
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = reduce(DataFrame.unionAll, found).join(known, "near")
    ways = (
        F.struct("word", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.explode(F.array(*ways)).alias("pair")).select("pair.*")


def _looked_up(neighbours: Neighbourhood):
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                found = list(neighbours.edits(batch.column(0).to_pylist()))
                rows = batch.take(pa.array([row for row, _ in found], pa.int64()))
                near = pa.array([edit for _, edit in found], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, near], ["word", "n", "near"])

    return look_up


def variant_groups(
    docs: DataFrame,
    text: str = "text",
    least_letters: int = LEAST_LETTERS,
    least_count: int = LEAST_COUNT,
    lead: int = LEAD,
    filter_words: int = FILTER_WORDS,
) -> DataFrame:
    """The words of all texts, each with the more usual word that it is a variant of.

    Words are runs of letters up to U+00FF of at least ``least_letters``, with A-Z in
    lower case, that occur ``least_count`` times or more (``n``). Two are near if one
    added, left out or replaced letter turns one into the other; ``n_near`` counts
    them. ``form`` is the near word with the largest count ``form_n`` (the first in
    code-point order among equals) if that is at least ``lead`` times the word's own,
    else null. ``root`` is where the chain of forms ends, the word itself without one.
    Null and empty texts have no words; repeated rows count each time, and no texts
    give no rows.
    """
    counts = count_words(docs, text, least_letters).where(F.col("n") >= least_count)
    words = stored(counts, "vocabulary")
    best = near_words(words, filter_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    leads = -F.col("best.order") >= lead * F.col("n")
    found = words.join(best, "word", "left").select(
        "word",
        F.when(leads, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, -F.col("best.order")).alias("form_n"),
    )
    found = stored(found, "forms")
    return found.join(chain_ends(found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def chain_ends(forms: DataFrame) -> DataFrame:
    """For each ``word`` with a ``form``, the ``root`` where following forms ends; each turn doubles the steps."""
    ends = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(ends.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        ends = moved.select("word", "root")
        if moved.where(F.col("further").isNotNull()).isEmpty():
            return ends
