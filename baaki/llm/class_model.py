"""Class-based bigram language model, scored against word frequencies.

A word's probability is that of its class after the class before it, times its
share of the class. Classes come from exchange clustering. The most frequent words
are clustered first, each moving to the class that raises the likelihood of the
class bigrams most. From these classes, sweeps over all other words follow: each
joins the class whose neighbours are most like its own. The number of classes grows
with the vocabulary. Counts of words and of neighbouring words cover the whole
corpus and stay distributed: the neighbours of each word are gathered once and every
sweep reads these lists. What concerns frequent words is sent to the tasks, classes
of rare words go to the lists of their neighbours, and only rare words beside each
other are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baaki.llm.decontamination import WordHasher
from baaki.llm.text import utf8
from baaki.session import Scratch, stored

FREQUENT_WORDS = 200_000
SEED_WORDS = 1500
CLASSES = 48
SWEEPS = 6
WORD_SWEEPS = 3
TRANSITION_PRIOR = 20.0

# A text ends with a token that no word can equal.
END = b""
FLUSH_WORDS = 2_000_000
LETTERS_AT_ONCE = 8 << 20
ROWS_AT_ONCE = 4096
TEXTS_AT_ONCE = 2000
# Words with at most so many neighbours are rated one neighbour at a time.
FEW = 8

# Sums pack a count above the number of a neighbour's class, ids leave room for it.
SLOT_BITS = 12
SLOTS = (1 << SLOT_BITS) - 1
SPACES = b" \t\n\r\x0b\x0c"
IN_WORD = np.array([byte not in SPACES for byte in range(256)])


def parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts with about ``LETTERS_AT_ONCE`` bytes, or one longer text."""
    before = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // LETTERS_AT_ONCE
    bounds = [*np.flatnonzero(np.diff(before, prepend=-1)).tolist(), len(texts)]
    return zip(bounds, bounds[1:], strict=False)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, A-Z in lower case, and how many each text has."""
    each = texts.to_pylist()
    joined = b" ".join(each).lower()
    inside = np.zeros(len(joined) + 2, bool)
    inside[1:-1] = IN_WORD[np.frombuffer(joined, np.uint8)]
    borders = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = borders[::2], borders[1::2]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined.translate(None, SPACES))]
    until = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in each]))
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers), np.diff(until, prepend=0)


def word_ids(hasher: WordHasher, words: pa.Array) -> np.ndarray:
    """An odd number for each word, from its hash."""
    # Letters of value zero would not count at a word's end; no text holds the byte 255.
    hashes = hasher.words(b" ".join(words.to_numpy(zero_copy_only=False)).replace(b"\0", b"\xff"))
    return (hashes >> np.uint64(SLOT_BITS + 1)).astype(np.int64) | 1


class Frequent:
    """Places of the most frequent words; that of the end follows, then one for all rare words.

    Frequent words also have keys, which are even and spread evenly among the ids of rare ones.
    """

    def __init__(self, words: pa.ChunkedArray):
        self.words = words.cast(pa.large_binary()).combine_chunks()
        self.end, self.rare = len(words), len(words) + 1
        self.stride = (1 << 50) // (len(words) + 1) * 2

    def locate(self, words: pa.Array) -> np.ndarray:
        """The place of each word."""
        return pc.index_in(words, value_set=self.words).fill_null(self.rare).to_numpy()


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of the values between each bound and the next one."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a packed column, and where those of each row begin; the end of the last follows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(kind)
    return values, (bounds - bounds[0]) // values.itemsize


def owners(bounds: np.ndarray) -> np.ndarray:
    """The row of each value of a packed column."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def class_count(types: int) -> int:
    """Number of classes for a vocabulary, with that of the end of a text."""
    return min(max(CLASSES, int(2 * types ** (1 / 3))), SLOTS // 2)


def _entropy_terms(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """A class for each unit, from the counts of neighbouring units.

    The last unit keeps the last class to itself. Equal gains go to the lower class.
    """
    units, free = len(pairs), classes - 1
    weight = pairs.sum(axis=1) + pairs.sum(axis=0)
    order = np.argsort(-weight[:-1], kind="stable")
    order = order[weight[order] > 0]
    member = np.zeros(units, np.int64)
    member[order] = np.arange(len(order)) % free
    member[-1] = classes - 1
    one_hot = np.eye(classes)[member]
    table = one_hot.T @ pairs @ one_hot
    turned = np.ascontiguousarray(pairs.T)
    for _ in range(sweeps):
        moved = 0
        for unit in order:
            here, own = member[unit], pairs[unit, unit]
            after = np.bincount(member, weights=pairs[unit], minlength=classes)
            before = np.bincount(member, weights=turned[unit], minlength=classes)
            after[here] -= own
            before[here] -= own
            table[here] -= after
            table[:, here] -= before
            table[here, here] -= own
            terms = _entropy_terms(table)
            rows = _entropy_terms(table + after) - terms
            columns = _entropy_terms(table + before[:, None]) - terms
            gain = rows.sum(axis=1) - rows.diagonal() + columns.sum(axis=0) - columns.diagonal()
            gain += _entropy_terms(table.diagonal() + after + before + own) - terms.diagonal()
            for sums, more in ((table.sum(axis=1), after.sum() + own), (table.sum(axis=0), before.sum() + own)):
                gain -= _entropy_terms(sums + more) - _entropy_terms(sums)
            best = int(np.argmax(gain[:free]))
            table[best] += after
            table[:, best] += before
            table[best, best] += own
            member[unit] = best
            moved += best != here
        if moved <= len(order) // 100:
            break
    return member


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word, and the end of a text, occurs in the column ``content``."""

    def counted(held: list[pa.Array], ends: int, hasher: WordHasher) -> pa.RecordBatch:
        found = pa.chunked_array(held, pa.large_binary()).value_counts()
        words, n = found.field("values"), found.field("counts").to_numpy()
        every = pa.concat_arrays([words.cast(pa.binary()), pa.array([END], pa.binary())])
        return pa.record_batch({"word": every, "id": np.append(word_ids(hasher, words), 0), "n": np.append(n, ends)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, ends, hasher = [], 0, 0, WordHasher()
        for batch in batches:
            for start, stop in parts(batch.column(0)):
                words, _ = split_words(batch.column(0)[start:stop])
                held.append(words)
                size, ends = size + len(words), ends + stop - start
                if size > FLUSH_WORDS:
                    yield counted(held, ends, hasher)
                    held, size, ends = [], 0, 0
        if ends:
            yield counted(held, ends, hasher)

    found = texts.select("content").mapInArrow(count, "word binary, id long, n long")
    return found.groupBy("word", "id").agg(F.sum("n").alias("n"))


def encode(texts: DataFrame, frequent: Frequent) -> DataFrame:
    """Each text as places of frequent words and the end, with the ids of its other words.

    Later passes read this short form.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for start, stop in parts(batch.column(0)):
                words, sizes = split_words(batch.column(0)[start:stop])
                places, until = frequent.locate(words), np.append(0, np.cumsum(sizes))
                rare = np.flatnonzero(places == frequent.rare)
                others = word_ids(hasher, words.take(pa.array(rare)))
                with_ends = np.insert(places, until[1:], frequent.end)
                columns = [packed(with_ends, until + np.arange(len(until))), packed(others, np.searchsorted(rare, until))]
                yield pa.RecordBatch.from_arrays(columns, ["places", "others"])

    return texts.select("content").mapInArrow(encoded, "places binary, others binary")


def _read(batches: Iterator[pa.RecordBatch], end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the words of some encoded texts at a time, and the ids of rare ones; an end comes first."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            yield np.append(np.int32(end), unpacked(part.column(0), np.int32)[0]), unpacked(part.column(1), np.int64)[0]


def count_steps(encoded: DataFrame, frequent: Frequent, classes: np.ndarray, size: int) -> np.ndarray:
    """How often each class follows each other one, where both words are frequent and have a class."""

    # Words without a class fill a row and a column of their own, which are left out.
    wide = size + 1
    classes = np.where(classes >= 0, classes, size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(wide * wide, np.int64)
        for places, _ in _read(batches, frequent.end):
            found = classes[places]
            table += np.bincount(found[:-1] * wide + found[1:], minlength=len(table))
        table = table.reshape(wide, wide)[:size, :size].ravel()
        cells = np.flatnonzero(table)
        yield pa.record_batch({"cell": cells, "n": table[cells]})

    return _table(encoded.mapInArrow(count, "cell long, n long"), size)


def _table(cells: DataFrame, size: int) -> np.ndarray:
    found = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * size)
    table[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return table.reshape(size, size)


def whole_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by their first column, so parted that no key goes on in the next part."""
    rest = None
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            part = part if rest is None else pa.concat_batches([rest, part])
            keys = part.column(0).to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if last:
                yield part.slice(0, last)
            rest = part.slice(last)
    if rest is not None:
        yield rest


def neighbours(encoded: DataFrame, frequent: Frequent, seeds: int) -> DataFrame:
    """For each word but the seeds, the places of all its neighbours.

    A place is doubled for a word that follows, with one added for a word before.
    """

    def listed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, near = (np.concatenate(column) for column in zip(*held, strict=True))
        order = np.argsort(keys)
        keys = keys[order]
        firsts = np.flatnonzero(np.diff(keys, prepend=-1))
        return pa.record_batch({"key": keys[firsts], "near": packed(near[order].ravel(), np.append(firsts, len(keys)) * 2)})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for places, others in _read(batches, frequent.end):
            # An end comes before and after each of them.
            at = np.flatnonzero((places >= seeds) & (places != frequent.end))
            keys = places[at] * np.int64(frequent.stride)
            keys[places[at] == frequent.rare] = others
            held.append((keys, np.stack([places[at + 1] * 2, places[at - 1] * 2 + 1], axis=1)))
            size += len(at)
            if size > FLUSH_WORDS:
                yield listed(held)
                held, size = [], 0
        if size:
            yield listed(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_words(batches):
            keys, (near, bounds) = part.column(0).to_numpy(), unpacked(part.column(1), np.int32)
            firsts = np.flatnonzero(np.diff(keys, prepend=-1))
            yield pa.record_batch({"key": keys[firsts], "near": packed(near, bounds[np.append(firsts, len(keys))])})

    schema = "key long, near binary"
    return encoded.mapInArrow(gather, schema).repartition("key").sortWithinPartitions("key").mapInArrow(merge, schema)


def rare_pairs(encoded: DataFrame, frequent: Frequent) -> DataFrame:
    """Neighbouring words that are both rare, each time they occur."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, others in _read(batches, frequent.end):
            beside = np.flatnonzero(np.diff(np.flatnonzero(places == frequent.rare)) == 1)
            yield pa.record_batch({"key": others[beside], "next": others[beside + 1]})

    return encoded.mapInArrow(pairs, "key long, next long")


def with_classes(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs with the classes of both words."""
    for side in ("key", "next"):
        pairs = pairs.join(members.select(F.col("key").alias(side), F.col("class").alias(f"{side}_class")), side)
    return pairs


def rare_sums(pairs: DataFrame, size: int) -> DataFrame:
    """For words of the pairs, how often rare words of each class follow them and come before them."""
    after = pairs.select("key", F.col("next_class").cast("long").alias("slot"))
    before = pairs.select(F.col("next").alias("key"), (F.col("key_class") + size).cast("long").alias("slot"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _gather(batch.column(0).to_numpy() << SLOT_BITS | batch.column(1).to_numpy() for batch in batches)

    return after.unionAll(before).mapInArrow(gather, "key long, sums binary")


def _gather(sides: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row for each key, with its sums by class, from keys with the number of a class below."""
    held, size = [], 0
    for side in sides:
        held.append(side)
        size += len(side)
        if size > FLUSH_WORDS:
            yield _gathered(held)
            held, size = [], 0
    if size:
        yield _gathered(held)


def _gathered(held: list[np.ndarray]) -> pa.RecordBatch:
    found = np.concatenate(held)
    found.sort()
    starts = np.flatnonzero(np.diff(found, prepend=-1))
    sums = np.diff(starts, append=len(found)) << SLOT_BITS | found[starts] & SLOTS
    keys = found[starts] >> SLOT_BITS
    firsts = np.flatnonzero(np.diff(keys, prepend=-1))
    return pa.record_batch({"key": keys[firsts], "sums": packed(sums, np.append(firsts, len(keys)))})


def neighbour_logs(steps: np.ndarray) -> np.ndarray:
    """Log probability of each neighbouring class, after and before, for the words of each class."""
    halves = []
    for half in (steps, steps.T):
        usual = (half.sum(axis=0) + 0.5) / (half.sum() + 0.5 * half.shape[1])
        halves.append(np.log((half + TRANSITION_PRIOR * usual) / (half.sum(axis=1, keepdims=True) + TRANSITION_PRIOR)))
    return np.concatenate(halves, axis=1)


def likeliest(words: np.ndarray, slots: np.ndarray, counts: np.ndarray, logs: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` words, the class under which its neighbours' classes are most likely.

    Each neighbour has the number of its word, that of its class and how often it occurs.
    """
    found = np.zeros(size, np.int32)
    degrees = np.bincount(words, counts, size).astype(np.int64)
    many = np.flatnonzero(degrees > FEW)
    if len(many):
        # All other words share a last row, which is left out.
        first = np.full(size, len(many) * len(logs))
        first[many] = np.arange(len(many)) * len(logs)
        table = np.bincount(first[words] + slots, counts, (len(many) + 1) * len(logs))
        found[many] = (table.reshape(-1, len(logs))[:-1].astype(np.float32) @ logs).argmax(axis=1)
    kept = degrees[words] <= FEW
    times = counts[kept].astype(np.int64)
    # In order of classes, equal neighbours give equal sums.
    slots = np.sort(np.repeat(words[kept] << SLOT_BITS | slots[kept], times)) & SLOTS
    starts = np.cumsum(np.where(degrees <= FEW, degrees, 0)) - degrees
    for degree in range(1, FEW + 1):
        few = np.flatnonzero(degrees == degree)
        total = logs[slots[starts[few]]]
        for more in range(1, degree):
            total += logs[slots[starts[few] + more]]
        found[few] = total.argmax(axis=1)
    return found


def choose_classes(lists: DataFrame, frequent: Frequent, classes: np.ndarray, steps: np.ndarray) -> DataFrame:
    """For each word, the class under which its neighbours are most likely.

    Neighbours are frequent words in ``near``, by their ``classes``, and sums of rare ones.
    Those without a class yet do not count. Rows without a class follow: the sums
    that rare words, with their new classes, add to their frequent neighbours.
    The last class is the end's alone.
    """
    size = len(steps)
    logs = np.ascontiguousarray(neighbour_logs(steps)[:-1].T, np.float32)
    slot_of = np.stack([classes, np.where(classes >= 0, classes + size, -1)], axis=1).ravel()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for part in whole_words(batches):
            keys = part.column(0).to_numpy()
            firsts = np.diff(keys, prepend=-1) != 0
            (near, bounds), (sums, sum_bounds) = unpacked(part.column(1), np.int32), unpacked(part.column(2), np.int64)
            number, keys = np.cumsum(firsts) - 1, keys[firsts]
            slots, words = slot_of[near], number[owners(bounds)]
            known = slots >= 0
            found = likeliest(
                np.append(words[known], number[owners(sum_bounds)]),
                np.append(slots[known], sums & SLOTS),
                np.append(np.ones(known.sum()), sums >> SLOT_BITS),
                logs,
                len(keys),
            )
            yield pa.record_batch({"key": keys, "class": found, "sums": pa.nulls(len(keys), pa.binary())})
            told = (keys[words] & 1 == 1) & (near >> 1 != frequent.rare)
            # A word that follows has this one before it.
            near, own = near[told].astype(np.int64), found[words[told]]
            held.append(near >> 1 << SLOT_BITS | np.where(near & 1, own, own + size))
            waiting += len(near)
            if waiting > FLUSH_WORDS:
                yield passed_on(held)
                held, waiting = [], 0
        if waiting:
            yield passed_on(held)

    def passed_on(held: list[np.ndarray]) -> pa.RecordBatch:
        found = _gathered(held)
        keys = found.column(0).to_numpy() * frequent.stride
        return pa.record_batch({"key": keys, "class": pa.nulls(len(keys), pa.int32()), "sums": found.column(1)})

    return lists.repartition("key").sortWithinPartitions("key").mapInArrow(choose, "key long, class int, sums binary")


def count_rare_steps(sums: DataFrame, frequent: Frequent, classes: np.ndarray, size: int) -> np.ndarray:
    """How often each class follows each other one where one word is rare, from the sums of the frequent ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size * size)
        for batch in batches:
            found, bounds = unpacked(batch.column(1), np.int64)
            own, slots = classes[batch.column(0).to_numpy() // frequent.stride][owners(bounds)], found & SLOTS
            cells = np.where(slots < size, own * size + slots, (slots - size) * size + own)
            table += np.bincount(cells, found >> SLOT_BITS, len(table))
        cells = np.flatnonzero(table)
        yield pa.record_batch({"cell": cells, "n": table[cells].astype(np.int64)})

    return _table(sums.select("key", "sums").mapInArrow(count, "cell long, n long"), size)


def cluster(encoded: DataFrame, frequent: Frequent, size: int, scratch: Scratch) -> tuple[np.ndarray, DataFrame, np.ndarray]:
    """The classes of frequent words and of rare ones, and how often each class follows each other one.

    The most frequent words are clustered first and keep their classes, so no word
    whose neighbours are gathered makes up much of the corpus.
    """
    end, stride = frequent.end, frequent.stride
    seeds = min(SEED_WORDS, end)
    units = np.full(end + 2, -1)
    units[:seeds], units[end] = np.arange(seeds), seeds
    table = count_steps(encoded, frequent, units, seeds + 1)
    first = exchange_clusters(table, size)
    one_hot = np.eye(size)[first]
    steps = one_hot.T @ table @ one_hot
    classes = np.full(end + 2, -1)
    classes[:seeds], classes[end] = first[:-1], first[-1]
    near = scratch.stored(neighbours(encoded, frequent, seeds), "neighbours")
    pairs = scratch.stored(rare_pairs(encoded, frequent), "rare-pairs")
    lists = near.withColumn("sums", F.lit(None).cast("binary"))
    for _ in range(WORD_SWEEPS):
        found = scratch.stored(choose_classes(lists, frequent, classes, steps), "word-classes")
        members, sums = found.where("class IS NOT NULL").select("key", "class"), found.where("class IS NULL").select("key", "sums")
        often = members.where("key % 2 = 0").toArrow()
        classes = classes.copy()
        classes[often.column("key").to_numpy() // stride] = often.column("class").to_numpy()
        rare = members.where("key % 2 = 1")
        classed = scratch.stored(with_classes(pairs, rare), "rare-pair-classes")
        cells = classed.groupBy((F.col("key_class").cast("long") * size + F.col("next_class")).alias("cell")).agg(F.count("*").alias("n"))
        steps = count_steps(encoded, frequent, classes, size) + count_rare_steps(sums, frequent, classes, size) + _table(cells, size)
        moving = sums.where((F.col("key") >= seeds * stride) & (F.col("key") != end * stride))
        lists = near.unionByName(moving.unionAll(rare_sums(classed, size)), allowMissingColumns=True)
    return classes, rare, steps


class ClassModel:
    """The counts and classes of words, and the transitions between classes."""

    def __init__(self, counts: DataFrame, frequent: pa.Table, table: np.ndarray):
        self.counts, self.frequent, classes = counts, frequent, len(table)
        tokens, types = np.zeros(classes), np.zeros(classes)
        for row in counts.groupBy("class").agg(F.sum("n").alias("tokens"), F.count("*").alias("types")).collect():
            tokens[row["class"]], types[row["class"]] = row.tokens, row.types
        self.tokens, self.types = int(tokens.sum()), int(types.sum())
        spread = np.log10(tokens + 0.5 * (types + 1))
        usual = (table.sum(axis=0) + 0.5) / (table.sum() + 0.5 * classes)
        self.steps = np.log10((table + TRANSITION_PRIOR * usual) / (table.sum(axis=1, keepdims=True) + TRANSITION_PRIOR))
        # An unseen word may be of any class, so it has what all classes leave for one.
        known = np.concatenate([self.steps, np.log10(usual)[None]]) - spread
        self.moves = np.concatenate([known, np.log10((10**known).sum(axis=1, keepdims=True))], axis=1)


def train(docs: DataFrame, text: str = "text") -> ClassModel:
    """A model of all texts; null ones count as empty, repeated ones each time."""
    spark, texts = docs.sparkSession, docs.select(utf8(text).alias("content"))
    with Scratch(spark) as scratch:
        counts = scratch.stored(count_words(texts), "word-counts")
        ranked = counts.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
        ranked = scratch.stored(ranked.select("word", "n"), "frequent-words").orderBy(F.desc("n"), "word").toArrow()
        frequent = Frequent(ranked.column("word"))
        encoded = scratch.stored(encode(texts, frequent), "encoded-texts")
        classes, members, table = cluster(encoded, frequent, class_count(counts.count()), scratch)
        often = pa.table({"word": pa.array([*frequent.words.to_pylist(), END], pa.binary()), "class": classes[:-1].astype(np.int32)})
        known = F.broadcast(spark.createDataFrame(often))
        rare = counts.join(known, "word", "left_anti").join(members.withColumnRenamed("key", "id"), "id")
        columns = ["word", "n", "class"]
        counts = stored(counts.join(known, "word").select(*columns).unionAll(rare.select(*columns)), "classed-words")
    return ClassModel(counts, often.slice(0, len(ranked)).append_column("n", ranked.column("n")), table)


def score(docs: DataFrame, model: ClassModel, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the columns ``keep``, its tokens and their log10 probabilities.

    ``n_tokens`` counts words and the end, ``n_known`` those seen in training.
    ``score`` is that of the class model and ``word_score`` that of word
    frequencies alone, both with half a count added to each word and to one unseen
    word. Null texts count as empty. ``perplexity`` is per token.
    """
    moves = model.moves
    end_class, unseen = len(moves) - 2, len(moves) - 1
    ends = model.counts.where(F.col("word") == END).select("n").first()
    end_log, end_known = float(np.log10((ends.n if ends else 0) + 0.5)), int(ends is not None)
    frequent = Frequent(model.frequent.column("word"))
    # The end and rare words are added apart.
    logs = np.append(np.log10(model.frequent.column("n").to_numpy() + 0.5), [0.0, 0.0])
    classes = np.append(model.frequent.column("class").to_numpy(), [end_class, -1]).astype(np.int16)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in parts(batch.column(1)):
                yield from measured(batch.slice(start, stop - start))

    def measured(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, (words, sizes) = batch.column(0).to_numpy(), split_words(batch.column(1))
        places, text_of = frequent.locate(words), np.repeat(np.arange(len(sizes)), sizes)
        # Each text has an end before and after its words.
        firsts = np.append(0, np.cumsum(sizes + 2))
        at = np.arange(len(places)) + 2 * text_of + 1
        path = np.full(firsts[-1], end_class, np.int16)
        path[at] = classes[places]
        # Steps between frequent words are summed here; only rare words and those beside them go on.
        rare = path < 0
        step = ~(rare[:-1] | rare[1:])
        step[firsts[1:-1] - 1] = False
        steps = np.zeros(len(path))
        steps[:-1][step] = moves[path[:-1][step], path[1:][step]]
        beside = rare.copy()
        beside[1:] |= rare[:-1]
        beside[:-1] |= rare[1:]
        shorter = np.append(0, np.cumsum(beside))
        others = np.flatnonzero(places == frequent.rare)
        told = {
            "n_tokens": sizes + 1,
            "n_known": sizes - np.bincount(text_of[others], minlength=len(sizes)) + end_known,
            "logs": np.bincount(text_of, logs[places], len(sizes)) + end_log,
            "steps": np.add.reduceat(steps, firsts[:-1]),
            "path": packed(path[beside], shorter[firsts]),
            "kept": batch.column(2),
        }
        told = pa.StructArray.from_arrays([pa.array(column) for column in told.values()], list(told))
        # A text's own row joins no word, as words never hold a space.
        own = pa.array([b" %d" % row for row in rows.tolist()], pa.binary())
        yield pa.record_batch({"row": rows, "word": own, "at": pa.nulls(len(rows), pa.int64()), "told": told})
        yield pa.record_batch(
            {
                "row": rows[text_of[others]],
                "word": words.take(pa.array(others)).cast(pa.binary()),
                "at": shorter[at[others]] - shorter[firsts[text_of[others]]],
                "told": pa.nulls(len(others), told.type),
            }
        )

    @F.arrow_udf("double")
    def walked(paths: pa.Array, others: pa.Array) -> pa.Array:
        """Log probability of the steps to and from a text's rare words, with their classes put in."""
        found, firsts = unpacked(paths, np.int16)
        found = found.copy()
        open_at = found < 0
        step = np.flatnonzero(open_at[:-1] | open_at[1:])
        rare = others.flatten().to_numpy()
        found[np.repeat(firsts[:-1], pc.list_value_length(others).to_numpy()) + (rare >> SLOT_BITS)] = rare & SLOTS
        return pa.array(np.bincount(owners(firsts)[step], moves[found[step], found[step + 1]], len(paths)))

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), utf8(text).alias("content"), F.struct(*keep).alias("kept"))
    told = f"n_tokens: bigint, n_known: bigint, logs: double, steps: double, path: binary, kept: {numbered.schema['kept'].dataType.simpleString()}"
    found = numbered.mapInArrow(measure, f"row long, word binary, at long, told struct<{told}>")
    known = model.counts.select("word", F.col("n").alias("count"), F.col("class").alias("word_class"))
    found = found.join(known.hint("shuffle_hash"), "word", "left").select(
        "row",
        "told",
        F.col("count").isNotNull().cast("long").alias("known"),
        F.when(F.col("at").isNotNull(), F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("log"),
        (F.shiftleft("at", SLOT_BITS) + F.coalesce("word_class", F.lit(unseen))).alias("rare"),
    )
    # Dealt by text first, as few rows of a text come from the same words.
    totals = found.repartition("row").groupBy("row").agg(
        F.first("told", ignorenulls=True).alias("told"),
        F.sum("known").alias("known"),
        F.coalesce(F.sum("log"), F.lit(0.0)).alias("log"),
        F.collect_list("rare").alias("rare"),
    )
    space = float(np.log10(model.tokens + 0.5 * (model.types + 1)))
    totals = totals.select(
        "told.kept.*",
        "told.n_tokens",
        (F.col("told.n_known") + F.col("known")).alias("n_known"),
        (F.col("told.logs") + F.col("log")).alias("logs"),
        (F.col("told.steps") + walked("told.path", "rare")).alias("steps"),
    )
    total = F.col("logs") + F.col("steps")
    return totals.select(
        *keep,
        "n_tokens",
        "n_known",
        (F.col("logs") - F.col("n_tokens") * space).alias("word_score"),
        total.alias("score"),
        F.pow(F.lit(10.0), -total / F.col("n_tokens")).alias("perplexity"),
    )
