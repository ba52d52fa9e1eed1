"""Near copies of texts by SimHash fingerprints, joined on counts of set bits.

A fingerprint of 64 bits is embedded as the numbers of set bits in its 32
segments of two bits. The Manhattan distance of two embeddings never exceeds the
number of bits in which the fingerprints differ. The segments fall into six
groups, so fingerprints that differ in at most four bits have equal counts in
two groups or more: they meet in a cell of the grid over some pair of groups.
There the Manhattan distance is checked first, then the exact one.

Large families of near copies share cells. They are tied to a few members of
each finer cell first; only what is still apart afterwards is compared, so the
links stay about as many as the fingerprints.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baaki.llm.text import utf8
from baaki.operators.components import connected_components
from baaki.session import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
PART_SHINGLES = 1 << 16

LOW_BITS = 0x5555555555555555
# Bits of the six groups of segments: 4 x 5 and 2 x 6 segments of two bits.
GROUP_BITS = (10, 10, 10, 10, 12, 12)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number.

    ASCII letters fold to lower case and ASCII white space parts words. A bit is
    set if it is in more than half of the shingles' hashes. Texts with fewer words
    than a shingle have one; texts without words give zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for first in range(0, len(starts), PART_SHINGLES):
        part = zip(starts[first : first + PART_SHINGLES], ends[first : first + PART_SHINGLES], strict=True)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in part], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``; null texts have that of an empty one."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(value.as_py(), shingle_words) for value in texts), pa.int64())

    return docs.withColumn("fingerprint", prints(utf8(text)))


def _bit_counts(value: Column) -> Column:
    """Set bits of each segment as a tally (00, 01 or 11), so that differing bits add up to the Manhattan distance."""
    low, high = value.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(value, 1).bitwiseAND(F.lit(LOW_BITS))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _cells(prints: DataFrame, groups: int) -> DataFrame:
    """A row for each fingerprint and choice of groups, with the counts in these groups as its cell."""
    ends = np.cumsum(GROUP_BITS).tolist()
    masks = [((1 << width) - 1) << (end - width) for width, end in zip(GROUP_BITS, ends, strict=True)]
    chosen = [sum(some) for some in combinations(masks, groups)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in chosen]
    cells = F.array(*(F.struct(F.lit(n).alias("choice"), F.col("counts").bitwiseAND(F.lit(m)).alias("cell")) for n, m in enumerate(signed)))
    return prints.withColumn("at", F.explode(cells)).select("*", "at.choice", "at.cell").drop("at")


def _apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def fingerprint_components(prints: DataFrame) -> DataFrame:
    """Each distinct ``fingerprint`` with the ``root`` of all that chains of links reach.

    Fingerprints link if they differ in at most ``MAX_BITS`` bits. Nulls are left out.
    """
    distinct = prints.select("fingerprint").where(F.col("fingerprint").isNotNull()).distinct()
    distinct = stored(distinct.withColumn("counts", _bit_counts(F.col("fingerprint"))), "fingerprints")

    fine = _cells(distinct, 3)
    draw = F.xxhash64("fingerprint", "choice")
    leaders = fine.groupBy("choice", "cell").agg(
        F.min_by("fingerprint", draw).alias("first"), F.max_by("fingerprint", draw).alias("second")
    )
    led = fine.join(leaders.where(F.col("first") != F.col("second")), ["choice", "cell"])
    ties = led.select("fingerprint", F.explode(F.array("first", "second")).alias("leader"))
    ties = ties.where((F.col("fingerprint") != F.col("leader")) & (_apart("fingerprint", "leader") <= MAX_BITS))
    families = connected_components(ties)
    placed = distinct.join(families.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    placed = stored(placed.withColumn("root", F.coalesce("root", "fingerprint")), "families")

    # The largest family of a cell needs no comparisons within itself.
    coarse = _cells(placed, 2)
    sizes = coarse.groupBy("choice", "cell", "root").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("choice", "cell").agg(F.max_by("root", "n").alias("largest"), F.count("*").alias("families"))
    mixed = mixed.where(F.col("families") > 1).drop("families")
    others = coarse.join(mixed, ["choice", "cell"]).where(F.col("root") != F.col("largest"))
    others = others.select("choice", "cell", *(F.col(c).alias(f"other_{c}") for c in ("fingerprint", "counts", "root")))
    near = (
        (coarse["choice"] == others["choice"])
        & (coarse["cell"] == others["cell"])
        & (F.col("root") != F.col("other_root"))
        & (_apart("counts", "other_counts") <= MAX_BITS)
        & (_apart("fingerprint", "other_fingerprint") <= MAX_BITS)
    )
    joined = connected_components(coarse.join(others, near).select("root", "other_root").distinct())
    joined = joined.select(F.col("node").alias("root"), F.col("root").alias("joined"))
    return placed.join(joined, "root", "left").select("fingerprint", F.coalesce("joined", "root").alias("root"))


def near_copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` and ``component_id``.

    The component id is the smallest id of all texts that links reach, the text
    itself included. Rows without an id take part; it is null if no row of a
    component has an id. Repeated ids stay separate rows.
    """
    prints = stored(with_fingerprint(docs.select(doc_id, text), text, shingle_words).drop(text), "prints")
    roots = fingerprint_components(prints)
    firsts = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("first")).join(roots, "fingerprint")
    named = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(roots.join(named, "root").drop("root"), "fingerprint").select(doc_id, "fingerprint", "component_id")


def drop_near_copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """The rows of ``docs`` with one text of each component: that of the smallest id.

    Rows without an id come last, and equal ids go by a hash of the text. Repeated
    rows are copies of each other, so one of them stays. All columns are kept.
    """
    keys = {"id": F.col(doc_id), "content": F.xxhash64(utf8(text))}
    prints = with_fingerprint(docs.select(doc_id, text), text, shingle_words)
    prints = stored(prints.select(*(key.alias(name) for name, key in keys.items()), "fingerprint"), "prints")
    order = F.struct(F.col("id").isNull().alias("last"), "id", "content")
    kept = prints.groupBy("fingerprint").agg(F.min(order).alias("first")).join(fingerprint_components(prints), "fingerprint")
    kept = kept.groupBy("root").agg(F.min("first").alias("first")).select("first.id", "first.content", F.lit(True).alias("kept"))
    # Most rows stay, so the texts are matched to those that go, and to the few repeated ones.
    counted = prints.groupBy("id", "content").agg(F.count("*").alias("n"))
    same = counted["id"].eqNullSafe(kept["id"]) & (counted["content"] == kept["content"])
    counted = counted.join(kept, same, "left").select(counted["id"], counted["content"], "n", "kept")
    counted = stored(counted.where(F.col("kept").isNull() | (F.col("n") > 1)), "copies")
    mine = docs.select(F.struct("*").alias("row"), *(key.alias(name) for name, key in keys.items()))

    def matched(others: DataFrame, how: str) -> DataFrame:
        return mine.join(others, mine["id"].eqNullSafe(others["id"]) & (mine["content"] == others["content"]), how)

    repeated = matched(counted.where("kept"), "left_semi").dropDuplicates(["id", "content"])
    return matched(counted, "left_anti").unionAll(repeated).select("row.*")
