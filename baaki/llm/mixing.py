"""Mixes sources of documents to target weights that may change over training.

Each source has a schedule of weights over the training time from 0 to 1. Its
integral up to a moment, as a share of the whole, is the part of the source's
words that training has asked for by then. The documents of a source stand in a
fixed random order; a document's moment is when the demand reaches the words
before it. Sorted by moment, the documents of all sources form the training order.

Everything is DataFrame expressions. A source's documents are dealt into ranges of
their random order and summed there first, so a source may hold most of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REPEATS = 3
# A source's documents are summed in this many ranges of their random order.
RANGE_BITS = 12

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _key(source: str) -> Column:
    """A join key that also stands for the null source."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _curve(schedule: Column) -> Column:
    """The pieces of a schedule: where each starts, its weights at both ends, and the area before it."""
    points = F.transform(
        F.array_sort(F.filter(schedule, lambda p: p["at"].isNotNull() & p["weight"].isNotNull())),
        lambda p: F.struct(
            F.least(F.greatest(p["at"].cast("double"), F.lit(0.0)), F.lit(1.0)).alias("at"),
            F.greatest(p["weight"].cast("double"), F.lit(0.0)).alias("weight"),
        ),
    )
    first, last = F.get(points, F.lit(0))["weight"], F.element_at(points, -1)["weight"]
    whole = F.concat(
        F.array(F.struct(F.lit(0.0).alias("at"), first.alias("weight"))),
        points,
        F.array(F.struct(F.lit(1.0).alias("at"), last.alias("weight"))),
    )
    pieces = F.transform(
        F.sequence(F.lit(1), F.size(whole) - 1),
        lambda i: F.struct(
            F.get(whole, i - 1)["at"].alias("start"),
            (F.get(whole, i)["at"] - F.get(whole, i - 1)["at"]).alias("width"),
            F.get(whole, i - 1)["weight"].alias("first"),
            F.get(whole, i)["weight"].alias("last"),
        ),
    )
    pieces = F.filter(pieces, lambda p: p["width"] > 0)

    def area(piece: Column) -> Column:
        return piece["width"] * (piece["first"] + piece["last"]) / 2

    return F.when(
        F.size(points) > 0,
        F.transform(
            pieces,
            lambda p, i: F.struct(
                *(p[name].alias(name) for name in ("start", "width", "first", "last")),
                F.aggregate(F.slice(pieces, F.lit(1), i), F.lit(0.0), lambda total, q: total + area(q)).alias("before"),
                area(p).alias("area"),
            ),
        ),
    )


def _moment(curve: Column, share: Column) -> Column:
    """When the integral of a schedule reaches a share of its whole."""
    end = F.element_at(curve, -1)
    wanted = share * (end["before"] + end["area"])
    piece = F.coalesce(F.get(F.filter(curve, lambda p: wanted < p["before"] + p["area"]), F.lit(0)), end)
    rest = wanted - piece["before"]
    slope = (piece["last"] - piece["first"]) / piece["width"]
    root = F.sqrt(F.greatest(piece["first"] * piece["first"] + 2 * slope * rest, F.lit(0.0)))
    return piece["start"] + F.coalesce(F.try_divide(2 * rest, piece["first"] + root), F.lit(0.0))


def source_targets(sizes: DataFrame, schedules: DataFrame, repeats: int = REPEATS, words: int | None = None) -> DataFrame:
    """How many words each source gives, from the columns ``key`` and ``source_size`` of ``sizes``.

    ``words``, by default all there are, are shared by the integrals of the weights.
    No source gives more than ``repeats`` times its size; what it can't give goes to
    the others by their weights. There is one row per source, so one task sorts them.
    """
    weight = F.coalesce(F.element_at("curve", -1)["before"] + F.element_at("curve", -1)["area"], F.lit(0.0))
    found = sizes.join(schedules, "key", "left").withColumn("weight", weight)
    found = found.withColumn("most", F.when(F.col("weight") > 0, repeats * F.col("source_size")).otherwise(0))
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) if words is None else F.lit(words)
    # Sources reach their limits in this order as the common level rises.
    order = Window.orderBy(F.try_divide("most", "weight").asc_nulls_first(), "key")
    full = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    found = found.withColumn("level", F.try_divide(total - full, open_weight))
    level = F.max("level").over(everything)
    target = F.coalesce(F.least(F.col("most").cast("double"), F.col("weight") * level), F.lit(0.0))
    return found.select("key", "source_size", "curve", target.alias("target"))


def mix(
    docs: DataFrame,
    schedules: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    size: str = "size",
    repeats: int = REPEATS,
    words: int | None = None,
) -> DataFrame:
    """Add ``mix``: where each document stands in a training run that follows ``schedules``.

    ``schedules`` has a ``source`` and its ``schedule``, an array of ``at`` (0 to 1)
    and ``weight``; between the points weights change evenly, outside they stay. A
    null source is a source too. Sources without a schedule or weight give nothing;
    each should have one schedule. ``size`` is a column of ``docs`` with the words of
    each document; null counts as 0.

    ``mix`` holds ``source_size``, the source's ``target`` in words, ``taken`` (the
    document's words in the run, repeats counted), ``position`` and ``copies``: the
    ``moment`` and ``words`` of each time it is used. Only the last document of a
    source may be used in part, up to its first ``words``. Documents that aren't used
    have a position from 1 on. Repeated rows and ids are documents of their own; an
    empty table gives no rows. A column named ``mix`` is replaced. The order within a
    source comes from a hash of the ids, so reruns agree.
    """
    draw = F.xxhash64(F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    rows = docs.drop("mix").select(
        F.struct("*").alias("row"),
        _key(source).alias("key"),
        F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)).cast("long").alias("size"),
        draw.alias("draw"),
        F.shiftrightunsigned(draw, 64 - RANGE_BITS).alias("range"),
    )
    ranges = rows.groupBy("key", "range").agg(F.sum("size").alias("range_size"))
    # At most 2 ** RANGE_BITS rows for each source.
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    curves = schedules.select(_key("source").alias("key"), _curve(F.col("schedule")).alias("curve")).dropDuplicates(["key"])
    sizes = ranges.groupBy("key").agg(F.sum("range_size").alias("source_size"))
    places = ranges.drop("range_size").join(source_targets(sizes, curves, repeats, words), "key")

    upto = Window.partitionBy("key", "range").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("within", F.sum("size").over(upto) - F.col("size")).join(places, ["key", "range"])
    found = found.withColumn("begin", F.col("before") + F.col("within"))

    def copy(turn: Column) -> Column:
        begin = F.col("begin") + turn * F.col("source_size")
        left = F.round("target").cast("long") - begin
        share = F.least(F.coalesce(F.try_divide(begin, F.col("target")), F.lit(0.0)), F.lit(1.0))
        return F.struct(
            _moment(F.col("curve"), share).alias("moment"),
            F.least(F.greatest(left, F.lit(0)), F.col("size")).cast("long").alias("words"),
        )

    turns = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), copy)
    found = found.withColumn("copies", F.filter(turns, lambda c: c["words"] > 0))
    unused = 1 + F.coalesce(F.try_divide(F.col("begin") - F.col("target"), F.col("source_size")), F.lit(0.0))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return found.select(
        "row.*",
        F.struct(
            "source_size",
            "target",
            taken.alias("taken"),
            F.coalesce(F.get("copies", F.lit(0))["moment"], F.greatest(unused, F.lit(1.0))).alias("position"),
            "copies",
        ).alias("mix"),
    )


def training_order(mixed: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The documents in the order of training, one row for each time one is used.

    ``mix`` then holds the ``moment`` and the number of ``words`` to take.
    """
    used = mixed.withColumn("mix", F.explode("mix.copies"))
    return used.orderBy("mix.moment", F.xxhash64(F.col(doc_id).cast("string")))
