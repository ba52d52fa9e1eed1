"""Connected components of a link table, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baaki.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it reaches, as ``node`` and ``root``.

    ``links`` has two columns of nodes. Links with nulls and from a node to itself
    are left out, and repeated ones count once; no links give no rows. Each turn
    ties the neighbours of a node to the smallest of them, first the larger ones,
    then the smaller ones, until every node is tied to its root. The number of
    turns grows with the logarithm of the number of nodes.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = stored(edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    state = _summary(edges)
    while True:
        edges = stored(_tie_smaller(_tie_larger(edges)), "links")
        before, state = state, _summary(edges)
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _summary(edges: DataFrame) -> tuple:
    parts = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.sum(F.pmod(parts, F.lit(1 << 31))), F.bit_xor(parts)).first())


def _tie_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    tied = both.join(least, "u").where(F.col("v") > F.col("u"))
    return tied.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _tie_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    tied = edges.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return tied.unionAll(least.select("u", F.col("m").alias("v"))).distinct()
