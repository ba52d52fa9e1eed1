"""Ordered numbering and running totals that stay balanced under skew.

A window partitioned by customer puts every row of a customer in one task, and
a window with no partition puts the whole table in one task. Both break when
one customer holds a third of the rows. These helpers range-partition on the
full sort key instead, so a hot customer spans many balanced partitions; each
partition is numbered locally, and a small per-partition table of counts and
sums carries the offsets across partition boundaries.

The tagged rows are checkpointed to the shared folder so that both the offset
table and the numbered rows see one fixed partition assignment, also after an
executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baaki.session import shared_dir


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _tag_ranges(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Range-partition on ``order``, sort each partition, tag every row with
    its partition id and its index inside the partition, and checkpoint."""
    shared_dir(df.sparkSession)
    n = _partitions(df, partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    pid = F.spark_partition_id()
    tagged = ranged.select(
        "*",
        pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_local"),
    )
    return tagged.checkpoint(eager=True)


def global_position(
    df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Number all rows 1..n in ``order``, which must be a total order."""
    tagged = _tag_ranges(df, order, partitions)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, not the data.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_offset") + F.col("_local") + 1).drop("_pid", "_local", "_offset")


def group_scan(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    sums: Sequence[str] = (),
    running_max_of: str | None = None,
    position: str = "position",
    partitions: int | None = None,
    maxes: Sequence[str] = (),
    previous: Sequence[str] = (),
) -> DataFrame:
    """Per group, in ``order``: a 1-based ``position`` and running figures.

    For each column ``c`` in ``sums`` adds ``run_c``, the sum of ``c`` over the
    group's rows up to and including this one. If ``running_max_of`` names one
    of ``sums``, also adds ``max_run_<c>``, the largest ``run_<c>`` so far.
    Each column in ``maxes`` gets ``max_<c>``, its largest value so far, and
    each column in ``previous`` gets ``prev_<c>``, its value on the group's
    previous row (null on the first). ``order`` must make rows of a group
    totally ordered.
    """
    keys = [F.col(g) for g in group]
    tagged = _tag_ranges(df, [*keys, *order], partitions)
    inside = Window.partitionBy("_pid", *group).orderBy("_local")
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("_lpos", F.row_number().over(inside))
    for c in sums:
        local = local.withColumn(f"_lrun_{c}", F.sum(c).over(upto))
    if running_max_of:
        local = local.withColumn("_lmax", F.max(f"_lrun_{running_max_of}").over(upto))
    for c in maxes:
        local = local.withColumn(f"_lm_{c}", F.max(c).over(upto))
    for c in previous:
        local = local.withColumn(f"_lp_{c}", F.lag(c).over(inside))

    # Per (partition, group) totals; only groups that span partitions get a carry.
    totals_cols = [F.count(F.lit(1)).alias("_cnt")]
    totals_cols += [F.sum(c).alias(f"_tot_{c}") for c in sums]
    if running_max_of:
        totals_cols.append(F.max(f"_lrun_{running_max_of}").alias("_pmax"))
    totals_cols += [F.max(c).alias(f"_tm_{c}") for c in maxes]
    totals_cols += [F.max_by(c, "_local").alias(f"_tl_{c}") for c in previous]
    totals = local.groupBy("_pid", *group).agg(*totals_cols)
    prior = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.coalesce(F.sum("_cnt").over(prior), F.lit(0)).alias("_ccnt")]
    carry_cols += [F.sum(f"_tot_{c}").over(prior).alias(f"_csum_{c}") for c in sums]
    carry_cols += [F.max(f"_tm_{c}").over(prior).alias(f"_cm_{c}") for c in maxes]
    carry_cols += [F.last(f"_tl_{c}").over(prior).alias(f"_cl_{c}") for c in previous]
    carries = totals.select("_pid", *group, *carry_cols, *([F.col("_pmax")] if running_max_of else []))
    if running_max_of:
        c = running_max_of
        reach = F.coalesce(F.col(f"_csum_{c}"), F.lit(0)) + F.col("_pmax")
        carries = carries.withColumn("_cmax", F.max(reach).over(prior)).drop("_pmax")

    out = local.join(carries, ["_pid", *group])
    out = out.withColumn(position, F.col("_ccnt") + F.col("_lpos"))
    for c in sums:
        carried = F.coalesce(F.col(f"_csum_{c}"), F.lit(0))
        out = out.withColumn(f"run_{c}", carried + F.col(f"_lrun_{c}"))
    if running_max_of:
        c = running_max_of
        here = F.coalesce(F.col(f"_csum_{c}"), F.lit(0)) + F.col("_lmax")
        out = out.withColumn(
            f"max_run_{c}", F.when(F.col("_cmax").isNull(), here).otherwise(F.greatest(F.col("_cmax"), here))
        )
    for c in maxes:
        here = F.col(f"_lm_{c}")
        carried = F.col(f"_cm_{c}")
        out = out.withColumn(
            f"max_{c}", F.when(carried.isNull(), here).when(here.isNull(), carried).otherwise(F.greatest(carried, here))
        )
    for c in previous:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_lpos") == 1, F.col(f"_cl_{c}")).otherwise(F.col(f"_lp_{c}")))
    helper = [c for c in out.columns if c.startswith("_") and c not in df.columns]
    return out.drop(*helper)
