"""Exact top-k and positions without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import stored

# Sub-groups a group is split into before its top rows are chosen.
DEFAULT_SPLITS = 64


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    split_by: Sequence[str],
    splits: int = DEFAULT_SPLITS,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered ``rank`` 1..k.

    Two exact rounds: each group is cut into ``splits`` hash sub-groups on
    ``split_by`` and each sub-group keeps its own first ``k``; the group's
    top ``k`` is always among those survivors, so the second ranking sees at
    most ``splits * k`` rows per group however large the group is.
    ``order`` must be total (end with a unique key) for ranks to be unique.
    """
    group = list(group)
    sub = F.pmod(F.xxhash64(*[F.col(c) for c in split_by]), F.lit(splits))
    first = Window.partitionBy(*group, "_split").orderBy(*order)
    survivors = (
        df.withColumn("_split", sub)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_r", "_split")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.

    ``orderBy().limit(k)`` is planned as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, so nothing else is sorted.
    """
    leaders = df.orderBy(*order).limit(k)
    return leaders.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Every row with its 1-based position in ``order``, computed in parallel.

    The rows are range-partitioned and sorted once and written to the
    shared folder, so the partition layout is fixed; each partition's row
    count (one small row per partition) gives its starting offset, and a
    row's position is that offset plus its index inside the partition.
    """
    sorted_rows = stored(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mid"),
        ),
        "positions",
    )
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    # One row per partition of the sort: bounded by the partition count.
    joined = sorted_rows.join(F.broadcast(offsets), "_part")
    index = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return joined.withColumn(name, (F.col("_before") + index + 1).cast("long")).drop("_part", "_mid", "_before")
