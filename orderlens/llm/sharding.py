"""Contiguous shards of near equal size, cut from global prefix sums.

Rows are put in order by range partitioning.  Each partition's total size tells
where its rows start in the whole order, a running sum within the partition
gives every row its own start, and the order is cut where equal shares of the
total end.  No shard differs from its share by more than one row's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.common import documents, stored

ADDED = ("shard", "slot")


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text, plus one for the separator that ends it; null counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def balanced_shards(rows: DataFrame, shards: int, order: list[str], size: Column) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0).

    Shards follow ``order``, which may hold nulls (first) and ties; tied rows
    keep the order in which the table is read.  ``size`` is a positive number of
    bytes per row.  All columns stay, except that columns already named
    ``shard`` or ``slot`` are replaced.  A shard is empty only where a single
    row is larger than its share; an empty table gives an empty result.
    """
    kept = [c for c in rows.columns if c.lower() not in ADDED]
    held = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.struct(*[F.col(f"`{c}`") for c in order]).alias("key"),
        size.cast("long").alias("size"), F.monotonically_increasing_id().alias("read"),
    )
    # The place of reading also parts rows that tie, however many there are.
    ranged = held.repartitionByRange("key", "read").withColumn("part", F.spark_partition_id())
    ranged = stored(ranged, "sharding")

    # One row per partition.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = totals.select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("byte_start"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("row_start"), F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    within = Window.partitionBy("part").orderBy("key", "read")
    placed = ranged.join(starts, "part").withColumns({
        "end": F.col("byte_start") + F.sum("size").over(within), "place": F.col("row_start") + F.row_number().over(within) - 1,
    })
    # A row belongs to the shard in whose share its middle lies.
    middle = (2 * F.col("end") - F.col("size")).cast("decimal(38,0)")
    shard = F.floor(middle * shards / (2 * F.col("total"))).cast("int")
    placed = placed.select("row", "place", F.least(shard, F.lit(shards - 1)).alias("shard"))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))  # one row per shard
    return placed.join(firsts, "shard").select("row.*", "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write ``docs`` to one subfolder per shard, ``shard=0`` and so on, and return the table as written."""
    placed = balanced_shards(docs, shards, [id_col], text_size(F.col(text_col)))
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def shard_report(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """The shard and place of every corpus document; only ids and sizes are moved, not texts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents(spark, root).select("doc_id", text_size(text).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = balanced_shards(rows, shards, ["doc_id"], F.col("size"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
