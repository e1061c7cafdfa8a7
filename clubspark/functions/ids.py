"""Dense, gap-free numbering of a large DataFrame in the order of one column.

A global ``row_number()`` without ``partitionBy`` moves every row into one
task.  Instead the rows are range-partitioned on the order column and sorted
inside each partition; ``monotonically_increasing_id`` then carries
(partition, position) without another shuffle, and a tiny per-partition count
table (one row per partition) gives each partition its offset.  The numbered
rows are checkpointed (reliably, in the checkpoint folder) before the offsets
are taken: the positions and the counts must come from one evaluation, since
a re-planned upstream could be range-partitioned differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubspark.session import checkpoint_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def dense_numbers(df: DataFrame, order, out_col: str, start=0, partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = start + 1, start + 2, ... following ``order``.

    ``order`` is a column name or a list of sort expressions that together
    give a total order (end it with a unique key).

    ``start`` is a number or a one-row, one-column DataFrame (for example the
    current maximum id), so the job never needs a driver round trip.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    orders = [F.col(order)] if isinstance(order, str) else list(order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *orders)
        .sortWithinPartitions(*orders)
        .withColumn("__mono", F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright(F.col("__mono"), _POS_BITS))
        .withColumn("__pos", F.col("__mono") - F.shiftleft(F.col("__part"), _POS_BITS))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__before"),
    )
    if isinstance(start, DataFrame):
        base = start.select(F.coalesce(F.col(start.columns[0]).cast("long"), F.lit(0))).scalar()
    else:
        base = F.lit(int(start)).cast("long")
    # offsets has one row per partition: bounded by the partition count, so it is broadcast.
    return (
        ranged.join(F.broadcast(offsets), "__part")
        .withColumn(out_col, base + F.col("__before") + F.col("__pos") + 1)
        .drop("__mono", "__part", "__pos", "__before")
    )


def max_id(df: DataFrame, id_col: str) -> DataFrame:
    """One-row DataFrame holding the current maximum of ``id_col`` (0 when empty)."""
    return df.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("max_id"))
