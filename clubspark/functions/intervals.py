"""Counting overlaps between slots of the same group without pairing rows.

Two slots [s1, e1) and [s2, e2) of a group overlap when s1 < e2 and e1 > s2
(compared as text, as stored).  For well-ordered slots (start < end) the
number of slots overlapping a query slot [qs, qe) is

    #(starts < qe) - #(ends <= qs)

because a well-ordered slot ending at or before qs also starts before qe.
Both counts are running sums over the group's distinct time values, so the
work grows with distinct times per group, not with pairs of slots.  Only
badly ordered slots (start >= end, data errors) are compared pair-wise,
and only with the slots of their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlap_counts(queries: DataFrame, slots: DataFrame, keys: list[str]) -> DataFrame:
    """For distinct query slots (keys, qs, qe): ``overlapping`` = weight of slots overlapping them.

    ``queries`` has columns keys + qs + qe; ``slots`` has keys + hs + he + n
    (n = how many rows share that slot).  NULL times are left out on both
    sides; query slots that overlap nothing may be missing from the result.

    Well-ordered slots and queries go through one running-sum window per
    group: slot starts and ends are events, and each query reads the sum of
    starts before its end and the sum of ends up to its start.  Ties are
    ordered so that "before" is strict for starts and "up to" is inclusive
    for ends.
    """
    q = queries.select(*keys, "qs", "qe").where(F.col("qs").isNotNull() & F.col("qe").isNotNull()).distinct()
    h = slots.select(*keys, "hs", "he", "n").where(F.col("hs").isNotNull() & F.col("he").isNotNull())
    good = h.where(F.col("hs") < F.col("he"))
    bad = h.where(F.col("hs") >= F.col("he"))
    good_q = q.where(F.col("qs") < F.col("qe"))
    zero = F.lit(0).cast("long")
    none = F.lit(None).cast("string")
    events = (
        good.select(*keys, F.col("he").alias("t"), F.lit(0).alias("k"), zero.alias("s"), F.col("n").alias("e"),
                    none.alias("qs"), none.alias("qe"))
        .unionByName(good_q.select(*keys, F.col("qe").alias("t"), F.lit(1).alias("k"), zero.alias("s"),
                                   zero.alias("e"), "qs", "qe"))
        .unionByName(good.select(*keys, F.col("hs").alias("t"), F.lit(2).alias("k"), F.col("n").alias("s"),
                                 zero.alias("e"), none.alias("qs"), none.alias("qe")))
        .unionByName(good_q.select(*keys, F.col("qs").alias("t"), F.lit(3).alias("k"), zero.alias("s"),
                                   zero.alias("e"), "qs", "qe"))
    )
    w = Window.partitionBy(*keys).orderBy("t", "k").rowsBetween(Window.unboundedPreceding, 0)
    probes = events.select(*keys, "k", "qs", "qe", F.sum("s").over(w).alias("S"), F.sum("e").over(w).alias("E")) \
        .where(F.col("qs").isNotNull())
    from_good = probes.groupBy(*keys, "qs", "qe").agg(
        (F.sum(F.when(F.col("k") == 1, F.col("S")).otherwise(0))
         - F.sum(F.when(F.col("k") == 3, F.col("E")).otherwise(0))).alias("c"))
    pair = (F.col("hs") < F.col("qe")) & (F.col("he") > F.col("qs"))
    bad_q_good_h = q.where(F.col("qs") >= F.col("qe")).join(good, keys).where(pair).select(*keys, "qs", "qe",
                                                                                        F.col("n").alias("c"))
    any_q_bad_h = q.join(bad, keys).where(pair).select(*keys, "qs", "qe", F.col("n").alias("c"))
    return from_good.unionByName(bad_q_good_h).unionByName(any_q_bad_h).groupBy(*keys, "qs", "qe").agg(
        F.sum("c").cast("long").alias("overlapping"))
