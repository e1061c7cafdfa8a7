"""First come, first served on several unique keys at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubspark.session import checkpoint_dir


def _sharing(rows: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct rows that hold a key of ``others``; NULL keys are shared by nobody."""
    held = [rows.join(others.select(k).where(F.col(k).isNotNull()).distinct(), k, "left_semi").select(*rows.columns) for k in keys]
    return reduce(DataFrame.union, held).distinct()


def settle_claims(rows: DataFrame, order: str, keys: list[str]) -> DataFrame:
    """``order``, ``won`` for each row: whether no row accepted before it holds one of its keys.

    Equals taking the rows one by one in ``order`` (distinct values).  Rows that
    share no key win at once.  The others are settled in rounds: a row that
    comes first on all its keys wins, and those that share a key with it lose.
    Every round settles at least the first row left, so the loop ends.
    """
    checkpoint_dir(rows.sparkSession)
    rows = rows.select(order, *keys).checkpoint()
    repeated = [rows.where(F.col(k).isNotNull()).groupBy(k).count().where("count > 1").drop("count") for k in keys]
    clashing = reduce(DataFrame.union, [rows.join(r, k, "left_semi").select(order) for k, r in zip(keys, repeated)]).distinct()
    settled = [rows.join(clashing, order, "left_anti").select(order, F.lit(True).alias("won"))]
    left = rows.join(clashing, order, "left_semi").checkpoint()
    while not left.isEmpty():
        first = left
        for k in keys:
            lowest = left.groupBy(k).agg(F.min(order).alias("__lowest"))
            first = first.join(lowest, k, "left").where(F.col(k).isNull() | (F.col("__lowest") == F.col(order))).select(*left.columns)
        first = first.checkpoint()
        lost = _sharing(left.join(first, order, "left_anti"), first, keys).checkpoint()
        settled += [first.select(order, F.lit(True).alias("won")), lost.select(order, F.lit(False).alias("won"))]
        left = left.join(settled[-1].union(settled[-2]), order, "left_anti").checkpoint()
    return reduce(DataFrame.union, settled)
