"""Demand for equipment: bookings that run at once, and double bookings moved to free items."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubspark.functions.columns import month_text, trim_ws
from clubspark.operators.commands.common import CommandResult
from clubspark.operators.upkeep import blocking_bookings, clock_text, minute_of_day
from clubspark.session import checkpoint_dir


def item_kind() -> Column:
    """Items of one kind have the same name but for case and outer white space."""
    return F.lower(trim_ws("equipment_name"))


def equipment_peak_demand(equipment: DataFrame, booking: DataFrame) -> DataFrame:
    """Per kind of item and month: the items owned, and the most bookings that ran in one minute, with the first such minute.

    Starts and ends are summed per minute before a day is put in order, so a day
    of a kind holds at most one row for each of its minutes.
    """
    kinds = equipment.select("equipment_id", item_kind().alias("kind"))
    owned = kinds.groupBy("kind").agg(F.count("*").alias("items"))
    edges = F.array(F.struct(minute_of_day("start_time").alias("minute"), F.lit(1).alias("step")),
                    F.struct(minute_of_day("end_time").alias("minute"), F.lit(-1).alias("step")))
    steps = blocking_bookings(booking).join(kinds, "equipment_id").select("kind", "booking_date", F.inline(edges)).groupBy(
        "kind", "booking_date", "minute").agg(F.sum("step").alias("step"))
    day = Window.partitionBy("kind", "booking_date").orderBy("minute")
    running = steps.withColumn("running", F.sum("step").over(day))
    earliest = F.struct("running", -F.unix_date("booking_date"), -F.col("minute"))
    peaks = running.groupBy("kind", month_text("booking_date").alias("month")).agg(
        F.max("running").alias("peak"), F.max_by(F.struct("booking_date", "minute"), earliest).alias("at"))
    return peaks.join(owned, "kind").select("kind", "month", "items", "peak", F.col("at.booking_date").alias("peak_date"),
                                            clock_text("at.minute").alias("peak_time"))


def _minutes(start: int, end: int) -> int:
    """The minutes from ``start`` up to ``end`` as bits."""
    return (1 << end) - (1 << start)


def _first_come(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bookings that keep their item, of rows sorted by item, day and age."""
    place, taken = None, 0
    for rows in batches:
        kept = []
        for item, day, start, end, booking_id in rows.itertuples(index=False, name=None):
            if (item, day) != place:
                place, taken = (item, day), 0
            if not taken & _minutes(start, end):
                taken |= _minutes(start, end)
                kept.append(booking_id)
        yield pd.DataFrame({"booking_id": pd.Series(kept, dtype="int64")})


def _lowest_free(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """New items for bookings: per kind and day, the rows of items and their kept times come before the bookings."""
    place, items = None, {}
    for rows in batches:
        moved = []
        for kind, day, is_booking, key, start, end in rows.itertuples(index=False, name=None):
            if (kind, day) != place:
                place, items = (kind, day), {}
            if not is_booking:
                items[key] = items.get(key, 0) | _minutes(start, end)
                continue
            free = next((item for item, taken in items.items() if not taken & _minutes(start, end)), None)
            if free is not None:
                items[free] |= _minutes(start, end)
                moved.append((key, free))
        yield pd.DataFrame(moved, columns=["booking_id", "new_equipment_id"], dtype="int64")


def rebook_double_bookings(equipment: DataFrame, booking: DataFrame) -> CommandResult:
    """Move double bookings to free items of the same kind; the oldest booking keeps its item.

    The outcomes list the bookings that lose their item, with the new one, or NULL where
    none is free.  In the changed table they have that item.  Age is created_at (NULLs
    last), then booking_id.

    Bookings of one item for equal times cannot both stay, so only the oldest of them is
    walked.  Likewise, of the bookings of a kind for equal times no more can move than there
    are items of the kind.  What is walked for a day is thus bounded, however many rows it has.
    """
    spark = booking.sparkSession
    checkpoint_dir(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place, slot = ["equipment_id", "booking_date"], ["start", "end"]
    age = F.struct(F.col("created_at").isNull().alias("undated"), "created_at", "booking_id")
    live = blocking_bookings(booking).dropna(subset=place).select(
        *place, minute_of_day("start_time").alias("start"), minute_of_day("end_time").alias("end"), "booking_id", age.alias("age"))
    oldest = live.groupBy(*place, *slot).agg(F.min("age").alias("age"))
    kept = oldest.repartition(tasks, *place).sortWithinPartitions(*place, "age").select(
        *place, *slot, "age.booking_id").mapInPandas(_first_come, "booking_id long").checkpoint()

    kinds = equipment.select("equipment_id", item_kind().alias("kind"), "availability_status")
    losing = live.join(kept, "booking_id", "left_anti").join(kinds.select("equipment_id", "kind"), "equipment_id", "left").checkpoint()
    usable = kinds.where("availability_status = 'available'").select("equipment_id", "kind")
    most = usable.groupBy("kind").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    equal = Window.partitionBy("kind", "booking_date", *slot).orderBy("age")
    movable = losing.where("kind IS NOT NULL").withColumn("place", F.row_number().over(equal)).where(F.col("place") <= most)
    days = losing.select("kind", "booking_date").distinct().join(usable, "kind")
    none = F.lit(0)
    walked = days.select("kind", "booking_date", F.lit(False).alias("is_booking"), F.col("equipment_id").alias("key"),
                         none.alias("start"), none.alias("end"), F.lit(None).cast(live.schema["age"].dataType).alias("age"))
    busy = live.join(kept, "booking_id", "left_semi").join(days, place).select(
        "kind", "booking_date", F.lit(False), F.col("equipment_id"), *slot, F.lit(None))
    asking = movable.select("kind", "booking_date", F.lit(True), "booking_id", *slot, "age")
    order = ["kind", "booking_date", "is_booking", "age", "key"]
    moved = walked.union(busy).union(asking).repartition(tasks, "kind", "booking_date").sortWithinPartitions(*order).drop(
        "age").mapInPandas(_lowest_free, "booking_id long, new_equipment_id long")
    outcomes = losing.join(moved, "booking_id", "left").select("booking_id", *reversed(place), "new_equipment_id").checkpoint()
    changes = outcomes.select("booking_id", "new_equipment_id", F.lit(True).alias("loses"))
    rebooked = booking.join(changes, "booking_id", "left").withColumn(
        "equipment_id", F.when(F.col("loses"), F.col("new_equipment_id")).otherwise(F.col("equipment_id"))).select(*booking.columns)
    return CommandResult(outcomes, {"booking": rebooked})


# Reference SQL (DuckDB dialect): the bookings running in each minute in which one starts.
EQUIPMENT_PEAK_DEMAND_SQL = r"""
WITH kinds AS (SELECT equipment_id, lower(regexp_replace(equipment_name, '^\s+|\s+$', '', 'g')) AS kind FROM equipment),
live AS (
  SELECT kind, booking_date AS d, start_time AS s, end_time AS e FROM booking JOIN kinds USING (equipment_id)
  WHERE coalesce(booking_status, '') <> 'cancelled' AND start_time < end_time
    AND regexp_full_match(start_time, '([01][0-9]|2[0-3]):[0-5][0-9]') AND regexp_full_match(end_time, '([01][0-9]|2[0-3]):[0-5][0-9]')),
busy AS (
  SELECT kind, d, s, (SELECT count(*) FROM live o WHERE o.kind = t.kind AND o.d = t.d AND o.s <= t.s AND o.e > t.s) AS n
  FROM (SELECT DISTINCT kind, d, s FROM live) t)
SELECT kind, strftime(d, '%Y-%m') AS month, (SELECT count(*) FROM kinds k WHERE k.kind = busy.kind) AS items, n AS peak,
       d AS peak_date, s AS peak_time
FROM busy QUALIFY row_number() OVER (PARTITION BY kind, strftime(d, '%Y-%m') ORDER BY n DESC, d, s) = 1
"""
