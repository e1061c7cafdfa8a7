"""Small operators on made-up rows: optional filters, paging, checkout session ids, dense numbering."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from clubspark.functions.columns import add_months_keep_end, optional_filters, valid_email, valid_hhmm, valid_iso_date
from clubspark.functions.ids import dense_numbers
from clubspark.operators.views import list_with_position, page, page_meta


def test_optional_filters(spark):
    df = spark.createDataFrame([(1, "a", dt.date(2025, 1, 1)), (2, "b", dt.date(2025, 2, 1)), (3, None, None)],
                               "id long, s string, d date")
    assert optional_filters(df, {"s": None}).count() == 3
    assert optional_filters(df, {"s": ""}).count() == 3
    assert [r.id for r in optional_filters(df, {"s": "b"}).collect()] == [2]
    got = optional_filters(df, ranges={"d": (dt.date(2025, 1, 1), None)}).orderBy("id").collect()
    assert [r.id for r in got] == [1, 2]


def test_paging(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(1, 46)], "id long, k long")
    listing = list_with_position(df, [F.desc("id")])
    assert [r.id for r in page(listing, 2, 20).collect()] == list(range(25, 5, -1))
    assert [r.id for r in page(listing, 3, 20).collect()] == list(range(5, 0, -1))
    meta = page_meta(listing, 3, 20).first()
    assert (meta.total, meta.pages) == (45, 3)


def test_dense_numbers_after_start(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("seq"))
    got = dense_numbers(df, "seq", "n", 41, partitions=7).orderBy("seq").collect()
    assert [r.n for r in got] == list(range(42, 42 + 5000))


def test_scalar_checks(spark):
    rows = spark.createDataFrame(
        [("2024-02-29", "23:59", "a@b.c"), ("2023-02-29", "24:00", "a@b"), ("2024-1-05", "9:00", "@b.c"),
         ("2024-01-05\n", "09:00", "a@@b.c"), (None, None, None)], "d string, t string, e string")
    got = rows.select(valid_iso_date("d").alias("d"), valid_hhmm("t").alias("t"), valid_email("e").alias("e")).collect()
    assert [tuple(r) for r in got] == [(True, True, True), (False, False, False), (False, False, False),
                                       (False, True, False), (False, False, False)]
    ends = spark.createDataFrame([(dt.date(2023, 2, 28),), (dt.date(2024, 1, 31),), (dt.date(2024, 3, 15),)], "d date")
    shifted = [r.x for r in ends.select(add_months_keep_end("d", 12).alias("x")).collect()]
    assert shifted == [dt.date(2024, 2, 29), dt.date(2025, 1, 31), dt.date(2025, 3, 15)]
