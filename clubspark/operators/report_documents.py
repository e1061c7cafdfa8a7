"""The club reports as JSON documents, and a listing of every value that they hold.

A document is one row of fields and one list.  The list may grow with the data, so it
stays a DataFrame: its entries are written in order, one a line, and never
gathered in a row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Nested levels of a document's own fields: the document, and the objects in it.
_LEVELS = 3


@dataclass
class ReportDocument:
    """`head` has one row with the fields before the list; `entries` has the columns place (from 0) and entry."""

    name: str
    head: DataFrame
    list_name: str
    entries: DataFrame


def upper_struct(columns: list[str]) -> Column:
    """The columns as a struct whose fields have upper-case names."""
    return F.struct(*(F.col(c).alias(c.upper()) for c in columns))


def list_entries(report: DataFrame, column: str) -> DataFrame:
    """place and entry for each element of a one-row report's array of structs."""
    fields = report.schema[column].dataType.elementType.names
    rows = report.select(F.posexplode(column).alias("place", "x"))
    return rows.select("place", F.struct(*(F.col(f"x.{f}").alias(f.upper()) for f in fields)).alias("entry"))


def document_lines(document: ReportDocument) -> DataFrame:
    """The document's text in column `line`; the lines in order are one JSON object, with its null fields."""
    text = lambda value: F.to_json(value, {"ignoreNullFields": "false"})
    head = F.concat(F.regexp_replace(text(F.struct("*")), r"\}\z", ""), F.lit(f',"{document.list_name}":['))
    entry = F.concat(F.when(F.col("place") > 0, ",").otherwise(""), text(F.col("entry")))
    first = document.head.select(F.lit(0).alias("part"), F.lit(0).cast("long").alias("place"), head.alias("line"))
    last = document.head.select(F.lit(2), F.lit(0).cast("long"), F.lit("]}"))
    rows = document.entries.select(F.lit(1), F.col("place").cast("long"), entry)
    return first.union(rows).union(last).orderBy("part", "place").select("line")


def document_values(document: ReportDocument) -> DataFrame:
    """report, path, kind and value of every single value in the document.

    A path joins field names and list places with dots.
    """
    is_empty = document.entries.agg(F.count("*").alias("n")).where("n = 0")
    head = document.head.select(F.lit("").alias("path"), F.to_variant_object(F.struct("*")).alias("value"))
    rows = document.entries.select(
        F.concat_ws(".", F.lit(document.list_name), "place").alias("path"), F.to_variant_object("entry").alias("value"))
    none = is_empty.select(F.lit(document.list_name).alias("path"), F.parse_json(F.lit("[]")).alias("value"))
    level, single = head.union(rows).union(none), []
    for _ in range(_LEVELS):
        kind = F.schema_of_variant("value")
        level = level.select("path", "value", kind.alias("kind"))
        single.append(level.where("kind NOT LIKE 'OBJECT%'"))
        outer = level.where("kind LIKE 'OBJECT%'").select(F.col("path").alias("above"), F.col("value").alias("object"))
        inner = outer.lateralJoin(outer.sparkSession.tvf.variant_explode(F.col("object").outer()))
        level = inner.select(F.concat_ws(".", F.nullif("above", F.lit("")), "key").alias("path"), "value")
    money, plain = F.col("value").cast("decimal(38,2)").cast("string"), F.col("value").cast("string")
    named = F.when(F.col("kind") == "STRING", "text").when(F.col("kind") == "VOID", "null").when(F.col("kind").startswith("ARRAY"), "empty list")
    return reduce(DataFrame.union, single).select(
        F.lit(document.name).alias("report"), "path", named.otherwise("number").alias("kind"),
        F.when(F.col("kind").startswith("DECIMAL"), money).when(~F.col("kind").startswith("ARRAY"), plain).alias("value"),
    )
