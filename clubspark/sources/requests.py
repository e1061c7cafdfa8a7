"""Reading commands and lookups out of the API request log.

Each route's rows are selected with predicates on ``method`` and ``path``
(the method equality and path prefix reach the Parquet scan), repeated
``seq`` values are dropped, and the JSON body is parsed once into a VARIANT
so fields keep their JSON types (number, string, boolean) JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubspark.functions.columns import blank_to_null

_INT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def body_object(c: str | Column = "body") -> Column:
    """The body as a VARIANT when it is JSON text whose top value is an object, else NULL."""
    v = F.try_parse_json(F.col(c) if isinstance(c, str) else c)
    return F.when(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), v)


def _path(name: str) -> str:
    return "$." + name if name.isidentifier() else "$['" + name + "']"


def text_field(v: str | Column, name: str) -> Column:
    """A body field as text; missing, JSON null and '' read as absent (NULL)."""
    v = F.col(v) if isinstance(v, str) else v
    return blank_to_null(F.try_variant_get(v, _path(name), "string"))


def field_type(v: str | Column, name: str) -> Column:
    v = F.col(v) if isinstance(v, str) else v
    return F.schema_of_variant(F.try_variant_get(v, _path(name), "variant"))


def int_field(v: str | Column, name: str) -> Column:
    """A whole number given as a JSON integer or a string of ASCII digits, else NULL."""
    v = F.col(v) if isinstance(v, str) else v
    t = field_type(v, name)
    s = F.try_variant_get(v, _path(name), "string")
    return (
        F.when(t.isin(*_INT_TYPES), F.try_variant_get(v, _path(name), "bigint"))
        .when((t == "STRING") & s.rlike(r"^[0-9]+\z"), s.try_cast("bigint"))
    )


def true_field(v: str | Column, name: str) -> Column:
    """True only when the JSON value is boolean true."""
    v = F.col(v) if isinstance(v, str) else v
    return F.coalesce((field_type(v, name) == "BOOLEAN") & F.try_variant_get(v, _path(name), "boolean"), F.lit(False))


def distinct_seq(df: DataFrame) -> DataFrame:
    """Rows repeating a seq are copies: keep one per seq."""
    return df.dropDuplicates(["seq"])


def route(api: DataFrame, method: str, pattern: str | None = None, prefix: str | None = None,
          exact: str | None = None, strip_query: bool = False) -> DataFrame:
    """Distinct-seq rows of one route.

    ``pattern`` is a Java regex for the whole path (anchored here); groups are
    exposed as ``p1``, ``p2`` ... ``prefix`` and ``exact`` are plain text tests
    that Parquet can use for row-group skipping.
    """
    rows = api.where(F.col("method") == method)
    path = F.col("path")
    if strip_query:
        path = F.split_part(path, F.lit("?"), F.lit(1))
    if prefix is not None:
        rows = rows.where(F.col("path").startswith(prefix))
    if exact is not None:
        rows = rows.where(path == exact)
    rows = rows.withColumn("route_path", path)
    if pattern is not None:
        anchored = "^" + pattern + r"\z"
        rows = rows.where(F.col("route_path").rlike(anchored))
        n_groups = pattern.count("(") - pattern.count("(?")
        rows = rows.withColumns({f"p{i}": F.regexp_extract("route_path", anchored, i) for i in range(1, n_groups + 1)})
    return distinct_seq(rows)


def query_param(path_col: str | Column, name: str) -> Column:
    """Value of ``name`` in the path's query string (first occurrence), NULL when absent."""
    p = F.col(path_col) if isinstance(path_col, str) else path_col
    q = F.split_part(p, F.lit("?"), F.lit(2))
    pat = r"(?:^|&)" + name + r"=([^&]*)"
    return F.when(q.rlike(pat), F.regexp_extract(q, pat, 1))
