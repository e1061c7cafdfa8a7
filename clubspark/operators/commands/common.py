"""Shared pieces of the table-changing command operators.

A command batch is a DataFrame of logged requests of one route.  Each
operator returns the outcome per command (seq, accepted, error_code, ...),
the changed tables and, where mail is sent, outbox rows.  The result must
equal applying the commands one at a time in ``seq`` order; operators get
there with joins and "first seq per key" windows wherever a command can only
affect later commands through one key, and with a per-key fold only where
decisions feed back (slot admission, throttles, two-key uniqueness).
"""

from __future__ import annotations

import secrets
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubspark.functions.ids import dense_numbers, max_id
from clubspark.sources.requests import body_object, route


@dataclass
class CommandResult:
    """Outcome per command, the tables as changed, and outbox rows (mail or gateway calls)."""

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    outbox: DataFrame | None = None


def commands(api: DataFrame, method: str, pattern: str | None = None, exact: str | None = None) -> DataFrame:
    """Distinct-seq commands of one route, with the body parsed into ``v`` (NULL unless a JSON object)."""
    return route(api, method, pattern=pattern, exact=exact).withColumn("v", body_object("body"))


def first_error(*checks: tuple[Column, str]) -> Column:
    """The code of the first failing check, NULL when all pass (checks are (failed, code) pairs)."""
    out = None
    for failed, code in checks:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out


def first_per_key(df: DataFrame, keys: list[str], order: str = "seq", flag: str = "__first") -> DataFrame:
    """Flag the row with the lowest ``order`` within each key (partitioned window, one shuffle on the key)."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(flag, F.row_number().over(w) == 1)


def number_accepted(outcomes: DataFrame, table: DataFrame, id_col: str, accepted_col: str = "accepted",
                    order: list[str] | None = None) -> DataFrame:
    """Give accepted commands ids max(existing) + 1, + 2, ... in decision order (seq by default); others NULL."""
    order = order or ["seq"]
    acc = outcomes.where(F.col(accepted_col)).select(*dict.fromkeys([*order, "seq"]))
    ids = dense_numbers(acc, [F.col(c) for c in dict.fromkeys([*order, "seq"])], id_col,
                        max_id(table, id_col)).select("seq", id_col)
    return outcomes.join(ids, "seq", "left")


def with_repeat_rank(df: DataFrame, keys: list[Column | str], accepted_col: str = "accepted") -> DataFrame:
    w = Window.partitionBy(F.col(accepted_col), *keys).orderBy("seq")
    return df.withColumn("__rep", F.when(F.col(accepted_col), F.row_number().over(w)))


def token_text(secret: str | None, *parts: Column) -> Column:
    """A token value in uuid layout that nobody can compute without ``secret``.

    With the caller's own secret, reruns give the same values; without one, a
    random secret is drawn for this run.
    """
    h = F.sha2(F.concat_ws("|", F.lit(secret or secrets.token_hex(32)), *[p.cast("string") for p in parts]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
