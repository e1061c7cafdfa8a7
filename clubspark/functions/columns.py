"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Status spellings that both mean "paid".
PAID_STATUSES = ["success", "successful"]
# Accounts treated as administrators.
ADMIN_IDS = ["STAFF001", "STAFF002", "STAFF003"]

TS_TEXT = "yyyy-MM-dd'T'HH:mm:ss"
DATE_TEXT = "yyyy-MM-dd"
MONTH_TEXT = "yyyy-MM"
DISPLAY_DATE = "dd MMM yyyy"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Empty text reads as absent."""
    return F.nullif(col(c), F.lit(""))


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Turn '' into NULL in every string column."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: blank_to_null(c) for c in cols}) if cols else df


def trim_ws(c) -> Column:
    """Strip outer white space of any kind (tabs, newlines, Unicode spaces)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def ts_text(c) -> Column:
    """Instant as ISO text in the session zone (UTC), fractions dropped."""
    return F.date_format(col(c), TS_TEXT)


def date_text(c) -> Column:
    return F.date_format(col(c), DATE_TEXT)


def month_text(c) -> Column:
    return F.date_format(col(c), MONTH_TEXT)


def is_paid(c) -> Column:
    return col(c).isin(*PAID_STATUSES)


def is_admin(c) -> Column:
    return col(c).isin(*ADMIN_IDS)


def add_months_keep_end(d, months: int) -> Column:
    """Month shift that keeps the last day of a month at month end (2023-02-28 + 12 -> 2024-02-29)."""
    d = col(d)
    shifted = F.add_months(d, months)
    return F.when(d == F.last_day(d), F.last_day(shifted)).otherwise(shifted)


def valid_hhmm(c) -> Column:
    """Two-digit HH:MM from 00:00 to 23:59."""
    return F.coalesce(col(c).rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"), F.lit(False))


def hhmm_minutes(c) -> Column:
    c = col(c)
    return F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 4, 2).cast("int")


def valid_iso_date(c) -> Column:
    """Text that is a real calendar date written yyyy-MM-dd."""
    c = col(c)
    return F.coalesce(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(c, DATE_TEXT).isNotNull(), F.lit(False)
    )


def iso_date(c) -> Column:
    return F.when(valid_iso_date(c), F.try_to_date(col(c), DATE_TEXT))


def valid_email(c) -> Column:
    """One '@' with non-empty parts and a dot in the domain."""
    return F.coalesce(col(c).rlike(r"^[^@]+@[^@]*\.[^@]*\z"), F.lit(False))


def only_digits_to_long(c) -> Column:
    """A path segment of only ASCII digits read as a long; anything else is NULL."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def epoch_millis(c) -> Column:
    return F.unix_millis(col(c))


def utc_date(c) -> Column:
    return F.to_date(col(c))


def instant(value: dt.datetime) -> Column:
    """A moment as a literal; without a zone it is in UTC, whatever the zone of the machine."""
    return F.lit(value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc))


def midnight(d) -> Column:
    """A date as the instant of its midnight (session zone, UTC)."""
    return F.to_timestamp(col(d))


def html_escape(c) -> Column:
    """Escape &, <, >, \" and ' so data cannot add markup."""
    out = F.replace(col(c), F.lit("&"), F.lit("&amp;"))
    for raw, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(ent))
    return out


def optional_filters(df: DataFrame, equals: dict | None = None, ranges: dict | None = None) -> DataFrame:
    """AND together the equality and inclusive range filters that were given.

    ``equals`` maps column -> value; ``ranges`` maps column -> (low, high).
    NULL or '' values, and NULL bounds, mean "not given" and add no filter,
    so the plan keeps only real predicates (which Parquet can use).
    """
    out = df
    for c, v in (equals or {}).items():
        if v is not None and v != "":
            out = out.where(F.col(c) == F.lit(v))
    for c, (lo, hi) in (ranges or {}).items():
        if lo is not None:
            out = out.where(F.col(c) >= F.lit(lo))
        if hi is not None:
            out = out.where(F.col(c) <= F.lit(hi))
    return out
