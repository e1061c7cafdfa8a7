"""Row, uniqueness and reference checks of the club schema; defaults; curated ingest.

Each check scans a table once: the broken rules of a row are built as an
array of rule names with ``array_compact(array(when(...)))`` and exploded,
so adding a rule adds an expression, not a pass over the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubspark.functions.claims import settle_claims
from clubspark.functions.columns import blanks_to_null, instant, valid_hhmm
from clubspark.sources.schemas import CLUB_TABLES, PRIMARY_KEYS

# Required (NOT NULL) columns of the club schema.
REQUIRED = {
    "student": ["student_id", "first_name", "last_name", "date_of_birth", "email", "password_hash"],
    "verification_token": ["token_id", "student_id", "token_value", "token_type", "expires_at"],
    "payment": ["payment_id", "student_id", "amount"],
    "membership": ["membership_id", "student_id", "membership_number", "start_date", "end_date"],
    "membership_card": ["card_id", "membership_id", "card_number"],
    "equipment": ["equipment_id", "equipment_name"],
    "booking": ["booking_id", "student_id", "equipment_id", "booking_date", "start_time", "end_time"],
    "notification": ["notification_id", "notification_type"],
}

# Allowed values of enumerated columns (exact case).
VALUE_SETS = {
    ("student", "account_status"): ["pending", "verified", "active", "blocked"],
    ("verification_token", "token_type"): ["email_verification", "password_reset", "2fa_otp", "membership_renewal"],
    ("verification_token", "is_used"): [0, 1],
    ("payment", "payment_status"): ["pending", "success", "failed", "refunded"],
    ("membership", "status"): ["active", "expired", "blocked", "pending"],
    ("equipment", "availability_status"): ["available", "unavailable", "maintenance", "retired"],
    ("booking", "booking_status"): ["confirmed", "cancelled", "completed"],
    ("notification", "delivery_status"): ["pending", "scheduled", "sent", "failed"],
}

# Declared maximum lengths (characters) of text columns.
MAX_LENGTHS = {
    "student": {"student_id": 20, "first_name": 100, "last_name": 100, "email": 255, "password_hash": 255,
                "phone_number": 20, "account_status": 20},
    "verification_token": {"student_id": 20, "token_value": 100, "token_type": 30},
    "payment": {"student_id": 20, "payment_status": 20, "transaction_reference": 255},
    "membership": {"student_id": 20, "membership_number": 50, "status": 20},
    "membership_card": {"card_number": 100, "qr_code_data": 2000},
    "equipment": {"equipment_name": 200, "description": 1000, "availability_status": 20},
    "booking": {"student_id": 20, "start_time": 5, "end_time": 5, "booking_status": 20},
    "notification": {"student_id": 20, "notification_type": 50, "recipient_email": 255, "delivery_status": 20},
}

# Foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS = [
    ("verification_token", "student_id", "student", "student_id"),
    ("payment", "student_id", "student", "student_id"),
    ("membership", "student_id", "student", "student_id"),
    ("membership", "payment_id", "payment", "payment_id"),
    ("membership_card", "membership_id", "membership", "membership_id"),
    ("booking", "student_id", "student", "student_id"),
    ("booking", "equipment_id", "equipment", "equipment_id"),
    ("notification", "student_id", "student", "student_id"),
]

# Unique keys beyond the primary keys.
UNIQUE_COLUMNS = {
    "student": ["email"],
    "verification_token": ["token_value"],
    "payment": ["transaction_reference"],
    "membership": ["membership_number"],
    "membership_card": ["card_number"],
}
SLOT = ["equipment_id", "booking_date", "start_time", "end_time"]


def normalise(name: str, df: DataFrame) -> DataFrame:
    """'' becomes NULL in every text column; payment 'successful' becomes 'success'."""
    out = blanks_to_null(df)
    if name == "payment":
        out = out.withColumn(
            "payment_status",
            F.when(F.col("payment_status") == "successful", F.lit("success")).otherwise(F.col("payment_status")),
        )
    return out


def row_rules(name: str) -> list[Column]:
    """One Column per rule of table ``name``: the rule's name when the row breaks it, else NULL."""
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in REQUIRED[name]]
    for (table, c), allowed in VALUE_SETS.items():
        if table == name:
            rules.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), F.lit(f"value_set:{c}")))
    for c, n in MAX_LENGTHS[name].items():
        rules.append(F.when(F.char_length(c) > n, F.lit(f"length:{c}")))
    if name == "booking":
        for c in ("start_time", "end_time"):
            rules.append(F.when(F.col(c).isNotNull() & ~valid_hhmm(c), F.lit(f"time_format:{c}")))
        rules.append(F.when(valid_hhmm("start_time") & valid_hhmm("end_time")
                            & (F.col("start_time") >= F.col("end_time")), F.lit("slot_order")))
    return rules


def with_row_violations(name: str, df: DataFrame) -> DataFrame:
    """Add ``__rules``: the array of row rules this row breaks (empty when none)."""
    return df.withColumn("__rules", F.array_compact(F.array(*row_rules(name))))


def check_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, row, broken rule) over the eight normalised tables."""
    parts = []
    for name in CLUB_TABLES:
        df = with_row_violations(name, normalise(name, tables[name]))
        parts.append(df.select(
            F.lit(name).alias("table_name"), F.col(PRIMARY_KEYS[name]).cast("string").alias("row_key"),
            F.explode("__rules").alias("rule"),
        ))
    return _union(parts)


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows: primary keys, unique columns and the live booking slot."""
    parts = []
    for name in CLUB_TABLES:
        df = blanks_to_null(tables[name])
        for c in [PRIMARY_KEYS[name], *UNIQUE_COLUMNS.get(name, [])]:
            parts.append(
                df.where(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("key_value"))
                .agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
                .select(F.lit(name).alias("table_name"), F.lit(c).alias("key_name"), "key_value", "row_count")
            )
    b = blanks_to_null(tables["booking"])
    live = b.where((F.col("booking_status").isNull() | (F.col("booking_status") != "cancelled"))
                   & F.col("equipment_id").isNotNull() & F.col("booking_date").isNotNull()
                   & F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    slot_text = F.concat_ws("|", F.col("equipment_id").cast("string"), F.date_format("booking_date", "yyyy-MM-dd"),
                            "start_time", "end_time")
    parts.append(
        live.groupBy(*SLOT).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
        .select(F.lit("booking").alias("table_name"), F.lit("slot").alias("key_name"),
                slot_text.alias("key_value"), "row_count")
    )
    return _union(parts)


def reference_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(child_table, child_key, fk_column, fk_value) for every dangling foreign key (anti-joins)."""
    parts = []
    for child, c, parent, pc in FOREIGN_KEYS:
        kid = blanks_to_null(tables[child])
        keys = tables[parent].select(F.col(pc).alias("__k"))
        parts.append(
            kid.where(F.col(c).isNotNull())
            .join(keys, F.col(c) == F.col("__k"), "left_anti")
            .select(F.lit(child).alias("child_table"), F.col(PRIMARY_KEYS[child]).cast("string").alias("child_key"),
                    F.lit(f"{child}.{c}").alias("fk_column"), F.col(c).cast("string").alias("fk_value"))
        )
    return _union(parts)


def check_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    return reference_orphans(tables)


# Schema defaults: (table, column) -> value, or None for the load time.
DEFAULTS = [
    ("student", "account_status", "pending"),
    ("student", "created_at", None),
    ("verification_token", "is_used", 0),
    ("verification_token", "created_at", None),
    ("payment", "payment_date", None),
    ("payment", "payment_status", "pending"),
    ("membership", "status", "active"),
    ("membership_card", "generated_at", None),
    ("equipment", "availability_status", "available"),
    ("equipment", "created_at", None),
    ("booking", "booking_status", "confirmed"),
    ("booking", "created_at", None),
    ("notification", "delivery_status", "pending"),
]


def apply_defaults(tables: Mapping[str, DataFrame], load_time: dt.datetime) -> tuple[dict[str, DataFrame], DataFrame]:
    """Fill schema defaults where a defaulted column is NULL or ''; other columns never change.

    Returns the filled tables and (table_name, column_name, filled) counts,
    computed in one aggregate per table.
    """
    filled: dict[str, DataFrame] = {}
    counts = []
    for name in CLUB_TABLES:
        df = tables[name]
        cols = [(c, v) for t, c, v in DEFAULTS if t == name]
        if not cols:
            filled[name] = df
            continue
        types = dict(df.dtypes)

        def missing(c):
            return F.col(c).isNull() | (F.col(c) == "") if types[c] == "string" else F.col(c).isNull()

        def default(c, v):
            return instant(load_time) if v is None else F.lit(v).cast(types[c])

        filled[name] = df.withColumns({c: F.when(missing(c), default(c, v)).otherwise(F.col(c)) for c, v in cols})
        agg = df.agg(*[F.count_if(missing(c)).alias(c) for c, _ in cols])
        counts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("filled"))
            for c, _ in cols
        ])).alias("r")).select("r.*"))
    return filled, _union(counts)


def quarantine_flags(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Normalised tables with ``__rules``: row-rule names plus 'reference:<fk>' names for dangling keys.

    References are checked against the parents as read (before quarantine).
    """
    flagged = {}
    for name in CLUB_TABLES:
        df = with_row_violations(name, normalise(name, tables[name]))
        for child, c, parent, pc in FOREIGN_KEYS:
            if child != name:
                continue
            keys = tables[parent].select(F.col(pc).alias(f"__p_{c}"), F.lit(True).alias(f"__ok_{c}")).dropDuplicates(
                [f"__p_{c}"])
            df = df.join(keys, F.col(c) == F.col(f"__p_{c}"), "left").withColumn(
                "__rules",
                F.when(F.col(c).isNotNull() & F.col(f"__ok_{c}").isNull(),
                       F.concat("__rules", F.array(F.lit(f"reference:{child}.{c}")))).otherwise(F.col("__rules")),
            ).drop(f"__p_{c}", f"__ok_{c}")
        flagged[name] = df
    return flagged


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) for the dangling-reference check: one anti-join per foreign key.
CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, CAST(c.{PRIMARY_KEYS[child]} AS VARCHAR) AS child_key, "
    f"'{child}.{col}' AS fk_column, CAST(c.{col} AS VARCHAR) AS fk_value FROM {child} c "
    f"WHERE nullif(CAST(c.{col} AS VARCHAR), '') IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
    for child, col, parent, pcol in FOREIGN_KEYS
)


def load_if_absent(existing: Mapping[str, DataFrame], batch: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Bulk-insert a batch of club rows, skipping rows whose unique keys already exist.

    ``batch`` has ``line`` (distinct), ``table_name`` and the columns of all club
    tables.  After '' becomes NULL and 'successful' becomes 'success', a row that
    repeats a primary or unique key of an existing row is skipped; one that breaks
    a row rule or names a missing parent (existing or inserted) is rejected with
    its rules; the rest are inserted in line order, skipping those that repeat a
    key of an inserted row.  Returns the new tables and one report row per batch
    row: line, table_name, row_key, outcome and rules.  Rows for any other table are
    rejected by the rule 'table_name'.
    """
    new_tables = dict(existing)
    reports, loaded = [], []
    for name in [t for t in CLUB_TABLES if t in existing]:
        pk, columns = PRIMARY_KEYS[name], existing[name].columns
        if not set(columns) <= set(batch.columns):
            continue
        own = batch.where(F.col("table_name") == name)
        rows = with_row_violations(name, normalise(name, own.select("line", *columns))).withColumn("__held", F.lit(False))
        keys = [pk, *UNIQUE_COLUMNS.get(name, [])]
        for c in keys:
            held = existing[name].select(F.col(c).alias("__k")).where(F.col("__k").isNotNull()).distinct()
            rows = rows.join(held, F.col(c) == F.col("__k"), "left").withColumn(
                "__held", F.col("__held") | F.col("__k").isNotNull()).drop("__k")
        for child, c, parent, pc in FOREIGN_KEYS:
            if child == name:
                parents = new_tables[parent].select(F.col(pc).alias("__p")).distinct()
                missing = F.col(c).isNotNull() & F.col("__p").isNull()
                rows = rows.join(parents, F.col(c) == F.col("__p"), "left").withColumn("__rules", F.when(
                    missing, F.concat("__rules", F.array(F.lit(f"reference:{child}.{c}")))).otherwise(F.col("__rules"))).drop("__p")
        rows = rows.checkpoint()
        won = settle_claims(rows.where(~F.col("__held") & (F.size("__rules") == 0)), "line", keys)
        rows = rows.join(won, "line", "left").withColumn("__outcome", F.when(F.col("__held"), "skipped").when(
            F.size("__rules") > 0, "rejected").when(F.col("won"), "inserted").otherwise("skipped")).checkpoint()
        new_tables[name] = existing[name].unionByName(rows.where(F.col("__outcome") == "inserted").select(*columns))
        reports.append(rows.select("line", F.lit(name).alias("table_name"), F.col(pk).cast("string").alias("row_key"),
                                   F.col("__outcome").alias("outcome"), F.col("__rules").alias("rules")))
        loaded.append(name)
    other = batch.where(~F.coalesce(F.col("table_name").isin(loaded), F.lit(False)))
    reports.append(other.select("line", "table_name", F.lit(None).cast("string").alias("row_key"), F.lit("rejected").alias("outcome"),
                                F.array(F.lit("table_name")).alias("rules")))
    return new_tables, _union(reports)
