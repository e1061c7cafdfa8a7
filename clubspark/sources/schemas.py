"""Explicit schemas of the club tables and logs (no inference on read)."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType(), T.BooleanType()
MONEY = T.DecimalType(10, 2)


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "student": _schema(
        ("student_id", S), ("first_name", S), ("last_name", S), ("date_of_birth", D), ("email", S),
        ("password_hash", S), ("phone_number", S), ("account_status", S), ("created_at", TS),
    ),
    "roster": _schema(
        ("student_number", S), ("first_name", S), ("last_name", S), ("date_of_birth", D),
        ("university_email", S), ("enrolment_status", S),
    ),
    "verification_token": _schema(
        ("token_id", L), ("student_id", S), ("token_value", S), ("token_type", S), ("expires_at", TS),
        ("is_used", I), ("created_at", TS),
    ),
    "payment": _schema(
        ("payment_id", L), ("student_id", S), ("amount", MONEY), ("payment_date", TS), ("payment_status", S),
        ("transaction_reference", S),
    ),
    "membership": _schema(
        ("membership_id", L), ("student_id", S), ("payment_id", L), ("membership_number", S), ("start_date", D),
        ("end_date", D), ("renewal_date", D), ("status", S),
    ),
    "membership_card": _schema(
        ("card_id", L), ("membership_id", L), ("card_number", S), ("qr_code_data", S), ("generated_at", TS),
    ),
    "equipment": _schema(
        ("equipment_id", L), ("equipment_name", S), ("description", S), ("availability_status", S), ("created_at", TS),
    ),
    "booking": _schema(
        ("booking_id", L), ("student_id", S), ("equipment_id", L), ("booking_date", D), ("start_time", S),
        ("end_time", S), ("booking_status", S), ("created_at", TS),
    ),
    "notification": _schema(
        ("notification_id", L), ("student_id", S), ("notification_type", S), ("message", S),
        ("recipient_email", S), ("send_date", TS), ("delivery_status", S),
    ),
    "delivery_receipt": _schema(("notification_id", L), ("delivered", B), ("reported_at", TS)),
    "gateway_event": _schema(("seq", L), ("received_at", TS), ("ingested_at", TS), ("body", S)),
    "api_request": _schema(
        ("seq", L), ("ts", TS), ("ingested_at", TS), ("client", S), ("method", S), ("path", S), ("actor_id", S),
        ("body", S), ("claims", S),
    ),
}

# A batch of rows to load: the columns of five tables, each name once.
_LOADED = {f.name: f.dataType for t in ("student", "equipment", "payment", "membership", "booking") for f in SCHEMAS[t].fields}
SCHEMAS["seed_row"] = _schema(("line", L), ("table_name", S), *_LOADED.items())

# The eight tables of the club schema, in dependency order (parents first).
CLUB_TABLES = [
    "student", "verification_token", "payment", "membership", "membership_card", "equipment", "booking",
    "notification",
]

# Primary key (first column) of each table.
PRIMARY_KEYS = {name: SCHEMAS[name].fields[0].name for name in CLUB_TABLES}
