"""Answers to logged lookups and per-request decisions over the API request log.

Every logged GET (or checked POST) becomes one row; the answer comes from
equi-joins against the club tables.  Lookups by a computed key (lower-cased
e-mail, exact QR text) are still equi-joins, so no nested-loop join is ever
planned.  Rows repeating a ``seq`` are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubspark.functions.columns import (
    blank_to_null, blanks_to_null, date_text, is_admin, iso_date, midnight, only_digits_to_long,
    trim_ws, ts_text, utc_date, valid_hhmm, valid_iso_date,
)
from clubspark.operators.windows import latest_membership
from clubspark.sources.requests import body_object, distinct_seq, int_field, route, text_field, true_field, query_param

WRITE_METHODS = ["POST", "PUT", "PATCH", "DELETE"]
# Three-segment routes whose middle segment is a path parameter.
ACTION_SUFFIXES = ["confirm-email", "cancel", "retry", "block", "unblock"]


def typed_requests(rows: DataFrame) -> DataFrame:
    """Type write requests by route (no de-duplication): seq, ts, method, route, path_param, body_valid, body.

    The route replaces the id segment of action paths and of two-segment PUT
    and DELETE paths with ':id'.  A body is valid when absent or a JSON object.
    """
    path = F.split_part(F.col("path"), F.lit("?"), F.lit(1))
    segs = F.split(path, "/")
    n = F.size(segs) - 1
    templated = ((n == 3) & F.element_at(segs, 4).isin(*ACTION_SUFFIXES)) | (
        (n == 2) & F.col("method").isin("PUT", "DELETE")
    )
    return rows.where(F.col("method").isin(*WRITE_METHODS)).select(
        "seq", "ts", "method",
        F.when(templated, F.regexp_replace(path, r"^(/[^/]*)/[^/]*", "$1/:id")).otherwise(path).alias("route"),
        F.when(templated, F.element_at(segs, 3)).alias("path_param"),
        (F.col("body").isNull() | body_object("body").isNotNull()).alias("body_valid"),
        "body",
    )


def parse_api_requests(api: DataFrame) -> DataFrame:
    """Distinct-seq write requests typed by route (see ``typed_requests``)."""
    return typed_requests(api.where(F.col("method").isin(*WRITE_METHODS)).dropDuplicates(["seq"]))


def equipment_detail(api: DataFrame, equipment: DataFrame) -> DataFrame:
    """Logged single-item lookups with the item's catalogue row, or found = false."""
    looks = route(api, "GET", pattern=r"/equipment/([^/]+)", strip_query=True).select(
        "seq", only_digits_to_long("p1").alias("equipment_id")
    )
    eq = blanks_to_null(equipment).select(
        "equipment_id", "equipment_name", "description", "availability_status",
        date_text("created_at").alias("created_at"), F.lit(True).alias("__found"),
    )
    return looks.join(eq, "equipment_id", "left").select(
        "seq", "equipment_id", F.coalesce("__found", F.lit(False)).alias("found"), "equipment_name", "description",
        "availability_status", "created_at",
    )


def equipment_availability(api: DataFrame, equipment: DataFrame, booking: DataFrame) -> DataFrame:
    """Logged availability lookups: the item's name, status and booked (non-cancelled) slots that day.

    Slots are gathered only for the (item, day) pairs that were asked for; the
    list is the answer itself and holds one item-day's bookings.
    """
    looks = route(api, "GET", pattern=r"/equipment/([^/]+)/availability", strip_query=True)
    d = blank_to_null(query_param("path", "date"))
    looks = looks.select(
        "seq", only_digits_to_long("p1").alias("equipment_id"),
        F.when(d.isNull(), utc_date("ts")).otherwise(iso_date(d)).alias("day"),
        (d.isNotNull() & ~valid_iso_date(d)).alias("__bad_date"),
    )
    eq = equipment.select("equipment_id", "equipment_name", "availability_status", F.lit(True).alias("__found"))
    answered = looks.join(eq, "equipment_id", "left").withColumn(
        "status",
        F.when(F.col("__bad_date"), "INVALID_DATE").when(F.col("__found").isNull(), "NOT_FOUND").otherwise("OK"),
    )
    wanted = answered.where(F.col("status") == "OK").select("equipment_id", F.col("day").alias("booking_date")).distinct()
    slots = (
        booking.where(F.col("booking_status").isNull() | (F.col("booking_status") != "cancelled"))
        .join(wanted, ["equipment_id", "booking_date"], "left_semi")
        .groupBy("equipment_id", F.col("booking_date").alias("day"))
        .agg(
            F.transform(
                F.sort_array(F.collect_list(F.struct(
                    "start_time", "end_time", "booking_id",
                    F.struct("start_time", "end_time", "booking_status").alias("v"),
                ))),
                lambda x: x["v"],
            ).alias("__slots")
        )
    )
    ok = F.col("status") == "OK"
    return answered.join(slots, ["equipment_id", "day"], "left").select(
        "seq", "equipment_id", F.when(F.col("status") != "INVALID_DATE", date_text("day")).alias("day"), "status",
        F.when(ok, F.col("equipment_name")).alias("equipment_name"),
        F.when(ok, F.col("availability_status")).alias("availability_status"),
        F.when(ok, F.coalesce("__slots", F.array().cast(
            "array<struct<start_time:string,end_time:string,booking_status:string>>"))).alias("slots"),
    )


def visible_rows(api: DataFrame, booking: DataFrame, equipment: DataFrame, student: DataFrame) -> DataFrame:
    """Owner-or-admin visibility of logged single-booking lookups: OK, FORBIDDEN or NOT_FOUND."""
    looks = route(api, "GET", pattern=r"/bookings/([^/]+)").select(
        "seq", "actor_id", only_digits_to_long("p1").alias("booking_id")
    )
    viewable = (
        booking.select("booking_id", "student_id", "equipment_id")
        .join(equipment.select("equipment_id"), "equipment_id", "left_semi")
        .join(student.select("student_id"), "student_id", "left_semi")
        .select("booking_id", F.col("student_id").alias("__owner"))
    )
    return looks.join(viewable, "booking_id", "left").select(
        "seq", "booking_id",
        F.when(F.col("__owner").isNull(), "NOT_FOUND")
        .when(is_admin("actor_id") | (F.col("actor_id") == F.col("__owner")), "OK")
        .otherwise("FORBIDDEN").alias("outcome"),
    )


def _renewal_answers(looks: DataFrame, key: str, token: DataFrame, student: DataFrame,
                     membership: DataFrame) -> DataFrame:
    """Join lookups (seq, <key>) to renewal tokens whose student exists, plus the latest membership."""
    tok = (
        token.where(F.col("token_type") == "membership_renewal")
        .select("token_id", "token_value", "student_id", "is_used", "expires_at", F.col("token_id").alias("__tid"))
        .join(student.select("student_id", "first_name", "last_name", "email"), "student_id")
    )
    tok = tok.join(looks.select(key).distinct(), key, "left_semi")
    rest = [c for c in tok.columns if c != key]
    first = tok.groupBy(key).agg(F.min_by(F.struct(*rest), F.col("token_id")).alias("t")).select(key, "t.*")
    latest = latest_membership(membership).select(
        "student_id", "membership_id", "membership_number", F.col("status").alias("membership_status"),
        date_text("end_date").alias("membership_end_date"),
    )
    return (
        looks.join(first, key, "left")
        .join(latest, "student_id", "left")
        .select(
            "seq", F.col("__tid").isNotNull().alias("found"), F.col("__tid").alias("renewal_id"), "student_id",
            "first_name", "last_name", "email", "is_used", "expires_at", "membership_id", "membership_number",
            "membership_status", "membership_end_date",
        )
    )


def renewal_by_token(api: DataFrame, token: DataFrame, student: DataFrame, membership: DataFrame) -> DataFrame:
    """Renewal-link lookups by token value: the token's state, the member and their latest membership."""
    looks = route(api, "GET", pattern=r"/memberships/renew/([^/]+)").select("seq", F.col("p1").alias("token_value"))
    return _renewal_answers(looks, "token_value", token, student, membership)


def renewal_by_id(api: DataFrame, token: DataFrame, student: DataFrame, membership: DataFrame) -> DataFrame:
    """Renewal lookups by renewal id, which is the renewal token's id."""
    looks = route(api, "GET", pattern=r"/renewals/([^/]+)").select("seq", only_digits_to_long("p1").alias("token_id"))
    return _renewal_answers(looks, "token_id", token, student, membership)


def member_by_email(api: DataFrame, student: DataFrame, membership: DataFrame) -> DataFrame:
    """Case-insensitive member lookups by e-mail; accounts differing only in case all answer."""
    looks = route(api, "GET", prefix="/members/by-email/").select(
        "seq", F.lower(F.substring("path", len("/members/by-email/") + 1, 1 << 30)).alias("__key")
    )
    s = blanks_to_null(student).withColumn("__key", F.lower("email"))
    latest = latest_membership(membership).select(
        "student_id", "membership_number", F.col("status").alias("membership_status"),
        date_text("end_date").alias("membership_end_date"),
    )
    return (
        looks.join(s, "__key")
        .join(latest, "student_id", "left")
        .select(
            "seq", "student_id", "first_name", "last_name", "email", "phone_number", "account_status",
            ts_text("created_at").alias("created_at"), "membership_number", "membership_status",
            "membership_end_date",
        )
    )


CARD_NOT_FOUND = "Card not found or QR code is invalid."
CARD_VALID = "Valid membership card."
CARD_INACTIVE = "Membership is not active or has expired."


def verify_cards(api: DataFrame, card: DataFrame, membership: DataFrame, student: DataFrame) -> DataFrame:
    """Check every logged card scan: exact card number or exact QR text, lowest card id wins.

    The OR of the two matches is split into two equi-joins and a union, which
    keeps both as hash or sort-merge joins instead of a nested loop.
    """
    scans = card_scans(api)
    holders = (
        card.select("card_id", "membership_id", "card_number", "qr_code_data")
        .join(membership.select("membership_id", "student_id", "membership_number", "status", "start_date",
                                "end_date"), "membership_id")
        .join(student.select("student_id", "first_name", "last_name"), "student_id")
    )
    by_number = scans.join(holders.withColumn("payload", F.col("card_number")), "payload")
    by_qr = scans.join(holders.where(F.col("qr_code_data").isNotNull()).withColumn("payload", F.col("qr_code_data")),
                       "payload")
    cols = ["seq", "card_id", "card_number", "first_name", "last_name", "student_id", "membership_number", "status",
            "start_date", "end_date"]
    matched = (
        by_number.select(*cols).unionByName(by_qr.select(*cols))
        .groupBy("seq").agg(F.min_by(F.struct(*cols[1:]), F.col("card_id")).alias("m"))
        .select("seq", "m.*")
    )
    return scan_answers(scans, matched)


def card_scans(api: DataFrame) -> DataFrame:
    """seq, ts and payload (the rest of the path as is) of every logged card scan."""
    return route(api, "GET", prefix="/cards/verify/").select(
        "seq", "ts", F.substring("path", len("/cards/verify/") + 1, 1 << 30).alias("payload")
    )


def scan_answers(scans: DataFrame, matched: DataFrame) -> DataFrame:
    """The answer to each scan, given the card matched by some of them (one row per seq) with its holder."""
    valid = (F.col("status") == "active") & (midnight("end_date") >= F.col("ts"))
    return scans.join(matched, "seq", "left").select(
        "seq",
        F.coalesce(F.col("card_id").isNotNull() & valid, F.lit(False)).alias("valid"),
        F.when(F.col("card_id").isNull(), CARD_NOT_FOUND).when(valid, CARD_VALID).otherwise(CARD_INACTIVE)
        .alias("message"),
        "card_number",
        F.when(F.col("card_id").isNotNull(), F.concat_ws(" ", "first_name", "last_name")).alias("member_name"),
        "student_id", "membership_number", F.col("status").alias("membership_status"),
        date_text("start_date").alias("valid_from"), date_text("end_date").alias("valid_until"),
    )


def _active_members(membership: DataFrame) -> DataFrame:
    return membership.where(F.col("status") == "active").select("student_id").distinct()


def with_active_membership(api: DataFrame, membership: DataFrame) -> DataFrame:
    """The gate before booking: does the signed-in caller hold any active membership?"""
    reqs = route(api, "POST", exact="/bookings").select("seq", "actor_id")
    active = _active_members(membership).select(F.col("student_id").alias("actor_id"), F.lit(True).alias("__a"))
    return reqs.join(active, "actor_id", "left").select(
        "seq", "actor_id", F.coalesce("__a", F.lit(False)).alias("has_active_membership"),
        F.when(F.col("__a").isNull(), "MEMBERSHIP_REQUIRED").alias("error_code"),
    )


def _registrations(api: DataFrame) -> DataFrame:
    reqs = route(api, "POST", exact="/registrations").withColumn("v", body_object("body"))
    return reqs.where(F.col("v").isNotNull())


def duplicate_registrations(api: DataFrame, student: DataFrame) -> DataFrame:
    """Registration requests whose student number or e-mail (any case) already belongs to a member."""
    reqs = _registrations(api).select(
        "seq", text_field("v", "studentNumber").alias("student_id"),
        F.lower(text_field("v", "universityEmail")).alias("__email"),
    )
    ids = student.select("student_id", F.lit(True).alias("__id"))
    emails = student.select(F.lower("email").alias("__email")).distinct().withColumn("__em", F.lit(True))
    m = reqs.join(ids, "student_id", "left").join(emails, "__email", "left")
    return m.where(F.col("__id").isNotNull() | F.col("__em").isNotNull()).select(
        "seq",
        F.when(F.col("__id").isNotNull() & F.col("__em").isNotNull(), "both")
        .when(F.col("__id").isNotNull(), "id").otherwise("email").alias("matched_on"),
    )


def match_roster(api: DataFrame, roster: DataFrame) -> DataFrame:
    """Registration requests found on the enrolment roster on number, names, birth date and e-mail."""
    reqs = _registrations(api).select(
        "seq", text_field("v", "studentNumber").alias("student_number"),
        trim_ws(text_field("v", "firstName")).alias("fn"), trim_ws(text_field("v", "lastName")).alias("ln"),
        iso_date(text_field("v", "dateOfBirth")).alias("dob"), F.lower(text_field("v", "universityEmail")).alias("em"),
    )
    r = roster.select(
        "student_number", trim_ws("first_name").alias("rfn"), trim_ws("last_name").alias("rln"),
        F.col("date_of_birth").alias("rdob"), F.lower("university_email").alias("rem"),
    )
    hit = (
        reqs.join(r, "student_number")
        .where((F.col("fn") == F.col("rfn")) & (F.col("ln") == F.col("rln")) & (F.col("dob") == F.col("rdob"))
               & (F.col("em") == F.col("rem")))
        .select("seq").distinct().withColumn("__hit", F.lit(True))
    )
    return reqs.select("seq").join(hit, "seq", "left").select(
        "seq", F.coalesce("__hit", F.lit(False)).alias("on_roster")
    )


TOKEN_ROUTES = [
    ("/registrations/([^/]+)/confirm-email", "email_verification"),
    ("/auth/reset-password", "password_reset"),
    ("/memberships/renew/confirm", "membership_renewal"),
]


def token_requests(api: DataFrame) -> DataFrame:
    """Token redemption requests of the three routes: seq, ts, token_type, token, owner (confirm only)."""
    parts = []
    for pattern, ttype in TOKEN_ROUTES:
        r = route(api, "POST", pattern=pattern)
        owner = F.col("p1") if "(" in pattern else F.lit(None).cast("string")
        parts.append(r.select(
            "seq", "ts", F.lit(ttype).alias("token_type"), text_field(body_object("body"), "token").alias("token"),
            owner.alias("owner"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def valid_token_matches(reqs: DataFrame, token: DataFrame) -> DataFrame:
    """(seq, token_id) for every token valid for a request at its ts: value, type, unused, unexpired, owner."""
    t = token.select(F.col("token_value").alias("token"), "token_type", "token_id", F.col("student_id").alias("__sid"),
                     "is_used", "expires_at")
    return (
        reqs.join(t, ["token", "token_type"])
        .where((F.col("is_used") == 0) & (F.col("expires_at") > F.col("ts"))
               & (F.col("owner").isNull() | (F.col("owner") == F.col("__sid"))))
        .select("seq", "token_id", F.col("__sid").alias("token_student"))
    )


def valid_tokens(api: DataFrame, token: DataFrame) -> DataFrame:
    """Each token redemption request with the lowest valid token id at its time, or NULL."""
    reqs = token_requests(api)
    best = valid_token_matches(reqs, token).groupBy("seq").agg(F.min("token_id").alias("token_id"))
    return reqs.select("seq").join(best, "seq", "left")


def login_eligibility(api: DataFrame, student: DataFrame) -> DataFrame:
    """Outcome and role of each login attempt from the account status and the password check."""
    reqs = route(api, "POST", exact="/auth/login").withColumn("v", body_object("body")).select(
        "seq", F.try_variant_get("v", "$.userId", "string").alias("user_id"),
        true_field("v", "passwordOk").alias("password_ok")
    )
    s = student.select(F.col("student_id").alias("user_id"), "account_status", F.lit(True).alias("__known"))
    st = F.col("account_status")
    outcome = (
        F.when(F.col("__known").isNull(), "INVALID_CREDENTIALS")
        .when(st == "blocked", "ACCOUNT_BLOCKED")
        .when(st.isin("pending", "unverified"), "ACCOUNT_NOT_VERIFIED")
        .when(~F.col("password_ok"), "INVALID_CREDENTIALS")
        .otherwise("OK")
    )
    return reqs.join(s, "user_id", "left").select(
        "seq", "user_id", outcome.alias("outcome"),
    ).withColumn("role", F.when(F.col("outcome") == "OK", F.when(is_admin("user_id"), "admin").otherwise("student")))


CLIENT_ID = "club-portal"


def principals_from_claims(api: DataFrame, client_id: str = CLIENT_ID) -> DataFrame:
    """Flatten decoded identity claims: principal id, ordered distinct roles, admin flag, e-mail."""
    rows = api.where(F.col("claims").isNotNull()).dropDuplicates(["seq"]).withColumn("c", body_object("claims"))
    rows = rows.where(F.col("c").isNotNull())
    realm = F.try_variant_get("c", "$.realm_access.roles", "array<string>")
    client = F.try_variant_get("c", f"$.resource_access['{client_id}'].roles", "array<string>")
    empty = F.array().cast("array<string>")
    roles = F.array_distinct(F.concat(F.coalesce(realm, empty), F.coalesce(client, empty)))
    return rows.select(
        "seq",
        F.coalesce(F.try_variant_get("c", "$.preferred_username", "string"),
                   F.try_variant_get("c", "$.sub", "string")).alias("principal_id"),
        F.try_variant_get("c", "$.email", "string").alias("email"),
        roles.alias("roles"),
    ).withColumn("is_admin", F.array_contains("roles", "admin"))


BOOKING_FIELDS = ["studentId", "equipmentId", "bookingDate", "startTime", "endTime"]


def booking_rule_failures(v, trim_student: bool = True):
    """Per booking field, a Column that is true when the field breaks its input rule."""
    sid = text_field(v, "studentId")
    if trim_student:
        sid = blank_to_null(trim_ws(sid))
    eq = int_field(v, "equipmentId")
    return {
        "studentId": sid.isNull(),
        "equipmentId": F.coalesce(eq < 1, F.lit(True)),
        "bookingDate": ~valid_iso_date(text_field(v, "bookingDate")),
        "startTime": ~valid_hhmm(text_field(v, "startTime")),
        "endTime": ~valid_hhmm(text_field(v, "endTime")),
    }


def validate_commands(api: DataFrame) -> DataFrame:
    """Every failed input rule of each booking request, in rule order (not just the first)."""
    reqs = route(api, "POST", exact="/bookings").withColumn("v", body_object("body"))
    fails = booking_rule_failures(F.col("v"))
    all_fail = F.array(*[F.lit(f) for f in BOOKING_FIELDS])
    checked = F.array_compact(F.array(*[F.when(fails[f], F.lit(f)) for f in BOOKING_FIELDS]))
    return reqs.select(
        "seq", F.when(F.col("v").isNull(), all_fail).otherwise(checked).alias("failed_fields")
    )


LIST_ROUTES = ["/members", "/payments", "/notifications", "/bookings"]


def list_requests(api: DataFrame) -> DataFrame:
    """Distinct logged list requests: the log's columns, route, status, page and limit_used.

    Numbers outside the range of an int count as its nearest value, so they are refused or
    past the end like other large numbers.
    """
    path = F.split_part(F.col("path"), F.lit("?"), F.lit(1))
    reqs = api.where(F.col("method") == "GET").withColumn("route", path).where(F.col("route").isin(*LIST_ROUTES))

    def whole(name):
        raw = query_param("path", name)
        near = F.least(F.greatest(raw.try_cast("double"), F.lit(-(2.0**31))), F.lit(2.0**31 - 1))
        return F.when(raw.rlike(r"^[+-]?[0-9]+\z"), near.cast("int"))

    return distinct_seq(reqs).withColumns({
        "status": F.when(F.col("route") != "/notifications", blank_to_null(query_param("path", "status"))),
        "page": F.coalesce(whole("page"), F.lit(1)),
        "limit_used": F.coalesce(whole("limit"), F.lit(20)),
    })


def bad_paging() -> Column:
    """Whether a list request asks for a page or page size that is not allowed."""
    return (F.col("limit_used") < 1) | (F.col("limit_used") > 100) | (F.col("page") < 1)


def page_totals(api: DataFrame, student: DataFrame, payment: DataFrame, notification: DataFrame,
                booking: DataFrame) -> DataFrame:
    """Logged admin list requests answered with the filtered total and page count, or VALIDATION_ERROR.

    Totals come from one small count-per-status table per list (a handful of
    rows), so the requests never join the base tables themselves.
    """
    reqs = list_requests(api).select("seq", "route", "status", "page", "limit_used")
    counts = (
        student.groupBy(F.col("account_status").alias("status")).count().withColumn("route", F.lit("/members"))
        .unionByName(payment.groupBy(F.col("payment_status").alias("status")).count().withColumn("route", F.lit("/payments")))
        .unionByName(booking.groupBy(F.col("booking_status").alias("status")).count().withColumn("route", F.lit("/bookings")))
        .unionByName(notification.groupBy(F.lit(None).cast("string").alias("status")).count()
                     .withColumn("route", F.lit("/notifications")))
    )
    totals_all = counts.groupBy("route").agg(F.sum("count").alias("__all"))
    paid_alias = counts.where((F.col("route") == "/payments") & F.col("status").isin("success", "successful")).agg(
        F.sum("count").alias("count")).select(F.lit("/payments").alias("route"), F.lit("success").alias("status"), "count")
    exact = counts.where(~((F.col("route") == "/payments") & (F.col("status") == "success"))).unionByName(paid_alias)
    bad = bad_paging()
    total = F.when(F.col("status").isNull(), F.coalesce("__all", F.lit(0))).otherwise(F.coalesce("count", F.lit(0)))
    return (
        reqs.join(exact, ["route", "status"], "left")
        .join(totals_all, "route", "left")
        .select(
            "seq", "route", "page", "limit_used",
            F.when(~bad, total).cast("long").alias("total"),
            F.when(~bad, F.ceil(total / F.col("limit_used"))).cast("long").alias("pages"),
            F.when(bad, "VALIDATION_ERROR").alias("error_code"),
        )
    )


def request_traffic_hourly(api: DataFrame) -> DataFrame:
    """Per UTC hour and API area: requests, distinct clients, writes and signed-in requests."""
    path = F.split_part(F.col("path"), F.lit("?"), F.lit(1))
    rows = api.select("seq", "ts", "client", "method", "actor_id", "path").dropDuplicates(["seq"])
    return rows.groupBy(
        F.date_trunc("hour", "ts").alias("hour"),
        F.concat(F.lit("/"), F.split_part(path, F.lit("/"), F.lit(2))).alias("area"),
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("client").alias("clients"),
        F.count_if(F.col("method") != "GET").alias("writes"),
        F.count_if(F.col("actor_id").isNotNull()).alias("signed_in"),
    )


def approx_daily_active_users(api: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct signed-in users per UTC day.

    HyperLogLog sketches are idempotent under repeated rows, so the copies in
    the log need no de-duplication shuffle; each task merges partial sketches.
    """
    return (
        api.where(F.col("actor_id").isNotNull())
        .groupBy(utc_date("ts").alias("day"))
        .agg(F.approx_count_distinct("actor_id", rsd).cast("double").alias("active_users"))
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what each
# answer holds; tests compare the DataFrame operators with it.
_OBJ = "(json_valid(body) AND json_type(body) = 'OBJECT')"

EQUIPMENT_DETAIL_SQL = """
WITH l AS (
  SELECT DISTINCT seq, regexp_extract(split_part(path, '?', 1), '^/equipment/([^/]+)$', 1) AS x
  FROM api_request WHERE method = 'GET' AND regexp_full_match(split_part(path, '?', 1), '/equipment/[^/]+')),
k AS (SELECT seq, CASE WHEN regexp_full_match(x, '[0-9]+') THEN TRY_CAST(x AS BIGINT) END AS equipment_id FROM l)
SELECT k.seq, k.equipment_id, e.equipment_id IS NOT NULL AS found, nullif(e.equipment_name, '') AS equipment_name,
       nullif(e.description, '') AS description, nullif(e.availability_status, '') AS availability_status,
       strftime(e.created_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS created_at
FROM k LEFT JOIN equipment e ON e.equipment_id = k.equipment_id
"""

EQUIPMENT_AVAILABILITY_SQL = """
WITH l AS (
  SELECT DISTINCT seq, ts, path FROM api_request
  WHERE method = 'GET' AND regexp_full_match(split_part(path, '?', 1), '/equipment/[^/]+/availability')),
p AS (
  SELECT seq, ts, regexp_extract(split_part(path, '?', 1), '^/equipment/([^/]+)/availability$', 1) AS x,
         CASE WHEN regexp_matches(split_part(path, '?', 2), '(^|&)date=')
              THEN nullif(regexp_extract(split_part(path, '?', 2), '(^|&)date=([^&]*)', 2), '') END AS d
  FROM l),
q AS (
  SELECT seq, CASE WHEN regexp_full_match(x, '[0-9]+') THEN TRY_CAST(x AS BIGINT) END AS equipment_id,
         CASE WHEN d IS NULL THEN CAST(ts AT TIME ZONE 'UTC' AS DATE)
              WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d AS DATE) END AS day,
         d IS NOT NULL AND (NOT regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(d AS DATE) IS NULL) AS bad
  FROM p)
SELECT q.seq, q.equipment_id, CASE WHEN NOT q.bad THEN strftime(q.day, '%Y-%m-%d') END AS day,
       CASE WHEN q.bad THEN 'INVALID_DATE' WHEN e.equipment_id IS NULL THEN 'NOT_FOUND' ELSE 'OK' END AS status,
       CASE WHEN NOT q.bad THEN e.equipment_name END AS equipment_name,
       CASE WHEN NOT q.bad THEN e.availability_status END AS availability_status,
       CASE WHEN NOT q.bad AND e.equipment_id IS NOT NULL THEN coalesce((
         SELECT list({'start_time': b.start_time, 'end_time': b.end_time, 'booking_status': b.booking_status}
                     ORDER BY b.start_time, b.end_time, b.booking_id)
         FROM booking b WHERE b.equipment_id = q.equipment_id AND b.booking_date = q.day
           AND (b.booking_status IS NULL OR b.booking_status <> 'cancelled')), []) END AS slots
FROM q LEFT JOIN equipment e ON e.equipment_id = q.equipment_id
"""

VISIBLE_ROWS_SQL = """
WITH l AS (
  SELECT DISTINCT seq, actor_id, regexp_extract(path, '^/bookings/([^/]+)$', 1) AS x
  FROM api_request WHERE method = 'GET' AND regexp_full_match(path, '/bookings/[^/]+')),
k AS (SELECT seq, actor_id, CASE WHEN regexp_full_match(x, '[0-9]+') THEN TRY_CAST(x AS BIGINT) END AS booking_id FROM l),
v AS (SELECT b.booking_id, b.student_id FROM booking b
      WHERE EXISTS (SELECT 1 FROM equipment e WHERE e.equipment_id = b.equipment_id)
        AND EXISTS (SELECT 1 FROM student s WHERE s.student_id = b.student_id))
SELECT k.seq, k.booking_id,
       CASE WHEN v.booking_id IS NULL THEN 'NOT_FOUND'
            WHEN k.actor_id IN ('STAFF001', 'STAFF002', 'STAFF003') OR k.actor_id = v.student_id THEN 'OK'
            ELSE 'FORBIDDEN' END AS outcome
FROM k LEFT JOIN v ON v.booking_id = k.booking_id
"""

WITH_ACTIVE_MEMBERSHIP_SQL = """
WITH r AS (SELECT DISTINCT seq, actor_id FROM api_request WHERE method = 'POST' AND path = '/bookings'),
f AS (SELECT seq, actor_id, EXISTS (SELECT 1 FROM membership m WHERE m.student_id = r.actor_id AND m.status = 'active')
        AS has_active_membership FROM r)
SELECT seq, actor_id, has_active_membership,
       CASE WHEN NOT has_active_membership THEN 'MEMBERSHIP_REQUIRED' END AS error_code FROM f
"""

VERIFY_CARDS_SQL = """
WITH s AS (SELECT DISTINCT seq, ts, substr(path, 15) AS payload FROM api_request
           WHERE method = 'GET' AND starts_with(path, '/cards/verify/')),
h AS (SELECT c.card_id, c.card_number, c.qr_code_data, m.status, m.start_date, m.end_date, m.membership_number,
             m.student_id, st.first_name, st.last_name
      FROM membership_card c JOIN membership m ON m.membership_id = c.membership_id
      JOIN student st ON st.student_id = m.student_id),
best AS (SELECT s.seq, min(h.card_id) AS card_id FROM s JOIN h ON h.card_number = s.payload OR h.qr_code_data = s.payload
         GROUP BY s.seq),
j AS (SELECT s.seq, s.ts, h.* FROM s LEFT JOIN best ON best.seq = s.seq LEFT JOIN h ON h.card_id = best.card_id)
SELECT seq,
       coalesce(card_id IS NOT NULL AND status = 'active' AND (CAST(end_date AS TIMESTAMP) AT TIME ZONE 'UTC') >= ts, false) AS valid,
       CASE WHEN card_id IS NULL THEN 'Card not found or QR code is invalid.'
            WHEN status = 'active' AND (CAST(end_date AS TIMESTAMP) AT TIME ZONE 'UTC') >= ts THEN 'Valid membership card.'
            ELSE 'Membership is not active or has expired.' END AS message,
       card_number, CASE WHEN card_id IS NOT NULL THEN first_name || ' ' || last_name END AS member_name, student_id,
       membership_number, status AS membership_status, strftime(start_date, '%Y-%m-%d') AS valid_from,
       strftime(end_date, '%Y-%m-%d') AS valid_until
FROM j
"""

DUPLICATE_REGISTRATIONS_SQL = f"""
WITH r AS (SELECT DISTINCT seq, body FROM api_request WHERE method = 'POST' AND path = '/registrations'),
x AS (SELECT seq, nullif(json_extract_string(body, '$.studentNumber'), '') AS sn,
             lower(nullif(json_extract_string(body, '$.universityEmail'), '')) AS em
      FROM r WHERE {_OBJ}),
m AS (SELECT seq, EXISTS (SELECT 1 FROM student s WHERE s.student_id = x.sn) AS i,
             EXISTS (SELECT 1 FROM student s WHERE lower(s.email) = x.em) AS e FROM x)
SELECT seq, CASE WHEN i AND e THEN 'both' WHEN i THEN 'id' ELSE 'email' END AS matched_on FROM m WHERE i OR e
"""

LOGIN_ELIGIBILITY_SQL = f"""
WITH r AS (SELECT DISTINCT seq, body FROM api_request WHERE method = 'POST' AND path = '/auth/login'),
x AS (SELECT seq,
        CASE WHEN {_OBJ} THEN json_extract_string(body, '$.userId') END AS user_id,
        coalesce(CASE WHEN {_OBJ} THEN json_type(body, '$.passwordOk') = 'BOOLEAN'
                                      AND json_extract_string(body, '$.passwordOk') = 'true' END, false) AS ok
      FROM r),
o AS (SELECT x.seq, x.user_id,
        CASE WHEN s.student_id IS NULL THEN 'INVALID_CREDENTIALS'
             WHEN s.account_status = 'blocked' THEN 'ACCOUNT_BLOCKED'
             WHEN s.account_status IN ('pending', 'unverified') THEN 'ACCOUNT_NOT_VERIFIED'
             WHEN NOT x.ok THEN 'INVALID_CREDENTIALS' ELSE 'OK' END AS outcome
      FROM x LEFT JOIN student s ON s.student_id = x.user_id)
SELECT seq, user_id, outcome,
       CASE WHEN outcome = 'OK' THEN CASE WHEN user_id IN ('STAFF001', 'STAFF002', 'STAFF003') THEN 'admin'
                                          ELSE 'student' END END AS role
FROM o
"""

VALID_TOKENS_SQL = f"""
WITH r AS (SELECT DISTINCT seq, ts, path, body FROM api_request WHERE method = 'POST'),
q AS (
  SELECT seq, ts, 'email_verification' AS tt, regexp_extract(path, '^/registrations/([^/]+)/confirm-email$', 1) AS owner,
         body FROM r WHERE regexp_full_match(path, '/registrations/[^/]+/confirm-email')
  UNION ALL SELECT seq, ts, 'password_reset', NULL, body FROM r WHERE path = '/auth/reset-password'
  UNION ALL SELECT seq, ts, 'membership_renewal', NULL, body FROM r WHERE path = '/memberships/renew/confirm'),
t AS (SELECT seq, ts, tt, owner,
             CASE WHEN {_OBJ} THEN nullif(json_extract_string(body, '$.token'), '') END AS token FROM q)
SELECT t.seq, (SELECT min(v.token_id) FROM verification_token v
               WHERE v.token_value = t.token AND v.token_type = t.tt AND v.is_used = 0 AND v.expires_at > t.ts
                 AND (t.owner IS NULL OR v.student_id = t.owner)) AS token_id
FROM t
"""

MEMBER_BY_EMAIL_SQL = """
WITH l AS (SELECT DISTINCT seq, lower(substr(path, 19)) AS k FROM api_request
           WHERE method = 'GET' AND starts_with(path, '/members/by-email/')),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY start_date DESC,
                                                            membership_id DESC) AS rn FROM membership) WHERE rn = 1)
SELECT l.seq, s.student_id, nullif(s.first_name, '') AS first_name, nullif(s.last_name, '') AS last_name,
       nullif(s.email, '') AS email, nullif(s.phone_number, '') AS phone_number,
       nullif(s.account_status, '') AS account_status,
       strftime(s.created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS created_at,
       nullif(m.membership_number, '') AS membership_number, nullif(m.status, '') AS membership_status,
       strftime(m.end_date, '%Y-%m-%d') AS membership_end_date
FROM l JOIN student s ON lower(s.email) = l.k LEFT JOIN latest m ON m.student_id = s.student_id
"""

REQUEST_TRAFFIC_HOURLY_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, client, method, actor_id, path FROM api_request)
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, '/' || split_part(split_part(path, '?', 1), '/', 2) AS area,
       count(*) AS requests, count(DISTINCT client) AS clients, count(*) FILTER (WHERE method <> 'GET') AS writes,
       count(*) FILTER (WHERE actor_id IS NOT NULL) AS signed_in
FROM r GROUP BY 1, 2
"""

_RENEWAL_ANSWER = """
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY start_date DESC,
                                                            membership_id DESC) AS rn FROM membership) WHERE rn = 1),
tok AS (SELECT t.*, s.first_name, s.last_name, s.email FROM verification_token t
        JOIN student s ON s.student_id = t.student_id WHERE t.token_type = 'membership_renewal'),
best AS (SELECT l.seq, (SELECT min(tok.token_id) FROM tok WHERE tok.{key} = l.k) AS token_id FROM l)
SELECT best.seq, best.token_id IS NOT NULL AS found, tok.token_id AS renewal_id, tok.student_id, tok.first_name,
       tok.last_name, tok.email, tok.is_used, tok.expires_at, m.membership_id, m.membership_number,
       m.status AS membership_status, strftime(m.end_date, '%Y-%m-%d') AS membership_end_date
FROM best LEFT JOIN tok ON tok.token_id = best.token_id LEFT JOIN latest m ON m.student_id = tok.student_id
"""

RENEWAL_BY_TOKEN_SQL = """
WITH l AS (SELECT DISTINCT seq, regexp_extract(path, '^/memberships/renew/([^/]+)$', 1) AS k FROM api_request
           WHERE method = 'GET' AND regexp_full_match(path, '/memberships/renew/[^/]+')),
""" + _RENEWAL_ANSWER.format(key="token_value")

RENEWAL_BY_ID_SQL = """
WITH l0 AS (SELECT DISTINCT seq, regexp_extract(path, '^/renewals/([^/]+)$', 1) AS x FROM api_request
            WHERE method = 'GET' AND regexp_full_match(path, '/renewals/[^/]+')),
l AS (SELECT seq, CASE WHEN regexp_full_match(x, '[0-9]+') THEN TRY_CAST(x AS BIGINT) END AS k FROM l0),
""" + _RENEWAL_ANSWER.format(key="token_id")
