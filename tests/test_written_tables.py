"""The tables that the command jobs write, against plain rows changed one accepted command at a time.

Which commands are accepted comes from the models; each function below applies one of them.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from clubspark.plans import commands as C
from clubspark.plans import upkeep
from clubspark.sources.writers import read_written
from tests import models

KEYS = {"student": "student_id", "verification_token": "token_id", "payment": "payment_id", "membership": "membership_id",
        "membership_card": "card_id", "equipment": "equipment_id", "booking": "booking_id", "notification": "notification_id"}
#: Values that are random or free text in new rows.
FREE = {"token_value", "card_number", "qr_code_data", "message"}


def redeem(t, c, kind, owner=None):
    fits = [r for r in t["verification_token"].values() if r["token_value"] == models.text(c["b"], "token") and r["token_type"] == kind
            and r["is_used"] == 0 and r["expires_at"] > c["ts"] and owner in (None, r["student_id"])]
    token = min(fits, key=lambda r: r["token_id"])
    token["is_used"] = 1
    return token["student_id"]


def where(table, **values):
    return [r for r in table.values() if all(r[k] == v for k, v in values.items())]


def remove(table, **values):
    for r in where(table, **values):
        del table[next(k for k, v in table.items() if v is r)]


def year_on(day):
    return models.add_months_keep_end(day, 12)


def confirm(t, c, out):
    t["student"][redeem(t, c, "email_verification", c["groups"][0])]["account_status"] = "verified"


def reset(t, c, out):
    t["student"][redeem(t, c, "password_reset")]["password_hash"] = models.text(c["b"], "newPasswordHash")


def block(t, c, out):
    t["student"][c["groups"][0]]["account_status"] = "blocked"
    for m in where(t["membership"], student_id=c["groups"][0], status="active"):
        m["status"] = "blocked"


def unblock(t, c, out):
    t["student"][c["groups"][0]]["account_status"] = "active"
    for m in where(t["membership"], student_id=c["groups"][0], status="blocked"):
        if m["end_date"] >= c["ts"].date():
            m["status"] = "active"


def delete_member(t, c, out):
    for m in where(t["membership"], student_id=c["groups"][0]):
        remove(t["membership_card"], membership_id=m["membership_id"])
    for name in ("membership", "booking", "payment", "notification", "verification_token", "student"):
        remove(t[name], student_id=c["groups"][0])


def delete_payment(t, c, out):
    remove(t["payment"], payment_id=models.digits(c["groups"][0]))
    remove(t["membership"], payment_id=models.digits(c["groups"][0]))


def delete_item(t, c, out):
    del t["equipment"][models.digits(c["groups"][0])]


def delete_row(t, c, out):
    table = {"bookings": "booking", "cards": "membership_card", "notifications": "notification"}[c["groups"][0]]
    del t[table][models.digits(c["groups"][1])]


def cancel(t, c, out):
    booking = t["booking"][models.digits(c["groups"][0])]
    booking["booking_status"] = "cancelled"
    for n in where(t["notification"], student_id=booking["student_id"], notification_type="booking_reminder", delivery_status="scheduled"):
        n["delivery_status"] = "pending"


def retry(t, c, out):
    t["notification"][out[2]]["delivery_status"] = "pending"


def pay(t, c, out):
    t["payment"][out[2]] = dict(payment_id=out[2], student_id=models.text(c["b"], "studentId"), amount=decimal.Decimal("100.00"),
                                payment_date=c["ts"], payment_status="pending", transaction_reference=out[3])


def _member(t, number, student_id, payment_id, name, day):
    t["membership"][number] = dict(membership_id=number, student_id=student_id, payment_id=payment_id, membership_number=name,
                                   start_date=day, end_date=year_on(day), renewal_date=None, status="active")


def activate(t, c, out):
    student = t["student"][models.text(c["b"], "studentId")]
    _member(t, out[2], student["student_id"], models.whole(c["b"], "paymentId"), out[3], c["ts"].date())
    if student["account_status"] != "blocked":
        student["account_status"] = "active"


def renew(t, c, out):
    _member(t, out[2], redeem(t, c, "membership_renewal"), None, out[3], c["ts"].date())


def book(t, c, out):
    b = c["b"]
    t["booking"][out[2]] = dict(
        booking_id=out[2], student_id=models.text(b, "studentId"), equipment_id=models.whole(b, "equipmentId"),
        booking_date=models.valid_date(models.text(b, "bookingDate")), start_time=models.text(b, "startTime"),
        end_time=models.text(b, "endTime"), booking_status="confirmed", created_at=c["ts"])


def card(t, c, out):
    t["membership_card"][out[2]] = dict(card_id=out[2], membership_id=models.whole(c["b"], "membershipId"), generated_at=c["ts"])


def notify(t, c, out):
    t["notification"][out[2]] = dict(
        notification_id=out[2], student_id=models.text(c["b"], "studentId"), notification_type=models.text(c["b"], "notificationType"),
        recipient_email=models.text(c["b"], "recipientEmail"), send_date=c["ts"], delivery_status="pending")


def _token(t, c, student_id, kind, hours):
    number = max(t["verification_token"], default=0) + 1
    t["verification_token"][number] = dict(token_id=number, student_id=student_id, token_type=kind, is_used=0, created_at=c["ts"],
                                           expires_at=c["ts"] + dt.timedelta(hours=hours))


def register(t, c, out):
    value = lambda k: models.text(c["b"], k)
    t["student"][out[2]] = dict(
        student_id=out[2], first_name=value("firstName").strip(), last_name=value("lastName").strip(),
        date_of_birth=models.valid_date(value("dateOfBirth")), email=value("universityEmail").lower(), password_hash=value("passwordHash"),
        phone_number=None, account_status="pending", created_at=c["ts"])
    _token(t, c, out[2], "email_verification", 24)


def resend(t, c, out):
    if out[2]:
        student_id, = [s["student_id"] for s in where(t["student"], email=models.text(c["b"], "universityEmail"))]
        for token in where(t["verification_token"], student_id=student_id, token_type="email_verification"):
            token["is_used"] = 1
        _token(t, c, student_id, "email_verification", 24)


def forget(t, c, out):
    if out[3]:
        _token(t, c, out[2], "password_reset", 1)


def ask_renewal(t, c, out):
    _token(t, c, models.text(c["b"], "studentId"), "membership_renewal", 48)


JOBS = [
    ("confirm_emails", "POST", "/registrations/([^/]+)/confirm-email", confirm), ("reset_passwords", "POST", "/auth/reset-password", reset),
    ("block_members", "PATCH", "/members/([^/]+)/block", block), ("unblock_members", "PATCH", "/members/([^/]+)/unblock", unblock),
    ("delete_members", "DELETE", "/members/([^/]+)", delete_member), ("delete_payments", "DELETE", "/payments/([^/]+)", delete_payment),
    ("delete_equipment", "DELETE", "/equipment/([^/]+)", delete_item),
    ("delete_by_key", "DELETE", "/(bookings|cards|notifications)/([^/]+)", delete_row),
    ("cancel_bookings", "PATCH", "/bookings/([^/]+)/cancel", cancel), ("retry_notifications", "POST", "/notifications/([^/]+)/retry", retry),
    ("initiate_payments", "POST", "/payments", pay), ("activate_memberships", "POST", "/memberships", activate),
    ("process_renewals", "POST", "/memberships/renew/confirm", renew), ("admit_bookings", "POST", "/bookings", book),
    ("issue_cards", "POST", "/cards", card), ("send_notifications", "POST", "/notifications/send", notify),
    ("register_students", "POST", "/registrations", register), ("resend_verifications", "POST", "/registrations/resend-verification", resend),
    ("request_password_resets", "POST", "/auth/forgot-password", forget), ("request_renewals", "POST", "/memberships/renew", ask_renewal),
]


@pytest.mark.parametrize("name,method,path,effect", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_written_tables(spark, request, tmp_path, scale, name, method, path, effect):
    tables_dir = request.getfixturevalue(scale)
    outcomes = getattr(models, name)(tables_dir)
    want = {table: {r[key]: r for r in models.load(tables_dir, table)} for table, key in KEYS.items()}
    for c in models.commands(models.load(tables_dir, "api_request"), method, path):
        if outcomes[c["seq"]][0]:
            effect(want, c, outcomes[c["seq"]])
    if name == "admit_bookings":
        columns = ["notification_id", "student_id", "notification_type", "message", "recipient_email", "send_date", "delivery_status"]
        want["notification"] |= {r[1]: dict(zip(columns, r[1:])) for r in models.schedule_reminders(tables_dir)}
    returned = getattr(C, name)(spark, tables_dir, str(tmp_path))
    assert {r["seq"]: r["accepted"] for r in returned.collect()} == {seq: out[0] for seq, out in outcomes.items()}
    written = sorted(p.name for p in (tmp_path / "tables").iterdir())
    for table in written:
        rows = [r.asDict() for r in read_written(spark, f"{tmp_path}/tables/{table}").collect()]
        got = {r[KEYS[table]]: r for r in rows}
        assert len(rows) == len(got) and set(got) == set(want[table]), table
        for key, row in want[table].items():
            free = FREE - set(row)  # what the expected row leaves open must at least be there
            assert all(got[key][c] for c in free & set(got[key]))
            assert {c: v for c, v in got[key].items() if c not in free} == row, (table, key)
    unchanged = {table: {r[key]: r for r in models.load(tables_dir, table)} for table, key in KEYS.items() if table not in written}
    assert all(want[table] == rows for table, rows in unchanged.items())
    if (tmp_path / "outbox").exists() and "verification_token" in written:
        sent = {r["token_value"] for r in spark.read.parquet(f"{tmp_path}/outbox").collect()}
        known = {r["token_value"] for r in models.load(tables_dir, "verification_token")}
        issued = {r["token_value"] for r in read_written(spark, f"{tmp_path}/tables/verification_token").collect()} - known
        assert sent == issued


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_equipment_is_added_and_edited(spark, request, tmp_path, scale):
    tables_dir = request.getfixturevalue(scale)
    log, given = models.load(tables_dir, "api_request"), models.load(tables_dir, "equipment")
    added, edited = ({r["equipment_id"]: dict(r) for r in given} for _ in range(2))
    new, outcomes = max(added), {}
    for c in models.commands(log, "POST", "/equipment"):
        name, status = models.text(c["b"], "equipmentName"), models.text(c["b"], "availabilityStatus") or "available"
        if not (name or "").strip() or status not in ("available", "unavailable", "maintenance", "retired"):
            outcomes[c["seq"]] = (False, "VALIDATION_ERROR", None, None)
            continue
        new += 1
        outcomes[c["seq"]] = (True, None, new, status)
        added[new] = dict(equipment_id=new, equipment_name=name, description=models.text(c["b"], "description"),
                          availability_status=status, created_at=c["ts"])
    got = C.add_equipment(spark, tables_dir, f"{tmp_path}/added").collect()
    assert {r["seq"]: tuple(r)[1:] for r in got} == outcomes

    outcomes = {}
    for c in models.commands(log, "PUT", "/equipment/([^/]+)"):
        names = {"equipmentName": "equipment_name", "description": "description", "availabilityStatus": "availability_status"}
        values = {column: models.text(c["b"], field) for field, column in names.items() if models.text(c["b"], field) is not None}
        item = edited.get(models.digits(c["groups"][0]))
        error = "NO_FIELDS" if not values else "NOT_FOUND" if item is None else None
        outcomes[c["seq"]] = (error is None, error, 0 if error else len(values))
        if error is None:
            item.update(values)
    got = C.patch_equipment(spark, tables_dir, f"{tmp_path}/edited").collect()
    assert {r["seq"]: tuple(r)[1:] for r in got} == outcomes
    for name, want in (("added", added), ("edited", edited)):
        rows = read_written(spark, f"{tmp_path}/{name}/tables/equipment").collect()
        assert sorted((r.asDict() for r in rows), key=lambda r: r["equipment_id"]) == [want[k] for k in sorted(want)]


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_checkout_requests_in_the_outbox(spark, request, tmp_path, scale):
    tables_dir = request.getfixturevalue(scale)
    students = {s["student_id"]: s for s in models.load(tables_dir, "student")}
    outcomes, want = models.initiate_payments(tables_dir), {}
    for c in models.commands(models.load(tables_dir, "api_request"), "POST", "/payments"):
        if outcomes[c["seq"]][0]:
            s, kind = students[c["b"]["studentId"]], c["b"]["paymentType"]
            want[c["seq"]] = (outcomes[c["seq"]][2], s["email"], f"Student: {s['first_name']} {s['last_name']} ({s['student_id']})",
                              10000, kind == "renewal")
    C.checkout_requests(spark, tables_dir, str(tmp_path))
    sent = spark.read.parquet(f"{tmp_path}/outbox").collect()
    assert {r["seq"]: (r["payment_id"], r["customer_email"], r["description"], r["unit_amount"], "Renewal" in r["product_name"])
            for r in sent} == want and len(sent) == len(want)


def test_upkeep_tables(spark, sf0001, tmp_path):
    changes = {(r["table_name"], r["row_key"]): r for r in upkeep.daily_upkeep(spark, sf0001, str(tmp_path)).collect()}
    released = 0
    for table, column in (("membership", "status"), ("booking", "booking_status"), ("notification", "delivery_status")):
        want = {r[KEYS[table]]: r for r in models.load(sf0001, table)}
        for key, row in want.items():
            change = changes.get((table, key))
            if change:
                assert row[column] == change["old_status"]
                row[column] = change["new_status"]
                released += table == "notification" and row["recipient_email"] is not None
        rows = {r[KEYS[table]]: r.asDict() for r in read_written(spark, f"{tmp_path}/tables/{table}").collect()}
        assert rows == want
    assert spark.read.parquet(f"{tmp_path}/outbox").count() == released
