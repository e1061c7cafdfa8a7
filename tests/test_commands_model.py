"""Command operators against one-at-a-time Python models, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from clubspark.plans import commands as C
from clubspark.plans import lookups as L
from clubspark.plans import quality as Q
from tests import models


def outcomes(df, *cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in df.collect()}


def check(got: dict, want: dict):
    assert set(got) == set(want), f"seqs differ: {len(set(got) ^ set(want))}"
    bad = [(s, got[s], want[s]) for s in sorted(want) if got[s] != want[s]]
    assert not bad, f"{len(bad)} differ, e.g. {bad[:3]}"


@pytest.fixture(params=["sf001", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_admit_bookings(spark, tables_dir):
    got = outcomes(C.admit_bookings(spark, tables_dir), "accepted", "error_code", "booking_id")
    check(got, models.admit_bookings(tables_dir))


def test_register_students(spark, tables_dir):
    got = outcomes(C.register_students(spark, tables_dir), "accepted", "error_code", "student_id")
    check(got, models.register_students(tables_dir))


def test_resend_verifications(spark, tables_dir):
    got = outcomes(C.resend_verifications(spark, tables_dir), "accepted", "error_code", "token_issued")
    check(got, models.resend_verifications(tables_dir))


def test_confirm_emails(spark, tables_dir):
    got = outcomes(C.confirm_emails(spark, tables_dir), "accepted", "error_code", "student_id")
    check(got, models.confirm_emails(tables_dir))


def test_cancel_bookings(spark, tables_dir):
    got = outcomes(C.cancel_bookings(spark, tables_dir), "accepted", "error_code", "reminders_reset")
    check(got, models.cancel_bookings(tables_dir))


def test_process_renewals(spark, tables_dir):
    got = outcomes(C.process_renewals(spark, tables_dir), "accepted", "error_code", "membership_id",
                   "membership_number")
    check(got, models.process_renewals(tables_dir))


def test_activate_memberships(spark, tables_dir):
    got = outcomes(C.activate_memberships(spark, tables_dir), "accepted", "error_code", "membership_id",
                   "membership_number", "end_date")
    check(got, models.activate_memberships(tables_dir))


def test_rate_limit_requests(spark, tables_dir):
    got = outcomes(L.rate_limit_requests(spark, tables_dir), "client", "allowed", "limiter")
    check(got, models.rate_limit(tables_dir))


SIMPLE = [
    (C.block_members, models.block_members, ("accepted", "error_code", "memberships_blocked")),
    (C.unblock_members, models.unblock_members, ("accepted", "error_code", "memberships_reactivated")),
    (C.delete_members, models.delete_members, ("accepted", "error_code", "rows_removed")),
    (C.delete_payments, models.delete_payments, ("accepted", "error_code", "memberships_removed")),
    (C.delete_equipment, models.delete_equipment, ("accepted", "error_code")),
    (C.delete_by_key, models.delete_by_key, ("accepted", "error_code", "target")),
    (C.retry_notifications, models.retry_notifications, ("accepted", "error_code", "notification_id")),
    (C.send_notifications, models.send_notifications, ("accepted", "error_code", "notification_id")),
    (C.initiate_payments, models.initiate_payments, ("accepted", "error_code", "payment_id", "transaction_reference")),
    (C.issue_cards, models.issue_cards, ("accepted", "error_code", "card_id")),
    (C.reset_passwords, models.reset_passwords, ("accepted", "error_code", "student_id")),
    (C.request_password_resets, models.request_password_resets, ("accepted", "error_code", "student_id", "token_issued")),
    (C.request_renewals, models.request_renewals, ("accepted", "error_code", "membership_id", "end_date")),
]


@pytest.mark.parametrize("job,model,cols", SIMPLE, ids=[s[0].__name__ for s in SIMPLE])
def test_simple_commands(spark, tables_dir, job, model, cols):
    check(outcomes(job(spark, tables_dir), *cols), model(tables_dir))


LOOKUP_MODELS = [
    (L.principals_from_claims, models.principals_from_claims, ("principal_id", "email", "roles", "is_admin")),
    (L.validate_commands, models.validate_commands, ("failed_fields",)),
    (L.match_roster, models.match_roster, ("on_roster",)),
    (L.page_totals, models.page_totals, ("route", "page", "limit_used", "total", "pages", "error_code")),
]


@pytest.mark.parametrize("job,model,cols", LOOKUP_MODELS, ids=[s[0].__name__ for s in LOOKUP_MODELS])
def test_lookup_models(spark, tables_dir, job, model, cols):
    got = {s: tuple(tuple(v) if isinstance(v, list) else v for v in vals)
           for s, vals in outcomes(job(spark, tables_dir), *cols).items()}
    check(got, model(tables_dir))


def test_apply_gateway_events(spark, tables_dir):
    got = {r["payment_id"]: (r["student_id"], r["amount"], r["payment_date"], r["payment_status"],
                             r["transaction_reference"]) for r in C.apply_gateway_events(spark, tables_dir).collect()}
    check(got, models.apply_gateway_events(tables_dir))


def test_stale_payment_statuses(spark, tables_dir):
    want = set()
    after = models.apply_gateway_events(tables_dir)
    for p in models.load(tables_dir, "payment"):
        status, reference = after[p["payment_id"]][3:]
        stored = p["payment_status"], p["transaction_reference"]
        same = status == stored[0] or (stored[0], status) == ("successful", "success")
        if not same or reference != stored[1]:
            want.add((p["payment_id"], stored[0], status, stored[1], reference))
    assert {tuple(r) for r in C.stale_payment_statuses(spark, tables_dir).collect()} == want


def _escape(s: str) -> str:
    for raw, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        s = s.replace(raw, ent)
    return s


def test_render_messages_laws(spark, tables_dir):
    names = {s["student_id"]: s["first_name"] for s in models.load(tables_dir, "student")}
    notes = {n["notification_id"]: n for n in models.load(tables_dir, "notification")}
    rows = C.render_messages(spark, tables_dir).collect()
    queued = {k for k, n in notes.items()
              if n["delivery_status"] in ("pending", "scheduled") and n["recipient_email"] is not None}
    assert {r["notification_id"] for r in rows} == queued
    for r in rows:
        n = notes[r["notification_id"]]
        assert r["subject"] and r["to"] == n["recipient_email"]
        if n["student_id"] in names:
            assert _escape(names[n["student_id"]].strip()) in r["html"]
        if n["message"] is not None:
            assert _escape(n["message"][:4000]) in r["html"]


def test_check_rows(spark, tables_dir):
    got = {tuple(r) for r in Q.check_rows(spark, tables_dir).collect()}
    assert got == models.check_rows(tables_dir)


def test_check_unique(spark, tables_dir):
    got = {tuple(r) for r in Q.check_unique(spark, tables_dir).collect()}
    assert got == models.check_unique(tables_dir)


def test_schedule_reminders(spark, tables_dir):
    got = {tuple(r) for r in C.schedule_reminders(spark, tables_dir).collect()}
    assert got == models.schedule_reminders(tables_dir)


def test_parse_api_requests(spark, tables_dir):
    got = {tuple(r) for r in L.parse_api_requests(spark, tables_dir).collect()}
    assert got == models.parse_api_requests(tables_dir)
