"""One-command-at-a-time Python models of the command operators, written from their specifications.

They replay a route's logged commands in seq order over plain Python rows,
so the Spark operators (joins, first-per-key windows, folds) can be checked
against a straightforward sequential loop.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import re

import duckdb

ADMINS = {"STAFF001", "STAFF002", "STAFF003"}
HHMM = re.compile(r"([01][0-9]|2[0-3]):[0-5][0-9]")
DIGITS = re.compile(r"[0-9]+")
UTC = dt.timezone.utc


def load(tables_dir: str, name: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    rows = [dict(zip(cols, r)) for r in cur.fetchall()]
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(UTC).replace(tzinfo=None)
    return rows


def commands(api: list[dict], method: str, pattern: str) -> list[dict]:
    seen, out = set(), []
    for r in sorted(api, key=lambda r: r["seq"]):
        if r["method"] != method or r["seq"] in seen:
            continue
        m = re.fullmatch(pattern, r["path"])
        if m:
            seen.add(r["seq"])
            out.append({**r, "groups": m.groups(), "b": body(r["body"])})
    return out


def body(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def text(b, k):
    if b is None or b.get(k) is None:
        return None
    v = b[k]
    if isinstance(v, bool):
        v = "true" if v else "false"
    elif not isinstance(v, str):
        v = json.dumps(v, separators=(",", ":"))
    return v if v != "" else None


def whole(b, k):
    if b is None:
        return None
    v = b.get(k)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    if isinstance(v, str) and DIGITS.fullmatch(v):
        return int(v)
    return None


def valid_date(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def valid_email(s):
    return s is not None and re.fullmatch(r"[^@]+@[^@]*\.[^@]*", s, re.S) is not None


def digits(s):
    return int(s) if s is not None and DIGITS.fullmatch(s) and int(s) < 2 ** 63 else None


def add_months_keep_end(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    y, m = d.year + y, m + 1
    last = calendar.monthrange(y, m)[1]
    if d.day == calendar.monthrange(d.year, d.month)[1]:
        return dt.date(y, m, last)
    return dt.date(y, m, min(d.day, last))


def ms(ts: dt.datetime) -> int:
    return (ts.replace(tzinfo=UTC) - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(milliseconds=1)


def admit_bookings(d: str, order=("seq",)) -> dict[int, tuple]:
    api = load(d, "api_request")
    bookings = load(d, "booking")
    active = {m["student_id"] for m in load(d, "membership") if m["status"] == "active"}
    items = {e["equipment_id"]: e["availability_status"] for e in load(d, "equipment")}
    students = {s["student_id"] for s in load(d, "student")}
    live = {}
    for b in bookings:
        if b["booking_status"] != "cancelled" and b["start_time"] is not None and b["end_time"] is not None:
            live.setdefault((b["equipment_id"], b["booking_date"]), []).append((b["start_time"], b["end_time"]))
    next_id = max((b["booking_id"] for b in bookings), default=0)
    out = {}
    cmds = commands(api, "POST", r"/bookings")
    cmds.sort(key=lambda c: tuple(c[k] for k in order))
    for c in cmds:
        b = c["b"]
        sid, eq = text(b, "studentId"), whole(b, "equipmentId")
        day, st, en = valid_date(text(b, "bookingDate")), text(b, "startTime"), text(b, "endTime")
        if c["actor_id"] not in active:
            err = "MEMBERSHIP_REQUIRED"
        elif (sid is None or eq is None or eq < 1 or day is None or st is None or en is None
              or not HHMM.fullmatch(st) or not HHMM.fullmatch(en)):
            err = "VALIDATION_ERROR"
        elif eq not in items:
            err = "NOT_FOUND"
        elif items[eq] != "available":
            err = "EQUIPMENT_UNAVAILABLE"
        elif any(s < en and e > st for s, e in live.get((eq, day), [])):
            err = "BOOKING_OVERLAP"
        elif not st < en:
            err = "CONSTRAINT_VIOLATION"
        elif sid not in students:
            err = "FK_VIOLATION"
        else:
            err = None
        if err is None:
            next_id += 1
            live.setdefault((eq, day), []).append((st, en))
            out[c["seq"]] = (True, None, next_id)
        else:
            out[c["seq"]] = (False, err, None)
    return out


def register_students(d: str) -> dict[int, tuple]:
    api = load(d, "api_request")
    ids = {s["student_id"] for s in load(d, "student")}
    mails = {s["email"].lower() for s in load(d, "student") if s["email"] is not None}
    out = {}
    for c in commands(api, "POST", r"/registrations"):
        b = c["b"]
        vals = {k: text(b, k) for k in ("studentNumber", "firstName", "lastName", "dateOfBirth", "universityEmail",
                                        "passwordHash")}
        missing = any(v is None or v.strip() == "" for v in vals.values())
        if missing or valid_date(vals["dateOfBirth"]) is None or not valid_email(vals["universityEmail"]):
            out[c["seq"]] = (False, "VALIDATION_ERROR", vals["studentNumber"])
        elif vals["studentNumber"] in ids or vals["universityEmail"].lower() in mails:
            out[c["seq"]] = (False, "DUPLICATE_STUDENT", vals["studentNumber"])
        else:
            ids.add(vals["studentNumber"])
            mails.add(vals["universityEmail"].lower())
            out[c["seq"]] = (True, None, vals["studentNumber"])
    return out


def resend_verifications(d: str, order=("seq",)) -> dict[int, tuple]:
    api = load(d, "api_request")
    by_email = {s["email"]: s for s in load(d, "student")}
    created = {}
    for t in load(d, "verification_token"):
        if t["token_type"] == "email_verification" and t["created_at"] is not None:
            created.setdefault(t["student_id"], []).append(t["created_at"])
    out = {}
    cmds = commands(api, "POST", r"/registrations/resend-verification")
    cmds.sort(key=lambda c: tuple(c[k] for k in order))
    for c in cmds:
        email = text(c["b"], "universityEmail")
        s = by_email.get(email)
        if not valid_email(email):
            out[c["seq"]] = (False, "VALIDATION_ERROR", False)
        elif s is None:
            out[c["seq"]] = (True, None, False)
        elif s["account_status"] != "pending":
            out[c["seq"]] = (False, "ALREADY_VERIFIED", False)
        elif sum(1 for t in created.get(s["student_id"], []) if t > c["ts"] - dt.timedelta(hours=1)) >= 3:
            out[c["seq"]] = (False, "RATE_LIMIT_EXCEEDED", False)
        else:
            created.setdefault(s["student_id"], []).append(c["ts"])
            out[c["seq"]] = (True, None, True)
    return out


def _redeem(d: str, pattern: str, ttype: str, need_owner: bool, extra_check=None):
    api = load(d, "api_request")
    tokens = load(d, "verification_token")
    used = {t["token_id"] for t in tokens if t["is_used"] != 0}
    out = []
    for c in commands(api, "POST", pattern):
        tok = text(c["b"], "token")
        owner = c["groups"][0] if need_owner else None
        cands = sorted(
            (t for t in tokens if t["token_value"] == tok and t["token_type"] == ttype and t["is_used"] == 0
             and t["token_id"] not in used and t["expires_at"] > c["ts"]
             and (owner is None or t["student_id"] == owner)), key=lambda t: t["token_id"])
        out.append((c, tok, cands, used))
    return out


def confirm_emails(d: str) -> dict[int, tuple]:
    api = load(d, "api_request")
    tokens = load(d, "verification_token")
    used = set()
    out = {}
    for c in commands(api, "POST", r"/registrations/([^/]+)/confirm-email"):
        tok, owner = text(c["b"], "token"), c["groups"][0]
        if tok is None:
            out[c["seq"]] = (False, "VALIDATION_ERROR", owner)
            continue
        hit = [t for t in tokens if t["token_value"] == tok and t["student_id"] == owner
               and t["token_type"] == "email_verification" and t["is_used"] == 0 and t["token_id"] not in used
               and t["expires_at"] > c["ts"]]
        if not hit:
            out[c["seq"]] = (False, "INVALID_TOKEN", owner)
        else:
            used.add(min(t["token_id"] for t in hit))
            out[c["seq"]] = (True, None, owner)
    return out


def cancel_bookings(d: str) -> dict[int, tuple]:
    api = load(d, "api_request")
    bookings = {b["booking_id"]: dict(b) for b in load(d, "booking")}
    notes = [dict(n) for n in load(d, "notification")]
    out = {}
    for c in commands(api, "PATCH", r"/bookings/([^/]+)/cancel"):
        bid = digits(c["groups"][0])
        actor = c["actor_id"]
        b = bookings.get(bid)
        if actor is None:
            out[c["seq"]] = (False, "UNAUTHORIZED", 0)
        elif b is None:
            out[c["seq"]] = (False, "NOT_FOUND", 0)
        elif actor not in ADMINS and actor != b["student_id"]:
            out[c["seq"]] = (False, "FORBIDDEN", 0)
        elif b["booking_status"] == "cancelled":
            out[c["seq"]] = (False, "ALREADY_CANCELLED", 0)
        else:
            b["booking_status"] = "cancelled"
            n = 0
            for x in notes:
                if (x["student_id"] == b["student_id"] and x["notification_type"] == "booking_reminder"
                        and x["delivery_status"] == "scheduled"):
                    x["delivery_status"] = "pending"
                    n += 1
            out[c["seq"]] = (True, None, n)
    return out


def process_renewals(d: str) -> dict[int, tuple]:
    api = load(d, "api_request")
    tokens = load(d, "verification_token")
    members = load(d, "membership")
    active = {m["student_id"] for m in members if m["status"] == "active"}
    next_id = max((m["membership_id"] for m in members), default=0)
    used = set()
    out = {}
    for c in commands(api, "POST", r"/memberships/renew/confirm"):
        tok = text(c["b"], "token")
        if tok is None:
            out[c["seq"]] = (False, "VALIDATION_ERROR", None, None)
            continue
        hit = sorted((t for t in tokens if t["token_value"] == tok and t["token_type"] == "membership_renewal"
                      and t["is_used"] == 0 and t["token_id"] not in used and t["expires_at"] > c["ts"]),
                     key=lambda t: t["token_id"])
        if not hit:
            out[c["seq"]] = (False, "INVALID_TOKEN", None, None)
        elif hit[0]["student_id"] not in active:
            out[c["seq"]] = (False, "NO_ACTIVE_MEMBERSHIP", None, None)
        else:
            used.add(hit[0]["token_id"])
            next_id += 1
            out[c["seq"]] = (True, None, next_id, f"CLB-{hit[0]['student_id']}-RENEW-{ms(c['ts'])}")
    return out


def activate_memberships(d: str) -> dict[int, tuple]:
    api = load(d, "api_request")
    pays = {p["payment_id"]: p for p in load(d, "payment")}
    students = {s["student_id"] for s in load(d, "student")}
    next_id = max((m["membership_id"] for m in load(d, "membership")), default=0)
    numbers = set()
    out = {}
    for c in commands(api, "POST", r"/memberships"):
        sid, pid = text(c["b"], "studentId"), whole(c["b"], "paymentId")
        p = pays.get(pid)
        if sid is None or pid is None or pid < 1:
            out[c["seq"]] = (False, "VALIDATION_ERROR", None, None, None)
        elif p is None or p["student_id"] != sid:
            out[c["seq"]] = (False, "NOT_FOUND", None, None, None)
        elif p["payment_status"] not in ("success", "successful"):
            out[c["seq"]] = (False, "PAYMENT_NOT_CONFIRMED", None, None, None)
        elif sid not in students:
            out[c["seq"]] = (False, "FK_VIOLATION", None, None, None)
        else:
            next_id += 1
            number = f"CLB-{sid}-{ms(c['ts'])}"
            if number in numbers:
                number += f"-{c['seq']}"
            numbers.add(f"CLB-{sid}-{ms(c['ts'])}")
            out[c["seq"]] = (True, None, next_id, number, add_months_keep_end(c["ts"].date(), 12))
    return out


def rate_limit(d: str) -> dict[int, tuple]:
    return rate_limit_rows(load(d, "api_request"))


def rate_limit_rows(api: list[dict]) -> dict[int, tuple]:
    seen, rows = set(), []
    for r in sorted(api, key=lambda r: r["seq"]):
        if r["seq"] not in seen:
            seen.add(r["seq"])
            rows.append(r)
    win = {}
    reg = {}
    out = {}
    w = dt.timedelta(minutes=15)
    for r in rows:
        c = r["client"]
        start, n = win.get(c, (None, 0))
        if start is None or r["ts"] >= start + w:
            start, n = r["ts"], 0
        n += 1
        win[c] = (start, n)
        if n > 100:
            out[r["seq"]] = (c, False, "general")
            continue
        if r["path"].startswith("/registrations"):
            start, n = reg.get(c, (None, 0))
            if start is None or r["ts"] >= start + w:
                start, n = r["ts"], 0
            n += 1
            reg[c] = (start, n)
            if n > 10:
                out[r["seq"]] = (c, False, "registrations")
                continue
        out[r["seq"]] = (c, True, None)
    return out


def block_members(d: str) -> dict[int, tuple]:
    api = load(d, "api_request")
    status = {s["student_id"]: s["account_status"] for s in load(d, "student")}
    mem = [dict(m) for m in load(d, "membership")]
    out = {}
    for c in commands(api, "PATCH", r"/members/([^/]+)/block"):
        sid = c["groups"][0]
        if sid not in status:
            out[c["seq"]] = (False, "NOT_FOUND", 0)
            continue
        status[sid] = "blocked"
        n = 0
        for m in mem:
            if m["student_id"] == sid and m["status"] == "active":
                m["status"] = "blocked"
                n += 1
        out[c["seq"]] = (True, None, n)
    return out


def unblock_members(d: str) -> dict[int, tuple]:
    api = load(d, "api_request")
    status = {s["student_id"]: s["account_status"] for s in load(d, "student")}
    mem = [dict(m) for m in load(d, "membership")]
    out = {}
    for c in commands(api, "PATCH", r"/members/([^/]+)/unblock"):
        sid = c["groups"][0]
        if sid not in status:
            out[c["seq"]] = (False, "NOT_FOUND", 0)
            continue
        n = 0
        for m in mem:
            if m["student_id"] == sid and m["status"] == "blocked" and m["end_date"] >= c["ts"].date():
                m["status"] = "active"
                n += 1
        out[c["seq"]] = (True, None, n)
    return out


def delete_members(d: str) -> dict[int, tuple]:
    api = load(d, "api_request")
    t = {n: [dict(r) for r in load(d, n)] for n in ("student", "membership", "membership_card", "booking", "payment",
                                                   "notification", "verification_token")}
    out = {}
    for c in commands(api, "DELETE", r"/members/([^/]+)"):
        sid = c["groups"][0]
        if not any(s["student_id"] == sid for s in t["student"]):
            out[c["seq"]] = (False, "NOT_FOUND", 0)
            continue
        mids = {m["membership_id"] for m in t["membership"] if m["student_id"] == sid}
        before = sum(len(v) for v in t.values())
        t["membership_card"] = [x for x in t["membership_card"] if x["membership_id"] not in mids]
        for n in ("membership", "booking", "payment", "notification", "verification_token", "student"):
            t[n] = [x for x in t[n] if x["student_id"] != sid]
        out[c["seq"]] = (True, None, before - sum(len(v) for v in t.values()))
    return out


def delete_payments(d: str) -> dict[int, tuple]:
    api = load(d, "api_request")
    pays = {p["payment_id"] for p in load(d, "payment")}
    mem = [dict(m) for m in load(d, "membership")]
    carded = {c["membership_id"] for c in load(d, "membership_card")}
    out = {}
    for c in commands(api, "DELETE", r"/payments/([^/]+)"):
        pid = digits(c["groups"][0])
        linked = [m for m in mem if pid is not None and m["payment_id"] == pid]
        if any(m["membership_id"] in carded for m in linked):
            out[c["seq"]] = (False, "FK_VIOLATION", 0)
        elif pid not in pays:
            out[c["seq"]] = (False, "NOT_FOUND", 0)
        else:
            pays.discard(pid)
            mem = [m for m in mem if m["payment_id"] != pid]
            out[c["seq"]] = (True, None, len(linked))
    return out


def delete_equipment(d: str) -> dict[int, tuple]:
    api = load(d, "api_request")
    items = {e["equipment_id"] for e in load(d, "equipment")}
    bookings = load(d, "booking")
    out = {}
    for c in commands(api, "DELETE", r"/equipment/([^/]+)"):
        eid = digits(c["groups"][0])
        mine = [b for b in bookings if eid is not None and b["equipment_id"] == eid]
        if eid is None:
            out[c["seq"]] = (False, "NOT_FOUND")
        elif any(b["booking_status"] in ("confirmed", "pending") for b in mine):
            out[c["seq"]] = (False, "HAS_ACTIVE_BOOKINGS")
        elif mine:
            out[c["seq"]] = (False, "FK_VIOLATION")
        elif eid not in items:
            out[c["seq"]] = (False, "NOT_FOUND")
        else:
            items.discard(eid)
            out[c["seq"]] = (True, None)
    return out


def delete_by_key(d: str) -> dict[int, tuple]:
    api = load(d, "api_request")
    keys = {"bookings": {b["booking_id"] for b in load(d, "booking")},
            "cards": {c["card_id"] for c in load(d, "membership_card")},
            "notifications": {n["notification_id"] for n in load(d, "notification")}}
    names = {"bookings": "booking", "cards": "card", "notifications": "notification"}
    out = {}
    for c in commands(api, "DELETE", r"/(bookings|cards|notifications)/([^/]+)"):
        seg, k = c["groups"][0], digits(c["groups"][1])
        if k in keys[seg]:
            keys[seg].discard(k)
            out[c["seq"]] = (True, None, names[seg])
        else:
            out[c["seq"]] = (False, "NOT_FOUND", names[seg])
    return out


def retry_notifications(d: str) -> dict[int, tuple]:
    api = load(d, "api_request")
    status = {n["notification_id"]: n["delivery_status"] for n in load(d, "notification")}
    out = {}
    for c in commands(api, "POST", r"/notifications/([^/]+)/retry"):
        nid = digits(c["groups"][0])
        if nid not in status:
            out[c["seq"]] = (False, "NOT_FOUND", nid)
        elif status[nid] != "failed":
            out[c["seq"]] = (False, "INVALID_STATUS", nid)
        else:
            status[nid] = "pending"
            out[c["seq"]] = (True, None, nid)
    return out


def send_notifications(d: str) -> dict[int, tuple]:
    api = load(d, "api_request")
    students = {s["student_id"] for s in load(d, "student")}
    active = {m["student_id"] for m in load(d, "membership") if m["status"] == "active"}
    next_id = max((n["notification_id"] for n in load(d, "notification")), default=0)
    out = {}
    for c in commands(api, "POST", r"/notifications/send"):
        sid, typ, mail = text(c["b"], "studentId"), text(c["b"], "notificationType"), text(c["b"], "recipientEmail")
        if sid is None or typ is None or not valid_email(mail):
            out[c["seq"]] = (False, "VALIDATION_ERROR", None)
        elif typ == "membership_renewal_reminder" and sid not in active:
            out[c["seq"]] = (False, "NOT_FOUND", None)
        elif sid not in students:
            out[c["seq"]] = (False, "FK_VIOLATION", None)
        else:
            next_id += 1
            out[c["seq"]] = (True, None, next_id)
    return out


def initiate_payments(d: str) -> dict[int, tuple]:
    api = load(d, "api_request")
    status = {s["student_id"]: s["account_status"] for s in load(d, "student")}
    next_id = max((p["payment_id"] for p in load(d, "payment")), default=0)
    used = set()
    out = {}
    for c in commands(api, "POST", r"/payments"):
        sid, typ = text(c["b"], "studentId"), text(c["b"], "paymentType")
        if sid is None or typ not in ("new_membership", "renewal"):
            out[c["seq"]] = (False, "VALIDATION_ERROR", None, None)
        elif sid not in status:
            out[c["seq"]] = (False, "NOT_FOUND", None, None)
        elif status[sid] not in ("verified", "active"):
            out[c["seq"]] = (False, "ACCOUNT_NOT_VERIFIED", None, None)
        else:
            next_id += 1
            ref = f"pending_{sid}_{ms(c['ts'])}"
            out[c["seq"]] = (True, None, next_id, ref if ref not in used else f"{ref}-{c['seq']}")
            used.add(ref)
    return out


def issue_cards(d: str) -> dict[int, tuple]:
    api = load(d, "api_request")
    mem = {m["membership_id"]: m for m in load(d, "membership")}
    carded = {c["membership_id"] for c in load(d, "membership_card")}
    next_id = max((c["card_id"] for c in load(d, "membership_card")), default=0)
    out = {}
    for c in commands(api, "POST", r"/cards"):
        b = c["b"]
        member, mid = text(b, "memberId"), whole(b, "membershipId")
        m = mem.get(mid)
        if member is None or text(b, "firstName") is None or text(b, "lastName") is None or mid is None or mid < 1:
            out[c["seq"]] = (False, "VALIDATION_ERROR", None)
        elif m is None or m["student_id"] != member or m["status"] != "active":
            out[c["seq"]] = (False, "NOT_FOUND", None)
        elif mid in carded:
            out[c["seq"]] = (False, "CARD_EXISTS", None)
        else:
            carded.add(mid)
            next_id += 1
            out[c["seq"]] = (True, None, next_id)
    return out


def reset_passwords(d: str) -> dict[int, tuple]:
    api = load(d, "api_request")
    tokens = load(d, "verification_token")
    used = set()
    out = {}
    for c in commands(api, "POST", r"/auth/reset-password"):
        tok, new = text(c["b"], "token"), text(c["b"], "newPasswordHash")
        if tok is None or new is None:
            out[c["seq"]] = (False, "VALIDATION_ERROR", None)
            continue
        hit = sorted((t for t in tokens if t["token_value"] == tok and t["token_type"] == "password_reset"
                      and t["is_used"] == 0 and t["token_id"] not in used and t["expires_at"] > c["ts"]),
                     key=lambda t: t["token_id"])
        if not hit:
            out[c["seq"]] = (False, "INVALID_TOKEN", None)
        else:
            used.add(hit[0]["token_id"])
            out[c["seq"]] = (True, None, hit[0]["student_id"])
    return out


def request_password_resets(d: str) -> dict[int, tuple]:
    api = load(d, "api_request")
    by_email = {s["email"]: s["student_id"] for s in load(d, "student")}
    out = {}
    for c in commands(api, "POST", r"/auth/forgot-password"):
        email = text(c["b"], "universityEmail")
        if not valid_email(email):
            out[c["seq"]] = (False, "VALIDATION_ERROR", None, False)
        else:
            sid = by_email.get(email)
            out[c["seq"]] = (True, None, sid, sid is not None)
    return out


def request_renewals(d: str) -> dict[int, tuple]:
    api = load(d, "api_request")
    best = {}
    for m in load(d, "membership"):
        if m["status"] == "active":
            k = (m["end_date"], m["membership_id"])
            if m["student_id"] not in best or k > best[m["student_id"]]:
                best[m["student_id"]] = k
    out = {}
    for c in commands(api, "POST", r"/memberships/renew"):
        sid = text(c["b"], "studentId")
        if sid is None:
            out[c["seq"]] = (False, "VALIDATION_ERROR", None, None)
        elif sid not in best:
            out[c["seq"]] = (False, "NO_ACTIVE_MEMBERSHIP", None, None)
        else:
            out[c["seq"]] = (True, None, best[sid][1], best[sid][0])
    return out


def principals_from_claims(d: str) -> dict[int, tuple]:
    out = {}
    for r in load(d, "api_request"):
        if r["claims"] is None:
            continue
        c = body(r["claims"])
        if c is None:
            continue
        pid = c.get("preferred_username")
        if pid is None:
            pid = c.get("sub")
        roles = []
        realm = (c.get("realm_access") or {}).get("roles") if isinstance(c.get("realm_access"), dict) else None
        client = c.get("resource_access", {}).get("club-portal") if isinstance(c.get("resource_access"), dict) else None
        client_roles = client.get("roles") if isinstance(client, dict) else None
        for part in (realm, client_roles):
            if isinstance(part, list):
                for x in part:
                    if x not in roles:
                        roles.append(x)
        out[r["seq"]] = (pid, c.get("email"), tuple(roles), "admin" in roles)
    return out


def validate_commands(d: str) -> dict[int, tuple]:
    out = {}
    for c in commands(load(d, "api_request"), "POST", r"/bookings"):
        b = c["b"]
        names = ("studentId", "equipmentId", "bookingDate", "startTime", "endTime")
        if b is None:
            out[c["seq"]] = (names,)
            continue
        sid = text(b, "studentId")
        eq = whole(b, "equipmentId")
        failed = []
        if sid is None or sid.strip() == "":
            failed.append("studentId")
        if eq is None or eq < 1:
            failed.append("equipmentId")
        if valid_date(text(b, "bookingDate")) is None:
            failed.append("bookingDate")
        for k in ("startTime", "endTime"):
            v = text(b, k)
            if v is None or not HHMM.fullmatch(v):
                failed.append(k)
        out[c["seq"]] = (tuple(failed),)
    return out


def match_roster(d: str) -> dict[int, tuple]:
    roster = {r["student_number"]: r for r in load(d, "roster")}
    out = {}
    for c in commands(load(d, "api_request"), "POST", r"/registrations"):
        b = c["b"]
        if b is None:
            continue
        sn, fn, ln = text(b, "studentNumber"), text(b, "firstName"), text(b, "lastName")
        dob, em = valid_date(text(b, "dateOfBirth")), text(b, "universityEmail")
        r = roster.get(sn)
        ok = (r is not None and None not in (fn, ln, dob, em) and None not in (r["first_name"], r["last_name"],
              r["date_of_birth"], r["university_email"])
              and fn.strip() == r["first_name"].strip() and ln.strip() == r["last_name"].strip()
              and dob == r["date_of_birth"] and em.lower() == r["university_email"].lower())
        out[c["seq"]] = (ok,)
    return out


def page_totals(d: str) -> dict[int, tuple]:
    base = {"/members": ("student", "account_status"), "/payments": ("payment", "payment_status"),
            "/bookings": ("booking", "booking_status"), "/notifications": ("notification", None)}
    tables = {t: load(d, t) for t, _ in base.values()}
    seen, out = set(), {}
    for r in sorted(load(d, "api_request"), key=lambda r: r["seq"]):
        route_path, _, query = r["path"].partition("?")
        if r["method"] != "GET" or route_path not in base or r["seq"] in seen:
            continue
        seen.add(r["seq"])
        params = {}
        for part in query.split("&") if query else []:
            k, _, v = part.partition("=")
            params.setdefault(k, v)

        def whole_param(name, default):
            v = params.get(name)
            return int(v) if v is not None and re.fullmatch(r"[+-]?[0-9]+", v) else default

        page, limit = whole_param("page", 1), whole_param("limit", 20)
        table, col = base[route_path]
        status = params.get("status") or None
        if limit < 1 or limit > 100 or page < 1:
            out[r["seq"]] = (route_path, page, limit, None, None, "VALIDATION_ERROR")
            continue
        rows = tables[table]
        if col is not None and status is not None:
            wanted = {"success", "successful"} if (table == "payment" and status == "success") else {status}
            rows = [x for x in rows if x[col] in wanted]
        total = len(rows)
        out[r["seq"]] = (route_path, page, limit, total, -(-total // limit), None)
    return out


def apply_gateway_events(d: str) -> dict[int, tuple]:
    pays = {p["payment_id"]: dict(p) for p in load(d, "payment")}
    seen, events = set(), []
    for e in sorted(load(d, "gateway_event"), key=lambda e: e["seq"]):
        if e["seq"] not in seen:
            seen.add(e["seq"])
            events.append(e)
    for e in events:
        try:
            v = json.loads(e["body"])
        except ValueError:
            continue
        if not isinstance(v, dict):
            continue
        obj = ((v.get("data") or {}).get("object") or {}) if isinstance(v.get("data"), dict) else {}
        meta = obj.get("metadata") if isinstance(obj, dict) else None
        pid = meta.get("paymentId") if isinstance(meta, dict) else None
        if isinstance(pid, str) and DIGITS.fullmatch(pid):
            pid = int(pid)
        elif not (isinstance(pid, int) and not isinstance(pid, bool)):
            continue
        p = pays.get(pid)
        if p is None:
            continue
        if v.get("type") == "checkout.session.completed":
            p["payment_status"] = "success"
            p["transaction_reference"] = obj.get("payment_intent")
            p["payment_date"] = e["received_at"]
        elif v.get("type") in ("checkout.session.expired", "payment_intent.payment_failed"):
            p["payment_status"] = "failed"
    return {k: (p["student_id"], p["amount"], p["payment_date"], p["payment_status"], p["transaction_reference"])
            for k, p in pays.items()}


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
SETS = {
    ("student", "account_status"): {"pending", "verified", "active", "blocked"},
    ("verification_token", "token_type"): {"email_verification", "password_reset", "2fa_otp", "membership_renewal"},
    ("verification_token", "is_used"): {0, 1},
    ("payment", "payment_status"): {"pending", "success", "failed", "refunded"},
    ("membership", "status"): {"active", "expired", "blocked", "pending"},
    ("equipment", "availability_status"): {"available", "unavailable", "maintenance", "retired"},
    ("booking", "booking_status"): {"confirmed", "cancelled", "completed"},
    ("notification", "delivery_status"): {"pending", "scheduled", "sent", "failed"},
}
SIZES = {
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


def normalised(d: str, name: str) -> list[dict]:
    rows = []
    for r in load(d, name):
        r = {k: (None if v == "" else v) for k, v in r.items()}
        if name == "payment" and r["payment_status"] == "successful":
            r["payment_status"] = "success"
        rows.append(r)
    return rows


def check_rows(d: str) -> set[tuple]:
    out = set()
    for name, req in REQUIRED.items():
        for r in normalised(d, name):
            key = str(next(iter(r.values())))
            broken = [f"not_null:{c}" for c in req if r[c] is None]
            broken += [f"value_set:{c}" for (t, c), allowed in SETS.items()
                       if t == name and r[c] is not None and r[c] not in allowed]
            broken += [f"length:{c}" for c, n in SIZES[name].items() if r[c] is not None and len(r[c]) > n]
            if name == "booking":
                ok = {c: r[c] is not None and HHMM.fullmatch(r[c]) is not None for c in ("start_time", "end_time")}
                broken += [f"time_format:{c}" for c in ("start_time", "end_time") if r[c] is not None and not ok[c]]
                if ok["start_time"] and ok["end_time"] and r["start_time"] >= r["end_time"]:
                    broken.append("slot_order")
            out |= {(name, key, rule) for rule in broken}
    return out


UNIQUE = {"student": ["student_id", "email"], "verification_token": ["token_id", "token_value"],
          "payment": ["payment_id", "transaction_reference"], "membership": ["membership_id", "membership_number"],
          "membership_card": ["card_id", "card_number"], "equipment": ["equipment_id"], "booking": ["booking_id"],
          "notification": ["notification_id"]}


def check_unique(d: str) -> set[tuple]:
    from collections import Counter

    out = set()
    for name, cols in UNIQUE.items():
        rows = [{k: (None if v == "" else v) for k, v in r.items()} for r in load(d, name)]
        for c in cols:
            counts = Counter(str(r[c]) for r in rows if r[c] is not None)
            out |= {(name, c, k, n) for k, n in counts.items() if n > 1}
        if name == "booking":
            counts = Counter(
                f"{r['equipment_id']}|{r['booking_date'].isoformat()}|{r['start_time']}|{r['end_time']}"
                for r in rows if r["booking_status"] != "cancelled"
                and None not in (r["equipment_id"], r["booking_date"], r["start_time"], r["end_time"]))
            out |= {("booking", "slot", k, n) for k, n in counts.items() if n > 1}
    return out


def schedule_reminders(d: str) -> set[tuple]:
    admitted = admit_bookings(d)
    api = {c["seq"]: c for c in commands(load(d, "api_request"), "POST", r"/bookings")}
    names = {e["equipment_id"]: e["equipment_name"] for e in load(d, "equipment")}
    mails = {s["student_id"]: s["email"] for s in load(d, "student")}
    next_id = max((n["notification_id"] for n in load(d, "notification")), default=0)
    out = set()
    for seq in sorted(s for s, v in admitted.items() if v[0]):
        b = api[seq]["b"]
        sid, day, start = text(b, "studentId"), text(b, "bookingDate"), text(b, "startTime")
        next_id += 1
        due = dt.datetime.fromisoformat(f"{day}T{start}:00") - dt.timedelta(hours=2)
        out.add((seq, next_id, sid, "booking_reminder",
                 f"Reminder: {names[whole(b, 'equipmentId')]} booking on {day} at {start}", mails[sid], due,
                 "scheduled"))
    return out


def parse_api_requests(d: str) -> set[tuple]:
    seen, out = set(), set()
    for r in sorted(load(d, "api_request"), key=lambda r: r["seq"]):
        if r["method"] not in ("POST", "PUT", "PATCH", "DELETE") or r["seq"] in seen:
            continue
        seen.add(r["seq"])
        path = r["path"].split("?", 1)[0]
        segs = path.split("/")[1:]
        param = None
        if (len(segs) == 3 and segs[2] in ("confirm-email", "cancel", "retry", "block", "unblock")) or (
                len(segs) == 2 and r["method"] in ("PUT", "DELETE")):
            param = segs[1]
            path = "/" + "/".join([segs[0], ":id", *segs[2:]])
        valid = r["body"] is None or body(r["body"]) is not None
        out.add((r["seq"], r["ts"], r["method"], path, param, valid))
    return out
