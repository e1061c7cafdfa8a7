"""Reports and views against reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from clubspark.operators import card_search, demand, linked_accounts, list_pages, report_ranges, visits
from clubspark.operators import lookups as Q
from clubspark.operators import quality as QC
from clubspark.operators import reports as R
from clubspark.operators import views as V
from clubspark.operators.commands import notifications as N
from clubspark.operators import upkeep as U
from clubspark.plans import commands, lookups, quality, reports, upkeep, views
from tests.helpers import diff, duck_rows, same_rows, spark_rows

CASES = [
    (upkeep.free_slots, U.FREE_SLOTS_SQL, False),
    (upkeep.renewal_cohorts, U.RENEWAL_COHORTS_SQL, False),
    (upkeep.daily_upkeep, U.DAILY_UPKEEP_SQL, False),
    (upkeep.equipment_peak_demand, demand.EQUIPMENT_PEAK_DEMAND_SQL, False),
    (upkeep.link_member_accounts, linked_accounts.LINK_MEMBER_ACCOUNTS_SQL, False),
    (lookups.member_visits, visits.MEMBER_VISITS_SQL, False),
    (reports.membership_report, R.MEMBERSHIP_REPORT_SQL, False),
    (reports.bookings_report, R.BOOKINGS_REPORT_SQL, False),
    (reports.payments_report, R.PAYMENTS_REPORT_SQL, False),
    (reports.financial_summary_report, R.FINANCIAL_SUMMARY_REPORT_SQL, False),
    (reports.audit_report, R.AUDIT_REPORT_SQL, True),
    (reports.expiring_memberships_report, R.EXPIRING_MEMBERSHIPS_REPORT_SQL, True),
    (views.student_profiles, V.STUDENT_PROFILES_SQL, False),
    (views.list_equipment, V.LIST_EQUIPMENT_SQL, True),
    (views.payments_by_member, V.PAYMENTS_BY_MEMBER_SQL, False),
    (views.booking_detail, V.BOOKING_DETAIL_SQL, False),
    (views.payment_detail, V.PAYMENT_DETAIL_SQL, False),
    (views.card_detail, V.CARD_DETAIL_SQL, False),
    (views.membership_history, V.MEMBERSHIP_HISTORY_SQL, False),
    (views.notification_detail, V.NOTIFICATION_DETAIL_SQL, False),
    (views.card_print_data, V.CARD_PRINT_DATA_SQL, False),
    (views.latest_membership, V.LATEST_MEMBERSHIP_SQL, False),
    (views.current_membership, V.CURRENT_MEMBERSHIP_SQL, False),
    (views.recent_token_counts, V.RECENT_TOKEN_COUNTS_SQL, False),
    (views.member_activity_summary, V.MEMBER_ACTIVITY_SUMMARY_SQL, False),
    (views.equipment_utilisation_monthly, V.EQUIPMENT_UTILISATION_MONTHLY_SQL, False),
    (views.registration_funnel_monthly, V.REGISTRATION_FUNNEL_MONTHLY_SQL, False),
    (views.booking_conflicts, V.BOOKING_CONFLICTS_SQL, False),
    (views.list_members, V.LIST_MEMBERS_SQL, True),
    (views.list_bookings, V.LIST_BOOKINGS_SQL, True),
    (views.list_payments, V.LIST_PAYMENTS_SQL, True),
    (views.list_notifications, V.LIST_NOTIFICATIONS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_job_matches_sql(spark, request, scale, job, sql, ordered):
    tables_dir = request.getfixturevalue(scale)
    got = spark_rows(job(spark, tables_dir))
    want = duck_rows(tables_dir, sql)
    if ordered:
        assert got == want, diff(got, want)
    else:
        assert same_rows(got, want), diff(got, want)


LOOKUP_CASES = [
    (lookups.equipment_detail, Q.EQUIPMENT_DETAIL_SQL),
    (lookups.equipment_availability, Q.EQUIPMENT_AVAILABILITY_SQL),
    (lookups.visible_rows, Q.VISIBLE_ROWS_SQL),
    (lookups.with_active_membership, Q.WITH_ACTIVE_MEMBERSHIP_SQL),
    (lookups.verify_cards, Q.VERIFY_CARDS_SQL),
    (lookups.answer_list_requests, list_pages.ANSWER_LIST_REQUESTS_SQL),
    (lookups.answer_report_requests, report_ranges.ANSWER_REPORT_REQUESTS_SQL),
    (lookups.verify_cards_by_substring, card_search.VERIFY_CARDS_BY_SUBSTRING_SQL),
    (lookups.duplicate_registrations, Q.DUPLICATE_REGISTRATIONS_SQL),
    (lookups.login_eligibility, Q.LOGIN_ELIGIBILITY_SQL),
    (lookups.valid_tokens, Q.VALID_TOKENS_SQL),
    (lookups.member_by_email, Q.MEMBER_BY_EMAIL_SQL),
    (lookups.request_traffic_hourly, Q.REQUEST_TRAFFIC_HOURLY_SQL),
    (lookups.renewal_by_token, Q.RENEWAL_BY_TOKEN_SQL),
    (lookups.renewal_by_id, Q.RENEWAL_BY_ID_SQL),
    (views.cards_by_member, V.CARDS_BY_MEMBER_SQL),
]


@pytest.mark.parametrize("job,sql", LOOKUP_CASES, ids=[c[0].__name__ for c in LOOKUP_CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_lookup_matches_sql(spark, request, scale, job, sql):
    tables_dir = request.getfixturevalue(scale)
    got = spark_rows(job(spark, tables_dir))
    want = duck_rows(tables_dir, sql)
    assert same_rows(got, want), diff(got, want)


OTHER_CASES = [
    (quality.check_references, QC.CHECK_REFERENCES_SQL),
    (commands.apply_delivery_receipts, N.APPLY_DELIVERY_RECEIPTS_SQL),
    (quality.assign_ids, quality.ASSIGN_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", OTHER_CASES, ids=[c[0].__name__ for c in OTHER_CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_other_matches_sql(spark, request, scale, job, sql):
    tables_dir = request.getfixturevalue(scale)
    got = spark_rows(job(spark, tables_dir))
    want = duck_rows(tables_dir, sql)
    assert same_rows(got, want), diff(got, want)
