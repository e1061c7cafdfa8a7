"""Jobs that answer or classify the logged API requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clubspark.operators import card_search, command_rules, list_pages, report_ranges
from clubspark.operators import lookups as Q
from clubspark.operators import visits
from clubspark.session import scratch_dir
from clubspark.sources.command_tables import write_commands
from clubspark.sources.tables import Tables


def parse_api_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write requests by route, with a table of typed commands per route and the malformed ones set aside.

    All go to ``out_dir``, or without it to a new folder in the checkpoint folder.
    """
    parsed = Q.parse_api_requests(Tables(spark, tables_dir).api_request)
    return write_commands(parsed, out_dir or scratch_dir(spark, "requests"))


def equipment_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.equipment_detail(t.api_request, t.equipment)


def equipment_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.equipment_availability(t.api_request, t.equipment, t.booking)


def visible_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.visible_rows(t.api_request, t.booking, t.equipment, t.student)


def renewal_by_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.renewal_by_token(t.api_request, t.verification_token, t.student, t.membership)


def renewal_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.renewal_by_id(t.api_request, t.verification_token, t.student, t.membership)


def member_by_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.member_by_email(t.api_request, t.student, t.membership)


def verify_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.verify_cards(t.api_request, t.membership_card, t.membership, t.student)


def verify_cards_by_substring(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return card_search.verify_cards_by_substring(t.api_request, t.membership_card, t.membership, t.student)


def with_active_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.with_active_membership(t.api_request, t.membership)


def duplicate_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.duplicate_registrations(t.api_request, t.student)


def match_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.match_roster(t.api_request, t.roster)


def valid_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.valid_tokens(t.api_request, t.verification_token)


def login_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.login_eligibility(t.api_request, t.student)


def principals_from_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.principals_from_claims(Tables(spark, tables_dir).api_request)


def validate_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.validate_commands(Tables(spark, tables_dir).api_request)


def validate_other_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return command_rules.validate_other_commands(Tables(spark, tables_dir).api_request)


def page_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.page_totals(t.api_request, t.student, t.payment, t.notification, t.booking)


def answer_list_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return list_pages.answer_list_requests(t.api_request, t.student, t.payment, t.notification, t.booking, t.equipment)


def answer_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return report_ranges.answer_report_requests(t.api_request, t.booking, t.equipment, t.payment, t.membership, t.student)


def request_traffic_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.request_traffic_hourly(Tables(spark, tables_dir).api_request)


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.approx_daily_active_users(Tables(spark, tables_dir).api_request)


def rate_limit_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    from clubspark.operators.traffic import rate_limit_requests as label

    return label(Tables(spark, tables_dir).api_request)


def member_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.member_visits(Tables(spark, tables_dir).api_request)
