"""View jobs over whole tables: profiles, details, histories, listings and monthly rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clubspark.operators import views as V
from clubspark.operators import windows as W
from clubspark.sources.tables import Tables


def student_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.student_profiles(Tables(spark, tables_dir).student)


def list_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.list_equipment(Tables(spark, tables_dir).equipment, "available")


def payments_by_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.payments_by_member(Tables(spark, tables_dir).payment)


def booking_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return V.booking_detail(t.booking, t.equipment, t.student)


def payment_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return V.payment_detail(t.payment, t.student)


def card_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return V.card_detail(t.membership_card, t.membership, t.student)


def cards_by_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return V.cards_by_member(t.membership_card, t.membership)


def membership_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return V.membership_history(t.membership, t.payment)


def notification_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return V.notification_detail(t.notification, t.student)


def card_print_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return V.card_print_data(t.membership_card, t.membership, t.student)


def latest_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.latest_membership(Tables(spark, tables_dir).membership)


def current_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.current_membership(Tables(spark, tables_dir).membership)


def recent_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.recent_token_counts(Tables(spark, tables_dir).verification_token)


def member_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return V.member_activity_summary(t.student, t.membership, t.payment, t.booking, t.membership_card)


def equipment_utilisation_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.equipment_utilisation_monthly(Tables(spark, tables_dir).booking)


def registration_funnel_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return V.registration_funnel_monthly(t.student, t.payment, t.membership)


def approx_item_reach_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.approx_item_reach_monthly(Tables(spark, tables_dir).booking)


def booking_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.booking_conflicts(Tables(spark, tables_dir).booking)


def list_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return V.list_members(t.student, t.membership, "active")


def list_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return V.list_bookings(t.booking, t.equipment, t.student)


def list_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return V.list_payments(t.payment, t.student, "success")


def list_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return V.list_notifications(t.notification, t.student, "sent")
