"""Report jobs: read the tables of a folder, build one report and export it as a JSON document.

The text files in ``out_dir/<report>``, in the order of their names, are the document.
Without ``out_dir`` it goes to a new folder in the checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clubspark.functions.ids import dense_numbers
from clubspark.operators import reports as R
from clubspark.operators.report_documents import (
    ReportDocument, document_lines, document_values, list_entries, upper_struct,
)
from clubspark.plans.params import (
    AUDIT_LIMIT, AUDIT_PAGE, EXPIRY_DAYS, MEMBERSHIP_FEE, REPORT_AS_OF, REPORT_FROM, REPORT_TO,
)
from clubspark.session import checkpoint_dir, scratch_dir
from clubspark.sources.tables import Tables


def _once(report: DataFrame) -> DataFrame:
    """The report's rows, kept, so that the document and the result come from one pass over the tables."""
    checkpoint_dir(report.sparkSession)
    return report.checkpoint()


def _generated() -> Column:
    return F.lit(f"{REPORT_AS_OF:%Y-%m-%dT%H:%M:%S}.000Z").alias("generatedAt")


def _summarised(name: str, report: DataFrame, column: str, list_name: str, *fields: Column) -> ReportDocument:
    """A document with the figures of a one-row report as its summary and ``column`` as its list."""
    summary = upper_struct([c for c in report.columns if c != column]).alias("summary")
    head = report.select(F.lit(name).alias("report"), _generated(), *fields, summary)
    return ReportDocument(name, head, list_name, list_entries(report, column))


def _date_range() -> Column:
    return F.struct(F.lit(REPORT_FROM.isoformat()).alias("from"), F.lit(REPORT_TO.isoformat()).alias("to")).alias("dateRange")


def _currency() -> Column:
    return F.lit("BWP").alias("currency")


def _members(t: Tables) -> tuple[DataFrame, ReportDocument]:
    report = _once(R.membership_report(t.student, REPORT_AS_OF))
    return report, _summarised("members_summary", report, "monthly", "monthlyRegistrations")


def _bookings(t: Tables) -> tuple[DataFrame, ReportDocument]:
    report = _once(R.bookings_report(t.booking, t.equipment, REPORT_FROM, REPORT_TO))
    return report, _summarised("bookings_statistics", report, "top_equipment", "topEquipment", _date_range())


def _payments(t: Tables) -> tuple[DataFrame, ReportDocument]:
    report = _once(R.payments_report(t.payment, REPORT_AS_OF, REPORT_FROM, REPORT_TO))
    return report, _summarised("payments_revenue", report, "monthly", "monthlyRevenue", _currency(), _date_range())


def _finances(t: Tables) -> tuple[DataFrame, ReportDocument]:
    report = _once(R.financial_summary_report(t.payment, REPORT_AS_OF))
    fee = F.lit(MEMBERSHIP_FEE).cast(R.MONEY).alias("membershipFee")
    return report, _summarised("financial_summary", report, "monthly", "monthlyRevenue", _currency(), fee)


def _audit(t: Tables) -> tuple[DataFrame, ReportDocument]:
    report = _once(R.audit_report(t.notification, t.student, AUDIT_PAGE, AUDIT_LIMIT))
    head = t.notification.agg(F.count("*").alias("total")).select(
        F.lit("audit_log").alias("report"), _generated(), "total", F.lit(AUDIT_PAGE).alias("page"), F.lit(AUDIT_LIMIT).alias("limit"))
    place = F.row_number().over(Window.orderBy(F.desc("notification_id"))) - 1  # one page of rows
    entry = upper_struct([c for c in report.columns if c not in ("total", "pages")]).alias("entry")
    return report, ReportDocument("audit_log", head, "entries", report.select(place.alias("place"), entry))


def _expiring(t: Tables) -> tuple[DataFrame, ReportDocument]:
    report = _once(R.expiring_memberships_report(t.membership, t.student, REPORT_AS_OF, EXPIRY_DAYS))
    members = dense_numbers(report, [F.col("end_date"), F.col("membership_number")], "number")
    head = report.agg(F.count("*").alias("total")).select(
        F.lit("expiring_memberships").alias("report"), _generated(), F.lit(EXPIRY_DAYS).alias("windowDays"), "total")
    return report, ReportDocument("expiring_memberships", head, "members", members.select(
        (F.col("number") - 1).alias("place"), upper_struct(report.columns).alias("entry")))


def _exported(made: tuple[DataFrame, ReportDocument], out_dir: str | None) -> DataFrame:
    report, document = made
    out_dir = out_dir or scratch_dir(report.sparkSession, "reports")
    document_lines(document).write.mode("overwrite").text(f"{out_dir}/{document.name}")
    return report


def membership_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _exported(_members(Tables(spark, tables_dir)), out_dir)


def bookings_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _exported(_bookings(Tables(spark, tables_dir)), out_dir)


def payments_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _exported(_payments(Tables(spark, tables_dir)), out_dir)


def financial_summary_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _exported(_finances(Tables(spark, tables_dir)), out_dir)


def audit_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _exported(_audit(Tables(spark, tables_dir)), out_dir)


def expiring_memberships_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _exported(_expiring(Tables(spark, tables_dir)), out_dir)


def export_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes each report as a JSON document to ``out_dir/<report>`` and lists every value of the documents.

    A rerun replaces the documents of its folder.
    """
    out_dir = out_dir or scratch_dir(spark, "reports")
    tables = Tables(spark, tables_dir)
    documents = [make(tables)[1] for make in (_members, _bookings, _payments, _finances, _audit, _expiring)]
    for document in documents:
        document_lines(document).write.mode("overwrite").text(f"{out_dir}/{document.name}")
    return reduce(DataFrame.union, map(document_values, documents))
