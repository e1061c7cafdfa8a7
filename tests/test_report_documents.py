"""Report documents: what is written is valid JSON with its null fields, and the listing holds every value of it."""

from __future__ import annotations

import decimal
import json
from pathlib import Path

import pytest

from clubspark.plans import reports


def leaves(value, path=()):
    if isinstance(value, dict) or isinstance(value, list) and value:
        for key, inner in value.items() if isinstance(value, dict) else enumerate(value):
            yield from leaves(inner, (*path, str(key)))
    elif value is None or value == []:
        yield ".".join(path), "null" if value is None else "empty list", None
    else:
        yield ".".join(path), "text" if isinstance(value, str) else "number", str(value)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_documents_and_listing(spark, request, tmp_path, scale):
    tables_dir = request.getfixturevalue(scale)
    for _ in range(2):  # the second run replaces the documents of the first
        listed = reports.export_reports(spark, tables_dir, str(tmp_path))
    found = {}
    for folder in tmp_path.iterdir():
        text = "".join(part.read_text() for part in sorted(Path(folder).glob("part-*")))
        found[folder.name] = json.loads(text, parse_float=decimal.Decimal)
    want = sorted((doc["report"], *leaf) for doc in found.values() for leaf in leaves(doc))
    assert sorted(map(tuple, listed.collect())) == want

    assert list(found["members_summary"]) == ["report", "generatedAt", "summary", "monthlyRegistrations"]
    assert list(found["payments_revenue"]) == ["report", "generatedAt", "currency", "dateRange", "summary", "monthlyRevenue"]
    assert found["financial_summary"]["membershipFee"] == decimal.Decimal("100.00")
    assert found["bookings_statistics"]["dateRange"] == {"from": "2025-01-01", "to": "2025-12-31"}
    lists = {
        "members_summary": ("monthlyRegistrations", reports.membership_report, "monthly"),
        "bookings_statistics": ("topEquipment", reports.bookings_report, "top_equipment"),
        "financial_summary": ("monthlyRevenue", reports.financial_summary_report, "monthly"),
    }
    upper = lambda row: {k.upper(): v for k, v in row.asDict().items()}
    for name, (list_name, job, column) in lists.items():
        row = job(spark, tables_dir).first()
        assert found[name][list_name] == [upper(r) for r in row[column]]
        assert found[name]["summary"] == {k: v for k, v in upper(row).items() if k != column.upper()}
    rows = [upper(r) for r in reports.expiring_memberships_report(spark, tables_dir).collect()]
    assert found["expiring_memberships"]["members"] == rows and found["expiring_memberships"]["total"] == len(rows)
    rows = [{k: v for k, v in upper(r).items() if k not in ("TOTAL", "PAGES")} for r in reports.audit_report(spark, tables_dir).collect()]
    assert found["audit_log"]["entries"] == rows


def test_empty_lists_are_listed(spark, sf0001):
    from clubspark.operators.report_documents import ReportDocument, document_values

    head = spark.sql("SELECT 'r' AS report, CAST(NULL AS STRING) AS note")
    none = spark.createDataFrame([], "place int, entry struct<A:int>")
    got = sorted(map(tuple, document_values(ReportDocument("r", head, "rows", none)).collect()))
    assert got == [("r", "note", "null", None), ("r", "report", "text", "r"), ("r", "rows", "empty list", None)]
