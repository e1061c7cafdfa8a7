"""Accounts that seem to belong to one person."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubspark.functions.columns import trim_ws
from clubspark.functions.groups import linked_groups


@F.pandas_udf(T.StringType())
def _composed(text: pd.Series) -> pd.Series:
    """Unicode composition (NFC), which Spark has no function for."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def _comparable(column: str) -> Column:
    return F.nullif(F.lower(trim_ws(_composed(column))), F.lit(""))


def link_member_accounts(student: DataFrame) -> DataFrame:
    """Students that share an e-mail address, or name and date of birth, with another, directly or by a chain.

    Case, outer white space and the encoding of accents do not count; a text that is
    empty or NULL links nothing.  The person is named by the lowest student_id.
    """
    people = student.select("student_id", "account_status", "date_of_birth", *[
        _comparable(c).alias(c) for c in ("email", "first_name", "last_name")])
    links = None
    for keys in (["email"], ["first_name", "last_name", "date_of_birth"]):
        known = people.dropna(subset=keys)
        # one link per student to the lowest of those with equal keys, not one per pair
        lowest = known.groupBy(*keys).agg(F.min("student_id").alias("b"), F.count("*").alias("n")).where("n > 1")
        found = known.join(lowest, keys).select(F.col("student_id").alias("a"), "b")
        links = found if links is None else links.union(found)
    groups = linked_groups(links)
    groups = groups.toDF("student_id", "person_id").union(groups.select("root", "root").distinct())
    members = groups.join(student.select("student_id", "account_status"), "student_id")
    persons = members.groupBy("person_id").agg(
        F.count("*").alias("accounts"), F.count_if(F.col("account_status") == "blocked").alias("blocked"))
    return groups.join(persons, "person_id").select("student_id", "person_id", "accounts", "blocked")


# Reference SQL (DuckDB dialect): the lowest student reachable over any chain of links.
LINK_MEMBER_ACCOUNTS_SQL = r"""
WITH RECURSIVE p AS (
  SELECT student_id, account_status, date_of_birth AS d,
         nullif(lower(regexp_replace(nfc_normalize(email), '^\s+|\s+$', '', 'g')), '') AS e,
         nullif(lower(regexp_replace(nfc_normalize(first_name), '^\s+|\s+$', '', 'g')), '') AS f,
         nullif(lower(regexp_replace(nfc_normalize(last_name), '^\s+|\s+$', '', 'g')), '') AS l
  FROM student),
link AS (
  SELECT a.student_id AS a, b.student_id AS b FROM p a JOIN p b ON a.e = b.e WHERE a.student_id <> b.student_id
  UNION SELECT a.student_id, b.student_id FROM p a JOIN p b ON a.f = b.f AND a.l = b.l AND a.d = b.d
  WHERE a.student_id <> b.student_id),
reach(a, b) AS (SELECT a, a FROM link UNION SELECT r.a, l.b FROM reach r JOIN link l ON r.b = l.a),
person AS (SELECT a AS student_id, min(b) AS person_id FROM reach GROUP BY a)
SELECT student_id, person_id, count(*) OVER (PARTITION BY person_id) AS accounts,
       count(*) FILTER (account_status = 'blocked') OVER (PARTITION BY person_id) AS blocked
FROM person JOIN p USING (student_id)
"""
