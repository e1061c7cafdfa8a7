"""Groups over chains of links, and accounts of one person."""

from __future__ import annotations

import datetime as dt
import random

from clubspark.functions.groups import linked_groups
from clubspark.operators.linked_accounts import link_member_accounts


def test_long_chain_and_hub(spark):
    order = list(range(200))
    random.Random(3).shuffle(order)
    links = list(zip(order, order[1:])) + [(1000, 1000 + i) for i in range(1, 50)] + [(5000, 5000), (None, 7)]
    got = {r["member"]: r["root"] for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 200)} | {1000 + i: 1000 for i in range(1, 50)}


def test_accounts_of_one_person(spark):
    """Made-up students: Z and B share a name with different accents, B and C an address; E and F have empty addresses."""
    born = dt.date(2000, 1, 1)
    rows = [("Z", "Zoé", "Li", "z@x.org", "active"), ("B", " ZOÉ ", "li", "b@x.org", "blocked"),
            ("C", "Other", "Name", "B@X.org ", "Blocked"), ("E", "E", "E", " ", "active"), ("F", "F", "F", "", None)]
    df = spark.createDataFrame([(i, f, l, born, m, s) for i, f, l, m, s in rows],
                               "student_id string, first_name string, last_name string, date_of_birth date, email string, account_status string")
    assert {tuple(r) for r in link_member_accounts(df).collect()} == {(i, "B", 3, 1) for i in "BCZ"}
    assert link_member_accounts(df.limit(0)).isEmpty()
