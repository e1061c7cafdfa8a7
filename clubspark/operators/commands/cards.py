"""Card issue commands."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubspark.functions.columns import date_text
from clubspark.operators.commands.common import (
    CommandResult, commands, first_error, first_per_key, number_accepted, token_text,
)
from clubspark.sources.requests import int_field, text_field


def issue_cards(api: DataFrame, membership: DataFrame, card: DataFrame, secret: str | None = None) -> CommandResult:
    """Issue one card per active membership of the requesting member, with its QR payload.

    The 8 hex digits cannot be computed without ``secret``; reruns with the same one agree.
    ``check_unique`` reports any card-number clash.
    """
    secret = secret or secrets.token_hex(32)
    cmds = commands(api, "POST", exact="/cards").select(
        "seq", "ts", text_field("v", "memberId").alias("member_id"), text_field("v", "firstName").alias("fn"),
        text_field("v", "lastName").alias("ln"), int_field("v", "membershipId").alias("membership_id"))
    m = membership.select("membership_id", F.col("student_id").alias("__owner"), F.col("status").alias("__status"),
                          "membership_number", "end_date")
    has_card = card.select("membership_id").distinct().withColumn("__carded", F.lit(True))
    out = cmds.join(m, "membership_id", "left").join(has_card, "membership_id", "left").withColumn("pre", first_error(
        (F.col("member_id").isNull() | F.col("fn").isNull() | F.col("ln").isNull()
         | F.coalesce(F.col("membership_id") < 1, F.lit(True)), "VALIDATION_ERROR"),
        (F.col("__owner").isNull() | (F.col("__owner") != F.col("member_id"))
         | ~F.coalesce(F.col("__status") == "active", F.lit(False)), "NOT_FOUND"),
        (F.col("__carded").isNotNull(), "CARD_EXISTS"),
    ))
    ok = first_per_key(out.where(F.col("pre").isNull()), ["membership_id"])
    out = ok.unionByName(out.where(F.col("pre").isNotNull()).withColumn("__first", F.lit(False))).withColumn(
        "error_code", F.coalesce("pre", F.when(~F.col("__first"), F.lit("CARD_EXISTS")))
    ).withColumn("accepted", F.col("error_code").isNull())
    suffix = F.upper(F.substring(token_text(secret, F.col("seq"), F.lit("card")), 1, 8))
    number = F.concat(F.lit("CARD-"), F.col("member_id"), F.lit("-"), suffix)
    out = number_accepted(out, card, "card_id").withColumn("card_number", F.when(F.col("accepted"), number))
    outcomes = out.select("seq", "accepted", "error_code", "card_id", "card_number")
    qr = F.to_json(F.struct(F.col("card_number").alias("cardNumber"), F.col("member_id").alias("studentId"),
                            F.col("membership_number").alias("membershipNumber"),
                            date_text("end_date").alias("validUntil")))
    new_rows = out.where("accepted").select(
        "card_id", "membership_id", "card_number", qr.alias("qr_code_data"), F.col("ts").alias("generated_at"))
    return CommandResult(outcomes, {"membership_card": card.unionByName(new_rows)})
