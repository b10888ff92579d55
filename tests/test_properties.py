"""Properties of the call lists that hold whatever the data."""

from __future__ import annotations

import re

import pytest
from table_checks import data_dir
from pyspark.sql import functions as F

from calllists.operators import eligibility, suppression
from calllists.plans import mailing
from calllists.rules import Rules
from calllists.sources.tables import Tables

PHONES = [f"telefone_{i}" for i in range(1, 21)]


@pytest.fixture(scope="module")
def run(spark):
    return mailing.campaign_mailing(Tables(spark, data_dir("odd")), Rules())


def test_rows_do_not_depend_on_partition_count(spark):
    t = Tables(spark, data_dir("sf0.01"))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(mailing.negotiator_mailing(t, Rules()).rows.collect(), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


def test_phone_slots_have_no_gaps_and_hold_valid_numbers(run):
    for row in run.rows.select(*PHONES).collect():
        values = list(row)
        filled = [v for v in values if v != ""]
        assert values[: len(filled)] == filled
        assert all(re.fullmatch(r"[0-9]{10,}", v) for v in filled)


def test_no_blocked_or_agreement_debtor_is_listed(spark, run):
    t = Tables(spark, data_dir("odd"))
    rules = Rules()
    keys = {r.document_key for r in suppression.suppression_keys(t.outcomes, rules).collect()}
    listed = [r.cod for r in run.rows.select("cod").collect()]
    digits = [None if c is None else re.sub(r"[^0-9]", "", c) for c in listed]
    assert not [d for d in digits if d in keys]
    blocked = eligibility.agreement_debtors(t.installments, rules).join(
        t.persons.select(F.col("person_id").alias("debtor_id"), "document"), "debtor_id"
    )
    positions = run.kept.join(blocked.select("debtor_id"), "debtor_id", "left_semi")
    assert positions.count() == 0


def test_every_listed_row_has_a_campaign(run):
    assert run.rows.where(F.col("campanha").isNull()).count() == 0
