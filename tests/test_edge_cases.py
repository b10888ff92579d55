"""Hand-built cases for the rules that are easy to get wrong.

Every name, document and phone below is made up for the test.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from calllists import schemas
from calllists.operators import eligibility, phones, suppression
from calllists.rules import Rules

AS_OF = datetime(2025, 1, 31, 12, 0, 0)
RULES = Rules(as_of=AS_OF)


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def test_due_exactly_at_run_clock_is_not_overdue(spark):
    rows = [
        (1, 10, 1, 5, 0, "C", datetime(2025, 1, 31, 12, 0, 0)),
        (2, 10, 1, 5, 0, "C", datetime(2025, 1, 31, 0, 0, 0)),
        (3, 10, 1, 5, 0, "c", datetime(2024, 1, 1)),
        (4, 10, 1, 5, 0, "C ", datetime(2024, 1, 1)),
        (5, 10, 1, 5, 0, None, datetime(2024, 1, 1)),
        (6, 10, 1, 5, 1, "I", datetime(2024, 1, 1)),
        (7, 10, 1, 5, 0, "I", datetime(2024, 1, 1)),
    ]
    df = frame(spark, schemas.INSTALLMENTS, rows)
    got = sorted(r.installment_id for r in eligibility.overdue_installments(df, RULES).collect())
    assert got == [2, 7]


def test_excluded_and_null_campaigns_are_dropped_unknown_kept(spark):
    rows = [(i, 10, 1, c, 0, "C", datetime(2024, 1, 1)) for i, c in enumerate([12, 65, None, 81, 5])]
    df = frame(spark, schemas.INSTALLMENTS, rows)
    got = sorted(r.campaign_id for r in eligibility.exclude_campaigns(df, RULES).collect())
    assert got == [5, 81]


def _positions(spark, installments, persons=None, campaigns=None):
    persons = persons or [(10, "F", "Ana", "123.456.789-09", datetime(2020, 1, 1)), (1, "J", "Cred", None, datetime(2020, 1, 1))]
    campaigns = campaigns or [(5, "Camp", True, datetime(2020, 1, 1))]
    return eligibility.debtor_positions(
        frame(spark, schemas.INSTALLMENTS, installments),
        frame(spark, schemas.PERSONS, persons),
        frame(spark, schemas.CAMPAIGNS, campaigns),
        RULES,
    )


def test_eligible_installments_keep_repeats_and_drop_unknown_or_agreed_debtors(spark):
    late, later = datetime(2025, 1, 1), datetime(2026, 1, 1)
    rows = [
        (1, 10, 1, 5, 0, "C", late),
        (1, 10, 1, 5, 0, "C", late),  # exact repeat
        (2, 10, 1, 5, 1, "C", late),  # paid
        (3, 11, 1, 5, 0, "C", late),
        (4, 11, 1, None, 0, "A", later),  # agreement outside every campaign, not yet due
        (5, 12, 1, 5, 0, "C", late),
        (6, 12, 1, 5, 1, "A", late),  # closed agreement
        (7, 99, 1, 5, 0, "C", late),  # nobody's
        (8, None, 1, 5, 0, "C", late),
        (9, 13, 1, None, 0, "C", late),
        (10, 12, 1, 5, None, "A", late),
    ]
    installments = frame(spark, schemas.INSTALLMENTS, rows)
    persons = spark.createDataFrame([(i,) for i in (10, 10, 11, 12, 13, None)], "person_id long")
    got = eligibility.eligible_installments(installments, persons, RULES)
    assert sorted(r.installment_id for r in got.collect()) == [1, 1, 5]
    assert got.columns == eligibility.INSTALLMENT_COLUMNS


def test_agreements_block_everywhere_but_closed_ones_do_not(spark):
    debt = (1, 10, 1, 5, 0, "C", datetime(2024, 1, 1))
    open_future_agreement = (2, 10, 1, 12, 0, "A", datetime(2026, 1, 1))
    closed_agreement = (3, 10, 1, 5, 1, "A", datetime(2024, 1, 1))
    assert _positions(spark, [debt, open_future_agreement]).count() == 0
    assert _positions(spark, [debt, closed_agreement]).count() == 1


@pytest.mark.parametrize(
    "due, days, bucket",
    [
        (datetime(2025, 1, 31, 0, 0), 0, "1. Até 90 dias"),
        (datetime(2024, 11, 2, 23, 59), 90, "1. Até 90 dias"),
        (datetime(2024, 11, 1), 91, "2. 91 a 180 dias"),
        (datetime(2024, 8, 4), 180, "2. 91 a 180 dias"),
        (datetime(2024, 8, 3), 181, "3. 181 a 360 dias"),
        (datetime(2024, 2, 6), 360, "3. 181 a 360 dias"),
        (datetime(2024, 2, 5), 361, "4. 361 a 720 dias"),
        (datetime(2023, 2, 11), 720, "4. 361 a 720 dias"),
        (datetime(2023, 2, 10), 721, "5. Acima de 720 dias"),
    ],
)
def test_aging_counts_calendar_days(spark, due, days, bucket):
    row = _positions(spark, [(1, 10, 1, 5, 0, "C", due)]).collect()[0]
    assert (row.days_overdue, row.aging_bucket) == (days, bucket)


def test_lookback_is_inclusive_and_open_ended(spark):
    rows = [
        (1, "a", 56, datetime(2025, 1, 24, 12, 0, 0), datetime(2025, 1, 24, 12), None, None),
        (2, "b", 57, datetime(2025, 1, 24, 11, 59, 59), datetime(2025, 1, 24, 12), None, None),
        (3, "c", 59, datetime(2025, 2, 5), datetime(2025, 2, 5), None, None),
        (4, "d", 60, datetime(2025, 1, 30), datetime(2025, 1, 30), None, None),
    ]
    df = frame(spark, schemas.OUTCOMES, rows)
    got = sorted(r.document for r in suppression.recent_outcomes(df, RULES).collect())
    assert got == ["a", "c"]


def _suppress(spark, debtor_document, logged_documents, symmetric=False):
    persons = [(10, "F", "Ana", debtor_document, datetime(2020, 1, 1)), (1, "J", "Cred", None, datetime(2020, 1, 1))]
    positions = _positions(spark, [(1, 10, 1, 5, 0, "C", datetime(2024, 1, 1))], persons=persons)
    outcomes = frame(
        spark,
        schemas.OUTCOMES,
        [(i, d, 56, datetime(2025, 1, 30), datetime(2025, 1, 30), None, None) for i, d in enumerate(logged_documents)],
    )
    return suppression.suppress_recent(positions, outcomes, RULES, symmetric).count()


def test_suppression_matches_digits_against_stripped_log(spark):
    assert _suppress(spark, "123.456.789-09", ["12345678909"]) == 0
    assert _suppress(spark, "123.456.789-09", ["123.456.789-09"]) == 0
    # A stray space in the log suppresses nobody unless keys are symmetric.
    assert _suppress(spark, "123.456.789-09", ["123.456.789-09 "]) == 1
    assert _suppress(spark, "123.456.789-09", ["123.456.789-09 "], symmetric=True) == 0


def test_null_document_is_suppressed_only_by_a_null_key(spark):
    assert _suppress(spark, None, ["999"]) == 1
    assert _suppress(spark, None, ["999", None]) == 0


def _contacts(spark, rows):
    return frame(spark, schemas.CONTACTS, [(*r, datetime(2024, 1, 1)) for r in rows])


def test_phone_classes_blanks_and_strict_filter(spark):
    df = _contacts(
        spark,
        [
            (1, 10, "11", "91234-5678", None, None),
            (2, 10, "11", "   ", 0, 1),
            (3, 10, "11", "", 0, 1),
            (4, 10, "11", " 9", 0, 2),
            (5, 10, None, "N/A", 1, 1),
            (6, 10, "11", "98765-4321", 0, 1),
        ],
    )
    classes = {r.contact_id: r.phone_class for r in phones.phone_classes(df).collect()}
    assert classes == {1: "secondary", 6: "primary"}
    strict = {r.contact_id: r.phone_class for r in phones.usable_phones_strict(df).collect()}
    assert strict == {6: "primary"}


def test_ranks_use_raw_number_then_area_code_nulls_first(spark):
    df = _contacts(
        spark,
        [(1, 10, "21", "900000000", 0, 1), (2, 10, None, "900000000", 0, 1), (3, 10, "11", "800000000", 0, 1)],
    )
    ranks = {r.contact_id: r.phone_rank for r in phones.rank_phones(df).collect()}
    assert ranks == {3: 1, 2: 2, 1: 3}


def test_phone_list_cleans_then_caps_and_keeps_phoneless_debtors(spark):
    contact_rows = [(i, 10, None, f"{i:02d}", 0, 1) for i in range(1, 21)]  # 20 invalid, ranked first
    contact_rows += [(30, 10, "11", "9１２3456789", 0, 0), (31, 10, "11", "999999999", 0, 0)]
    persons = [
        (10, "F", "Ana", "1", datetime(2020, 1, 1)),
        (11, "F", "Bia", "2", datetime(2020, 1, 1)),
        (1, "J", "Cred", None, datetime(2020, 1, 1)),
    ]
    positions = _positions(
        spark, [(1, 10, 1, 5, 0, "C", datetime(2024, 1, 1)), (2, 11, 1, 5, 0, "C", datetime(2024, 1, 1))], persons=persons
    )
    lists = phones.identity_phone_lists(
        positions, phones.rank_phones(_contacts(spark, contact_rows)), eligibility.IDENTITY, RULES
    )
    got = {r.name: (r.phones, r.valid_phones) for r in lists.collect()}
    # Ranks follow the raw number ('9' sorts before a full-width digit); cleaning
    # then drops the full-width digits, leaving 10 ASCII digits.
    assert got == {"Ana": (["11999999999", "1193456789"], 2), "Bia": ([], 0)}


def _replies(spark, rows):
    return frame(spark, schemas.DIALER_REPLIES, [(i, k, "k" * 32, None, None, s, b, datetime(2025, 1, 1)) for i, (k, s, b) in enumerate(rows)])
