"""Plan shape: filters and columns reach the scans, no Python or cartesian step in
the mailing jobs, and the wide phone form agrees with the array form."""

from __future__ import annotations

from table_checks import data_dir
from pyspark.sql import functions as F

from calllists.operators import eligibility, phones, propensity
from calllists.plans import jobs
from calllists.rules import Rules
from calllists.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mailing_plans_stay_in_the_jvm(spark):
    for job in (jobs.campaign_mailing, jobs.negotiator_mailing):
        plan = plan_text(job(spark, data_dir("sf0.001")))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_installment_filters_reach_the_scan(spark):
    plan = plan_text(jobs.debtor_positions(spark, data_dir("sf0.001")))
    assert "EqualTo(status,0)" in plan and "LessThan(due_at,2025-01-31T12:00)" in plan
    # The installment scans read only the columns the positions use.
    assert "ReadSchema: struct<installment_id" not in plan


def test_pivot_compacted_equals_the_ranked_lists(spark):
    contacts = Tables(spark, data_dir("sf0.01")).contacts
    wide = phones.pivot_phones(contacts)
    cols = [c for c in wide.columns if c != "person_id"]
    primary = [c for c in cols if c.startswith("telefone_principal")]
    secondary = [c for c in cols if c.startswith("telefone_nao_principal")]
    compact = wide.select(
        "person_id",
        F.filter(F.array(*primary), lambda p: p.isNotNull()).alias("p"),
        F.filter(F.array(*secondary), lambda p: p.isNotNull()).alias("s"),
    )
    ranked = phones.rank_phones(contacts)

    def lists(cls):
        return {
            r.person_id: r.phones
            for r in ranked.where(F.col("phone_class") == cls)
            .groupBy("person_id")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("phone_rank", "phone"))), lambda x: x["phone"]).alias("phones"))
            .collect()
        }

    got = {r.person_id: (r.p, r.s) for r in compact.collect()}
    p, s = lists("primary"), lists("secondary")
    assert got == {k: (p.get(k, []), s.get(k, [])) for k in set(p) | set(s)}


def test_wide_phones_are_gathered_once_for_all_columns(spark):
    rows = [
        (1, 7, "11", "30", 0, 1),
        (2, 7, "11", "20", 0, 1),
        (3, 7, None, "10", None, 1),
        (4, 7, "11", "40", 0, None),
        (5, 8, "11", "50", 0, 0),
        (6, 8, "11", "60", 1, 1),
    ]
    contacts = spark.createDataFrame(
        rows, "contact_id long, person_id long, area_code string, number string, is_inactive int, is_primary int"
    )
    wide = phones.pivot_phones(contacts)
    assert wide.columns == ["person_id", *[f"telefone_principal{i}" for i in (1, 2, 3)], "telefone_nao_principal1"]
    assert sorted(map(tuple, wide.collect())) == [(7, "10", "1120", "1130", "1140"), (8, None, None, None, "1150")]

    def aggregates(width):
        return plan_text(phones.pivot_phones(contacts, {"primary": width, "secondary": 1})).count("partial_")

    assert aggregates(2) == aggregates(12)


def test_propensity_tells_debtors_it_has_not_seen_apart(spark):
    t = Tables(spark, data_dir("sf0.01"))
    scores, model = propensity.blocking_outcome_propensity(t.call_history, t.installments, Rules())
    assert model.held_out_auc > 0.65 and model.train_rows > model.test_rows > 500
    rows = scores.collect()
    assert len(rows) == len({r.debtor_id for r in rows})
    assert {r.debtor_id for r in rows} >= {r.debtor_id for r in t.installments.select("debtor_id").distinct().collect()}
    assert all(0.0 <= r.score <= 1.0 for r in rows)


def test_positions_do_not_depend_on_partitioning(spark):
    t = Tables(spark, data_dir("sf0.01"))
    rules = Rules()
    a = eligibility.debtor_positions(t.installments, t.persons, t.campaigns, rules)
    b = eligibility.debtor_positions(t.installments.repartition(13), t.persons.repartition(3), t.campaigns, rules)
    assert sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr)
