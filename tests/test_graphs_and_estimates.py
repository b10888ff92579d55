"""Clusters against a union-find over the same rows; estimates within their bounds;
samples of exact size."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from table_checks import data_dir
from pyspark.sql import functions as F

from calllists.operators import approx, components, outcome_stats
from calllists.plans import jobs
from calllists.sources.tables import Tables


def digits(s):
    return None if s is None else re.sub(r"[^0-9]", "", s)


def clean(area, number):
    d = digits((area or "") + (number or ""))
    return d if len(d) >= 10 else ""


def usable(r):
    return (r.is_inactive is None or r.is_inactive != 1) and r.number is not None and r.number.rstrip(" ") != "" and (
        r.is_primary in (0, 1, None)
    )


def union_find(nodes, groups):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups:
        members = [m for m in members if m in parent]
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {n: find(n) for n in nodes}
    comp = defaultdict(list)
    for n, r in roots.items():
        comp[r].append(n)
    return {n: (min(comp[r]), len(comp[r])) for n, r in roots.items()}


def phone_groups(contact_rows):
    by_phone = defaultdict(set)
    for r in contact_rows:
        if usable(r) and clean(r.area_code, r.number):
            by_phone[clean(r.area_code, r.number)].add(r.person_id)
    return by_phone


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_phone_clusters_match_union_find(spark, scale):
    t = Tables(spark, data_dir(scale))
    groups = phone_groups(t.contacts.collect())
    nodes = {p for g in groups.values() for p in g}
    want = union_find(nodes, [sorted(g) for g in groups.values()])
    got = {r.person_id: (r.cluster_id, r.size) for r in components.phone_clusters(t.contacts).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_identity_clusters_match_union_find(spark, scale):
    t = Tables(spark, data_dir(scale))
    persons = t.persons.collect()
    nodes = {p.person_id for p in persons}
    by_doc = defaultdict(set)
    for p in persons:
        if digits(p.document):
            by_doc[digits(p.document)].add(p.person_id)
    groups = [sorted(g & nodes) for g in phone_groups(t.contacts.collect()).values()] + [sorted(g) for g in by_doc.values()]
    want = union_find(nodes, groups)
    got = {r.person_id: (r.cluster_id, r.size) for r in components.person_identity_clusters(t.persons, t.contacts).collect()}
    assert got == want


def test_approximate_debtors_within_bound(spark):
    positions = jobs.debtor_positions(spark, data_dir("sf0.1"))
    exact = {r.campaign_name: r.n for r in positions.groupBy("campaign_name").agg(F.count_distinct("debtor_id").alias("n")).collect()}
    got = {r.campaign_name: r.approx_debtors for r in approx.approx_debtors_per_campaign(positions).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= max(2, 0.05 * n) for k, n in exact.items())


def test_attempt_quantiles_within_rank_bound(spark):
    outcomes = Tables(spark, data_dir("sf0.1")).outcomes
    counts = sorted(
        r["count"] for r in outcome_stats.keyed_events(outcomes).groupBy("document_key").count().collect()
    )
    n = len(counts)
    row = approx.approx_attempt_quantiles(outcomes).collect()[0]
    assert row.keys == n and row.max_attempts == counts[-1]
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        lo = sum(1 for c in counts if c < value)
        hi = sum(1 for c in counts if c <= value)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_frequent_documents_cover_heavy_keys(spark):
    outcomes = Tables(spark, data_dir("sf0.1")).outcomes
    events = outcome_stats.distinct_events(outcomes)
    total = events.count()
    counts = {r.document_key: r["count"] for r in outcome_stats.keyed_events(outcomes).groupBy("document_key").count().collect()}
    got = {r.document_key: r.approx_events for r in approx.frequent_documents(outcomes).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * total} <= got.keys()
    assert all(counts[k] >= 0.005 * total and abs(v - counts[k]) <= 0.001 * total for k, v in got.items())
