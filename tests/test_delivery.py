"""Delivery and publishing, answered by recorded replies or by a sender.

The senders and the small tables of requests and replies are made up for the tests.
"""

from __future__ import annotations

import json
import re
import sys

from pyspark import cloudpickle
from table_checks import data_dir

from calllists.operators import delivery
from calllists.plans import jobs, publish
from calllists.schemas import DELIVERY_REPLIES

# Executors do not have the tests folder on their path: ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _requests(spark, n):
    rows = [(f"key{i}", f"body{i}", 7, i) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "batch_key string, body string, mailing_id long, batch_no int")


def _answers(spark, statuses):
    """Answers to uploads of list 7: the statuses of each body's sendings, in order."""
    rows = [(no, status) for no, listed in statuses.items() for status in listed]
    rows = [(i, "upload_contacts", None, 7, no, status, None if status is None else "{}") for i, (no, status) in enumerate(rows)]
    return spark.createDataFrame(rows, DELIVERY_REPLIES)


def test_only_unfinished_requests_are_sent_again(spark, tmp_path):
    answers = _answers(spark, {1: [200, 500], 2: [503, None, 201], 3: [429, 422, 200], 4: [500] * 5 + [200]})
    folder = str(tmp_path / "receipts")
    send = delivery.recorded(answers)
    first = {r.batch_key: r for r in delivery.delivered(delivery.deliver(_requests(spark, 5), "upload_contacts", send, folder)).collect()}
    assert {k: (r.attempt, r.outcome) for k, r in first.items()} == {
        "key1": (1, "ok"),
        "key2": (3, "ok"),
        "key3": (2, "invalid"),
        "key4": (4, "unavailable"),
        "key5": (4, "no_answer"),
    }
    second = {r.batch_key: r for r in delivery.delivered(delivery.deliver(_requests(spark, 5), "upload_contacts", send, folder)).collect()}
    assert {k: r.attempt for k, r in second.items()} == {"key1": 1, "key2": 3, "key3": 2, "key4": 6, "key5": 8}
    assert second["key4"].outcome == "ok"


def test_steps_read_their_own_requests_and_share_them_out(spark, tmp_path):
    sent = []
    answer = delivery.recorded(_answers(spark, {i: [503, 200] if i % 3 == 0 else [200] for i in range(1, 31)}))

    def counting(requests):
        scan = requests._jdf.queryExecution().executedPlan().toString()
        sent.append((re.search(r"PartitionFilters: \[[^\]]*\(step#\d+ = \d+\)", scan), [r.batch_key for r in requests.collect()]))
        return answer(requests)

    receipts = delivery.deliver(_requests(spark, 30), "upload_contacts", counting, str(tmp_path / "r"), step_requests=6)
    assert {r.batch_key: r.attempt for r in delivery.delivered(receipts).collect()} == {
        f"key{i}": 2 if i % 3 == 0 else 1 for i in range(1, 31)
    }
    assert len(sent) == 5 + 2 and all(pruned for pruned, _ in sent)
    assert sorted(k for _, keys in sent[:5] for k in keys) == sorted(f"key{i}" for i in range(1, 31))


def test_a_stop_keeps_the_receipts_of_finished_steps(spark, tmp_path):
    folder, calls = str(tmp_path / "receipts"), []
    send = delivery.recorded(_answers(spark, {i: [200] for i in range(1, 21)}))

    def stopping(requests):
        calls.append(1)
        if len(calls) == 3:
            raise KeyboardInterrupt
        return send(requests)

    try:
        delivery.deliver(_requests(spark, 20), "upload_contacts", stopping, folder, step_requests=5)
    except KeyboardInterrupt:
        pass
    kept = spark.read.parquet(folder).count()
    assert 0 < kept < 20
    receipts = delivery.deliver(_requests(spark, 20), "upload_contacts", send, folder)
    assert receipts.count() == receipts.select("batch_key").distinct().count() == 20


def test_a_sender_gets_every_request(spark, tmp_path):
    def sender():
        return lambda kind, key, body: (200, json.dumps([kind, key, body]))

    receipts = delivery.deliver(_requests(spark, 9), "upload_contacts", delivery.through(sender, 2), str(tmp_path / "r")).collect()
    assert sorted(json.loads(r.body) for r in receipts) == [["upload_contacts", f"key{i}", f"body{i}"] for i in range(1, 10)]
    assert {r.batch_no for r in receipts} == set(range(1, 10))


def test_no_requests_give_no_receipts(spark, tmp_path):
    none = _requests(spark, 1).limit(0)
    assert delivery.deliver(none, "upload_contacts", delivery.recorded(_answers(spark, {})), str(tmp_path / "r")).count() == 0


def test_campaigns_of_one_name_share_one_list(spark):
    contacts = spark.createDataFrame([("A",), ("A",), ("B",), ("C",)], "campaign_name string")
    campaigns = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A"), (4, "B"), (5, "D"), (6, "C")], "campaign_id long, name string")
    catalog = spark.createDataFrame([(i, "x", i != 6) for i in (2, 3, 3, 4, 5, 6)], "campaign_id long, name string, active boolean")
    targets = publish.publication_targets(contacts, catalog, campaigns)
    assert sorted((r.campaign_name, r.campaign_id) for r in targets.collect()) == [("A", 2), ("B", 4)]


def test_publication_sends_each_contact_to_one_list(spark):
    summary = jobs.publish_mailing(spark, data_dir("sf0.01")).collect()
    rows = jobs.campaign_mailing(spark, data_dir("sf0.01")).groupBy("campanha").count().collect()
    sizes = {r.campanha: r["count"] for r in rows}
    assert summary and len({r.campaign_name for r in summary}) == len(summary)
    for r in summary:
        assert r.contacts == (sizes[r.campaign_name] if r.list_id else 0)
        assert (r.weight_outcome is None) == (r.list_id is None)
    assert sum(r.create_outcome == "ok" for r in summary) > len(summary) // 2
