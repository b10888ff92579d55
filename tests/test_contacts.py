"""Upload contacts: validation, JSON objects and bounded batches, checked against
plain-Python versions of the same rules on the test tables."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from table_checks import data_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from calllists import schemas
from calllists.operators import contacts, delivery, sequence
from calllists.plans import publish
from calllists.sources.tables import Tables


def expected_object(row) -> dict:
    obj = {
        "name": row.name,
        "document": row.document,
        "phones": [p for p in row.phones if p is not None],
        "email": row.email,
        "external_id": row.external_id,
    }
    obj.update(row.extra or {})
    return {k: v for k, v in obj.items() if v is not None}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_valid_and_rejected_partition_the_input(spark, scale):
    upload = Tables(spark, data_dir(scale)).upload_contacts
    valid = contacts.validate_contacts(upload)
    rejected = contacts.rejected_contacts(upload)
    assert valid.count() + rejected.count() == upload.count()
    assert valid.where(F.exists("phones", lambda p: p.isNull())).count() == 0
    assert rejected.where(F.col("phone_count") <= 20).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_contact_json_matches_python_merge(spark, scale):
    upload = Tables(spark, data_dir(scale)).upload_contacts
    want = Counter(
        json.dumps(expected_object(r), sort_keys=True) for r in upload.collect() if len(r.phones) <= 20
    )
    got = Counter(json.dumps(json.loads(r.contact_json), sort_keys=True) for r in contacts.contact_json(upload).collect())
    assert got == want


def test_extra_overrides_and_nulls_base_fields(spark):
    # Made up for the test.
    rows = [(1, "e1", "Ana", "1", None, ["1", None], {"name": None, "phones": "x"}), (1, "e2", None, None, None, [], None)]
    df = spark.createDataFrame(rows, schemas.UPLOAD_CONTACTS)
    got = {r.external_id: json.loads(r.contact_json) for r in contacts.contact_json(df).collect()}
    assert got == {"e1": {"document": "1", "external_id": "e1", "phones": "x"}, "e2": {"external_id": "e2", "phones": []}}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batches_cover_every_contact_once_and_are_reproducible(spark, scale):
    upload = Tables(spark, data_dir(scale)).upload_contacts
    size = 37
    batches = contacts.contact_batches_json(upload, size).collect()
    per_mailing = Counter(r.mailing_id for r in contacts.contact_json(upload).collect())
    for mailing_id, n in per_mailing.items():
        sizes = sorted((r.batch_no, r.contacts) for r in batches if r.mailing_id == mailing_id)
        k = -(-n // size)
        assert [b for b, _ in sizes] == list(range(1, k + 1))
        assert all(c == size for _, c in sizes[:-1]) and sizes[-1][1] == n - size * (k - 1)
    sent = Counter(json.dumps(c, sort_keys=True) for r in batches for c in json.loads(r.body)["data"])
    want = Counter(json.dumps(json.loads(r.contact_json), sort_keys=True) for r in contacts.contact_json(upload).collect())
    assert sent == want
    again = contacts.contact_batches_json(upload, size).collect()
    assert {(r.mailing_id, r.batch_no, r.batch_key) for r in again} == {(r.mailing_id, r.batch_no, r.batch_key) for r in batches}
    assert len({r.batch_key for r in batches}) == len(batches)


def test_numbering_within_a_hot_key_equals_a_window(spark):
    # One key holds most rows, so it spans several range partitions.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 7).alias("k"), F.col("id").alias("v")
    )
    numbered = sequence.number_within(df, "k", [F.col("v")])
    window = df.withColumn("want", F.row_number().over(Window.partitionBy("k").orderBy("v")))
    joined = numbered.join(window, ["k", "v"])
    assert joined.count() == 5000
    assert joined.where(F.col("seq") != F.col("want")).count() == 0


def test_positional_batches_keep_all_contacts(spark):
    upload = Tables(spark, data_dir("sf0.01")).upload_contacts
    batches = contacts.contact_batches_array(upload).collect()
    assert sum(r.contacts for r in batches) == upload.count()
    first = json.loads(batches[0].body)["data"][0]
    assert isinstance(first, list) and len(first) >= 4


def test_ranks_of_one_person_with_most_phones_equal_a_window(spark):
    # Person 1 has most rows; numbers repeat and some begin alike.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 8, F.lit(1)).when(F.col("id") % 10 == 8, F.col("id") % 5).alias("k"),
        (F.col("id") * 7919 % 1000).cast("string").alias("v"),
        F.col("id"),
    )
    order = [F.col("v").asc_nulls_first(), F.col("id")]
    ranked = sequence.rank_within(df, ["k"], order, F.substring("v", 1, 1), "r")
    want = df.withColumn("w", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    joined = ranked.join(want.select("id", "w"), "id")
    assert joined.where(F.col("r") != F.col("w")).count() == 0 and joined.count() == 3000


def test_a_strict_upload_sends_a_list_whole_or_not_at_all(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.01"))
    lists = contacts.strict_upload_lists(t.upload_contacts)
    refused = {r.mailing_id for r in lists.where("not accepted").collect()}
    sent = t.upload_contacts.join(lists.where("accepted"), "mailing_id", "left_semi")
    folder = tmp_path / "receipts"
    with pytest.raises(contacts.RefusedListError, match=f"list {min(refused)}:"):
        publish.upload_strictly(t.upload_contacts, delivery.recorded(t.delivery_replies), str(folder))
    assert not folder.exists()
    receipts = publish.upload_strictly(sent, delivery.recorded(t.delivery_replies), str(folder), 10)
    assert {r.mailing_id for r in receipts.collect()} == {r.mailing_id for r in lists.where("accepted").collect()}
    assert refused and sum(r.sent for r in lists.collect()) == sent.count()
