"""Column helpers against plain-Python versions on random text.

The strings are random and made up for the test; they mix ASCII and other
Unicode digits, separators, spaces and NULLs.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from calllists.functions.aging import aging_bucket
from calllists.functions.documents import digits_key, strip_key
from calllists.functions.files import sanitize_file_name
from calllists.functions.phones import clean_phone, compose_phone
from calllists.storage import arrow_uri

ALPHABET = list("0123456789.-/ ()+;:\\ab") + ["１", "٣", "ç", " ", "é"]


def random_texts(n=400, seed=11):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        if rng.random() < 0.05:
            out.append(None)
        else:
            out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 18))))
    return out


def py_digits(s):
    return None if s is None else re.sub(r"[^0-9]", "", s)


def py_clean(s):
    d = re.sub(r"[^0-9]", "", s or "")
    return d if len(d) >= 10 else ""


def test_document_keys_and_phone_cleaning(spark):
    texts = random_texts()
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(texts, reversed(texts)))]
    df = spark.createDataFrame(rows, "i int, a string, b string")
    got = df.select(
        "i",
        digits_key("a").alias("d"),
        strip_key("a").alias("s"),
        compose_phone("a", "b").alias("p"),
        clean_phone(compose_phone("a", "b")).alias("c"),
        sanitize_file_name(F.col("a")).alias("f"),
    ).collect()
    for r in got:
        _, a, b = rows[r.i]
        assert r.d == py_digits(a)
        assert r.s == (None if a is None else a.replace(".", "").replace("-", "").replace("/", ""))
        assert r.p == (a or "") + (b or "")
        assert r.c == py_clean((a or "") + (b or ""))
        assert r.f == (None if a is None else a.replace("/", "-").replace("\\", "-").replace(":", "-"))


def test_aging_bucket_bounds(spark):
    days = list(range(-5, 800))
    df = spark.createDataFrame([(d,) for d in days], "d int")
    got = {r.d: r.b for r in df.select("d", aging_bucket("d").alias("b")).collect()}

    def py_bucket(d):
        for upper, label in ((90, "1. Até 90 dias"), (180, "2. 91 a 180 dias"), (360, "3. 181 a 360 dias"), (720, "4. 361 a 720 dias")):
            if d <= upper:
                return label
        return "5. Acima de 720 dias"

    assert got == {d: py_bucket(d) for d in days}


def test_hadoop_paths_name_the_stores_that_arrow_knows():
    assert arrow_uri("s3a://bucket/a b/c.csv") == ("s3://bucket/", "a b/c.csv")
    assert arrow_uri("hdfs://host:8020/data/x") == ("hdfs://host:8020/", "data/x")
    assert arrow_uri("file:///data/x") == arrow_uri("file:/data/x") == arrow_uri("/data/x") == ("", "/data/x")
