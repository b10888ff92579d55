"""Shards, source divergence and resampling against plain versions on rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from calllists.llm import divergence, resampling, sharding

DOCUMENTS = "doc_id long, text string, lang string, source string, bytes string, shard string, rank string, term string"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD_TEXTS = [None, "", " \n\t", "É é ÀB", "a", "😀 😀 x😀", "x" * 5_000, "1 " * 3_000, "A1-b2_C3", "\x00zero\x7f"]


def _documents(spark, seed: int = 3, size: int = 120):
    """Odd texts, ordinary ones, and one text that a third of the rows repeat, most of one source."""
    r = random.Random(seed)
    texts = ODD_TEXTS + ["the same text again " * 12] * (size // 3)
    texts += [" ".join(f"w{int(r.paretovariate(0.6)) % 300}x" for _ in range(r.randint(1, 80))) for _ in range(size - len(texts))]
    rows = [(k, t, r.choice(["en", "de", None, ""]), r.choice(["hot"] * 4 + ["a", "b", None]), "x", "y", "z", "w") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS), rows


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_are_nearly_equal_and_keep_copies_together(spark, shards):
    documents, rows = _documents(spark, size=600)
    got = {r.doc_id: r for r in sharding.sharded(documents, shards).collect()}
    assert {k: (r.size, r.text_crc32) for k, r in got.items()} == {
        k: (len((t or "").encode()) + 1, crc32((t or "").encode())) for k, t, *_ in rows
    }
    copies, sizes, slots = defaultdict(set), Counter(), defaultdict(list)
    for r in got.values():
        copies[r.text_crc32].add(r.shard)
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(len(found) == 1 for found in copies.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    group = Counter()
    for r in got.values():
        group[r.text_crc32] += r.size
    fair = [n for n in sizes.values() if n < max(group.values())]
    assert set(sizes) == set(range(shards))
    assert not fair or max(fair) - min(fair) <= 2 * sorted(group.values())[-2]


def test_few_texts_and_none_have_shards_too(spark):
    assert sharding.sharded(spark.createDataFrame([], DOCUMENTS)).count() == 0
    rows = [(k % 2, None, None, None, "", "", "", "") for k in range(5)] + [(None, "one", "en", "s", "", "", "", "")]
    got = sharding.sharded(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert len(got) == 6 and len({r.shard for r in got if r.size == 1}) == 1


def test_divergence_equals_the_plain_sums(spark):
    documents, rows = _documents(spark)
    uses, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(ASCII_LOWER))
        uses[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    want = set()
    for lang, documents_of in held.items():
        kept = [t for t, n in documents_of.items() if n >= 3]

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        groups = {source: counts for (of, source), counts in uses.items() if of == lang}
        share = {source: shares(counts) for source, counts in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        for source, p in share.items():
            pairs = [(o, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for o, q in share.items() if o != source]
            terms = [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in kept if groups[source][t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = enumerate(sorted(items, key=lambda x: (-x[1], x[0].encode())), 1)
                want |= {(lang, source, part, item, value, rank) for rank, (item, value) in ranked if part == "pair" or rank <= 200}
    got = divergence.source_divergence(documents).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert divergence.source_divergence(documents.limit(0)).count() == 0


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_the_plain_draw(spark, longest):
    documents, rows = _documents(spark)
    target = spark.createDataFrame([("w1x w2x w1x",), (None,), ("Target only",)], "text string")

    def buckets(text):
        found = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(ASCII_LOWER))
        runs = [" ".join(found[k : k + n]) for n in range(1, longest + 1) for k in range(len(found) - n + 1)]
        return [crc32(run.encode()) % 10_000 for run in runs], len(found)

    s, t = (Counter(b for text in texts for b in buckets(text)[0]) for texts in ([r[1] for r in rows], [r.text for r in target.collect()]))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    want, long_enough = {}, []
    for doc_id, text, *_ in rows:
        found, n = buckets(text)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        want[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        long_enough += [doc_id] if n >= 20 else []
    long_enough.sort(key=lambda k: (-want[k][2], k))
    for rank, doc_id in enumerate(long_enough[: len(long_enough) * 10 // 100], 1):
        want[doc_id][3] = rank
    got = resampling.resampled(documents, target, longest=longest).collect()
    assert {r.doc_id: list(r[1:]) for r in got} == want and len(got) == len(rows)


def test_resampling_of_nothing_and_of_rows_without_id(spark):
    target = spark.createDataFrame([], "text string")
    assert resampling.resampled(spark.createDataFrame([], DOCUMENTS), target).count() == 0
    rows = [(None, "a " * 30, None, None, "", "", "", "")] * 12
    got = resampling.resampled(spark.createDataFrame(rows, DOCUMENTS), target).collect()
    assert sorted(r.rank or 0 for r in got) == [0] * 11 + [1]
