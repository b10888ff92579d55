"""Benchmark passages: longest matches, and the documents that stay. All texts are made up here."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from calllists.llm import decontamination


def _longest(text: list[str], items: list[list[str]]) -> int:
    """The longest common stretch that begins with a whole window, by trying all places."""
    best = 0
    for item in items:
        for a in range(len(text)):
            for b in range(len(item)):
                size = 0
                while a + size < len(text) and b + size < len(item) and text[a + size] == item[b + size]:
                    size += 1
                if size >= 10:
                    best = max(best, size)
    return best


def test_longest_matches_equal_those_of_all_places():
    r = random.Random(8)
    items = [[r.choice("abcd") for _ in range(r.randint(10, 60))] for _ in range(12)]
    texts = [[r.choice("abcdx") for _ in range(r.randint(0, 20))] for _ in range(60)]
    for text in texts[::2]:
        item = r.choice(items)
        first = r.randrange(len(item))
        text += item[first : first + r.randint(5, 60)] + [r.choice("abcd")]
    benchmark = decontamination.Benchmark([(str(k), " ".join(x)) for k, x in enumerate(items)])
    batch = decontamination.pa.record_batch({"text": [" ".join(x) for x in texts], "found": decontamination.pa.nulls(len(texts), decontamination._FOUND)})
    found = [x["longest"] for x in decontamination._searched(benchmark, batch)["found"].to_pylist()]
    assert found == [_longest(x, items) for x in texts]
    assert len(set(found)) > 5


@pytest.mark.parametrize("block_bytes", [1_000_000, 150])
def test_stage_removes_exactly_the_documents_with_passages(spark, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    passage = " ".join(f"word{k}" for k in range(30))
    items = [("long", passage), ("short", "only four words here"), ("none", None), (None, "clean text"), ("blank", " . ")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    nine, ten = (" ".join(passage.split()[5 : 5 + n]) for n in (9, 10))
    texts = [None, "", "clean text", f"before {nine} after", f"before {ten.upper()} after", "Only four words, here!", "only four words", passage, passage]
    rows = [(k, text, "found", k) for k, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, found string, n_chars int")
    kept = corpus_pipeline.without_benchmark_passages(spark, documents, str(tmp_path))
    assert kept.columns == documents.columns
    assert sorted(kept.collect()) == [rows[k] for k in (0, 1, 2, 3, 6)]


def test_without_items_nothing_is_found(spark):
    documents = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    found = decontamination.contamination(documents, spark.createDataFrame([], "item_id string, text string")).collect()
    assert [(x.doc_id, x.n_words, x.n_hit, x.contaminated) for x in sorted(found)] == [(1, 3, 0, False), (2, 0, 0, False)]
