"""Documents drawn so that their words resemble those of a target text collection.

Words, or runs of words, fall into a fixed number of buckets by checksum. A bucket's
gain says how much more often it occurs in the target than in the documents, and a
document's weight adds up the gains of its features. Adding noise of a fixed
distribution to the weights and taking the highest sums draws without replacement
in proportion to the importance of each document; the noise follows from doc_id, so a
draw can be repeated.

Most words are of a few thousand kinds. Their checksums, and the buckets of the most
frequent word pairs, are looked up in a small vocabulary that every task gets; the
checksum of a pair goes on from that of its first word. Whatever the vocabulary lacks is worked
out directly, so it changes the speed and never a result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calllists.llm.terms import LETTERS_AND_DIGITS, words
from calllists.operators.sequence import number_within
from calllists.workspace import stored

BUCKETS = 10_000
#: Documents with fewer words are never drawn; this share of the others is.
LEAST_WORDS, DRAWN_PERCENT = 20, 10
#: Frequent words and pairs held by the vocabulary, and the documents it is taken from, at most.
FREQUENT, SAMPLED_DOCUMENTS = 20_000, 2_000
SEED = 2024


class _States(dict):
    """Checksums of words; those of unknown words are worked out."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class Features:
    """Buckets of the words of a text, and of its word pairs if ``longest`` is 2."""

    def __init__(self, texts: list[str], longest: int = 1, buckets: int = BUCKETS):
        if longest not in (1, 2):
            raise ValueError("runs have one or two words")
        self.longest, self.buckets = longest, buckets
        found = [words(text, LETTERS_AND_DIGITS) for text in texts]
        self.states = _States((word, crc32(word)) for word, _ in Counter(w for f in found for w in f).most_common(FREQUENT))
        frequent = Counter(p for f in found for p in pairwise(f)).most_common(FREQUENT) if longest == 2 else []
        self.pairs = {pair: self._state(*pair) for pair, _ in frequent}

    def _state(self, first: bytes, second: bytes) -> int:
        return crc32(b" " + second, self.states[first])

    def of(self, text: str | None) -> tuple[np.ndarray, int]:
        """The bucket of each feature of ``text``, and its number of words."""
        found = words(text, LETTERS_AND_DIGITS)
        states = list(map(self.states.__getitem__, found))
        if self.longest == 2:
            for pair in pairwise(found):
                state = self.pairs.get(pair)
                states.append(self._state(*pair) if state is None else state)
        return np.array(states, np.int64) % self.buckets, len(found)


def frequent_features(documents: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> Features:
    """Features with a vocabulary from the first documents, at most ``SAMPLED_DOCUMENTS`` of them."""
    return Features([row.text for row in documents.select("text").where("text is not null").limit(SAMPLED_DOCUMENTS).collect()], longest, buckets)


def bucket_totals(texts: DataFrame, features: Features) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    sent = texts.sparkSession.sparkContext.broadcast(features)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(sent.value.buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                totals += np.bincount(sent.value.of(text.as_py())[0], minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    totals = np.zeros(features.buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket's smoothed share is larger in the target."""
    s_all, t_all = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def resampled(documents: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, longest: int = 1) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``documents``.

    ``rank`` numbers the documents drawn from 1, by score and then doc_id, and is null for the
    others. ``percent`` of the documents with at least 20 words are drawn. A null text has no
    words. ``target`` has a column text.
    """
    features = frequent_features(documents, longest)
    spark = documents.sparkSession
    sent = spark.sparkContext.broadcast((features, gains(bucket_totals(documents, features), bucket_totals(target, features))))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, gain = sent.value
        for batch in batches:
            rows = [(len(found), n, int(gain[found].sum())) for found, n in (features.of(text.as_py()) for text in batch["text"])]
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 3)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_features", "n_words", "weight"])

    weighed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        weigh, "doc_id long, n_features long, n_words long, weight long"
    )
    drawn_by = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
                                         .cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn_by + 0.5) / float(1 << 32))))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "resampling-scores")

    eligible = scored.where(F.col("n_words") >= LEAST_WORDS)
    drawn = eligible.count() * percent // 100
    ranked = number_within(eligible, [], [F.desc("score"), F.col("doc_id")], "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    others = scored.where(F.col("n_words") < LEAST_WORDS).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", rank).unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")
