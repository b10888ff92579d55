"""Quality of documents: fixed rules, then a classifier learned from labelled rows.

The rules count words, symbols, repeated lines and repeated passages over whole
texts. What passes them is scored by a logistic regression over hashed words
and hashed runs of 4 characters, whose mean weights add up to the logit. A part of
the labelled rows is kept from the fit and calibrates the probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calllists.llm.words import SPACE, Block, blocks, mix, windows

LEAST_WORDS = 50
REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
#: Documents whose calibrated probability of good quality is lower are not kept.
LEAST_PROBABILITY = 0.5
#: Labelled documents learned from, at most; every fifth of them calibrates.
SAMPLE_ROWS = 3_000
FEATURE_BITS = 18
RUN_CHARACTERS = 4
EPOCHS, BATCH_ROWS, RATE = 12, 50, 0.5
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``marks`` between neighbouring ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])


def _own(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)))


def rule_counts(block: Block) -> np.ndarray:
    """The five counts of each text, as rows."""
    starts, ends, counts = block.words()
    bounds, texts = block.bounds, np.arange(len(block))
    in_words = ~SPACE[block.data] & (block.data & 0xC0 != 0x80)

    breaks = np.flatnonzero(block.data == 0x0A)
    first = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    last = np.sort(np.concatenate([bounds[1:], breaks]))
    worded = np.searchsorted(starts, first) < np.searchsorted(starts, last)
    first, last = first[worded], last[worded]
    owner = np.searchsorted(bounds, first, "right") - 1
    _, earliest = np.unique(_own(block.hashes(first, last), owner), return_index=True)
    repeated_lines = np.bincount(owner, minlength=len(texts)) - np.bincount(owner[earliest], minlength=len(texts))

    found, whole = windows(block.hashes(starts, ends), counts, REPEAT_WINDOW)
    at = np.flatnonzero(whole)
    keys = _own(found[at], np.repeat(texts, np.diff(counts))[at])
    _, group, size = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(starts), bool)
    for k in range(REPEAT_WINDOW):
        repeated[at[size[group] > 1] + k] = True
    return np.stack([np.diff(counts), _per_text(in_words, bounds), _per_text(_SYMBOL[block.data], bounds), repeated_lines, _per_text(repeated, counts)], axis=1)


def features(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers of all words and of all runs of characters, each with its texts' bounds.

    Runs end with their text, so a text has the same features alone and among others.
    """
    starts, ends, counts = block.words()
    shift = np.uint64(64 - FEATURE_BITS)
    words = (block.hashes(starts, ends) >> shift).astype(np.int32)
    characters = np.flatnonzero(block.data & 0xC0 != 0x80)
    held = np.searchsorted(characters, block.bounds)
    after = np.minimum(np.arange(len(characters)) + RUN_CHARACTERS, np.repeat(held[1:], np.diff(held)))
    runs = block.hashes(characters, np.append(characters, len(block.data))[after])
    return [(words, counts), ((runs >> shift).astype(np.int32) + (1 << FEATURE_BITS), held)]


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def logits(self, block: Block) -> np.ndarray:
        total = np.full(len(block), self.bias)
        for numbers, bounds in features(block):
            sizes = np.diff(bounds)
            # Added up text by text, so that rounding does not depend on the texts around.
            total += np.bincount(np.repeat(np.arange(len(block)), sizes), self.weights[numbers], len(block)) / np.maximum(sizes, 1)
        return total

    def probabilities(self, block: Block) -> np.ndarray:
        return _logistic(self.slope * self.logits(block) + self.offset)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit(texts: list[str], good: np.ndarray) -> QualityModel:
    """A calibrated model of ``good`` (0 or 1) from whole ``texts``, the same for the same rows.

    With labels of one kind only, all texts have that label's share.
    """
    model = QualityModel(np.zeros(2 << FEATURE_BITS))
    if len(texts) < 10 or good.min() == good.max():
        model.offset = 10.0 * (2 * float(good.mean()) - 1 if len(good) else 1.0)
        return model
    calibrating = np.arange(len(texts)) % 5 == 4
    fitted = np.flatnonzero(~calibrating)
    rows = [features(block) for text in texts for block in blocks(pa.array([text]))]
    squares, bias_square = np.full(len(model.weights), 1e-8), 1e-8
    balance = np.where(good == 1, 0.5 / good[fitted].mean(), 0.5 / (1 - good[fitted].mean())) if 0 < good[fitted].mean() < 1 else np.ones(len(good))
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for part in np.array_split(order.permutation(fitted), max(1, len(fitted) // BATCH_ROWS)):
            numbers = np.concatenate([n for k in part for n, _ in rows[k]])
            sizes = np.array([len(n) for k in part for n, _ in rows[k]])
            scale = np.repeat(1 / np.maximum(sizes, 1), sizes)
            owner = np.repeat(np.repeat(np.arange(len(part)), 2), sizes)
            logit = np.bincount(owner, model.weights[numbers] * scale, len(part)) + model.bias
            error = (_logistic(logit) - good[part]) * balance[part] / len(part)
            slope = np.bincount(numbers, error[owner] * scale, len(model.weights))
            squares += slope**2
            model.weights -= RATE * slope / np.sqrt(squares)
            bias_square += error.sum() ** 2
            model.bias -= 0.1 * error.sum() / np.sqrt(bias_square)
    _calibrate(model, np.concatenate([model.logits(b) for k in np.flatnonzero(calibrating) for b in blocks(pa.array([texts[k]]))]), good[calibrating])
    return model


def _calibrate(model: QualityModel, logits: np.ndarray, good: np.ndarray) -> None:
    """Slope and offset that make the probabilities right on rows kept from the fit."""
    center, spread = logits.mean(), logits.std() + 1e-9
    x = np.stack([(logits - center) / spread, np.ones(len(logits))], axis=1)
    target = np.where(good == 1, (good.sum() + 1) / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    w = np.zeros(2)
    for _ in range(50):
        p = _logistic(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w -= np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * w)
    model.slope, model.offset = w[0] / spread, w[1] - w[0] * center / spread


def learn_quality(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """A model from the labelled documents, at most ``rows`` of them, drawn by a hash of doc_id."""
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")  # ``rows`` rows at most
    found = sample.orderBy(F.xxhash64("doc_id"), "text").limit(rows).select("text", "quality").collect()
    return fit([x["text"] for x in found], np.array([x["quality"] for x in found], np.int64))


def document_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``documents`` (doc_id, text).

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, probability). ``base_failed``: fewer than 50 words, or more than
    half of them in repeated 3-word passages. Null texts have no words.
    ``labels`` are (doc_id, quality).
    """
    sent = documents.sparkSession.sparkContext.broadcast(learn_quality(documents, labels))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, chances = [np.zeros((0, 5), np.int64)], [np.zeros(0)]
            for block in blocks(batch["text"]):
                counts.append(rule_counts(block))
                chances.append(sent.value.probabilities(block))
            columns = [pa.array(c, pa.int64()) for c in np.concatenate(counts).T]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns, pa.array(np.concatenate(chances))], ["doc_id", *_COUNTS, "probability"])

    judged = documents.select("doc_id", "text").mapInArrow(judge, f"doc_id long, {', '.join(f'{c} long' for c in _COUNTS)}, probability double")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    return judged.select("doc_id", *_COUNTS, failed.alias("base_failed"), (~failed & (F.col("probability") >= LEAST_PROBABILITY)).alias("kept"), "probability")
