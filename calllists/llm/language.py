"""Language identification by cross-parsing with suffix automata.

Each language is known by a suffix automaton of sample text, which accepts
exactly the strings that occur in the sample. A text is parsed greedily into
phrases, each the longest stretch that the sample holds. The closer the
languages, the longer the phrases: phrases times the logarithm of the sample
size, per symbol, estimate the bits that the sample needs to describe the text,
and the language with the fewest wins.

Symbols are the UTF-8 bytes of letters. So any number of letters can be told
apart, while the tables of an automaton stay as narrow as there are kinds of bytes.

Texts are parsed whole, in stretches of ``LANE`` symbols that advance side by
side, so one array operation moves thousands of parses on by a symbol.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANE = 1000
BLOCK_SYMBOLS = 2_000_000
#: Excerpts learned from for each language, and their length in characters.
EXCERPTS, EXCERPT_CHARS = 60, 400
#: Symbols of average evidence that the score stands for.
SCORE_SYMBOLS = 32
UNDETERMINED = "und"
_BLANK, _UNSEEN = 0, 1
_SPACE = 0x20


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts all substrings; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] > length[p] + 1:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[new] = q
        last = new
    return moves


class LanguageModel:
    """Automata of sample text for each language, as tables for array look-ups."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        self.letter = np.zeros(sys.maxunicode + 1, bool)
        self.letter[[c for c in range(sys.maxunicode + 1) if chr(c).isalpha()]] = True
        learned = {k: np.concatenate([self._bytes(t + " ") for t in texts])[: EXCERPTS * EXCERPT_CHARS] for k, texts in samples.items()}
        seen = np.unique(np.concatenate([*learned.values(), np.array([_SPACE], np.uint8)]))
        seen = seen[seen != _SPACE]
        self.symbol = np.full(256, _UNSEEN, np.uint8)
        self.symbol[_SPACE] = _BLANK
        self.symbol[seen] = np.arange(len(seen)) + 2
        self.width = len(seen) + 2
        self.tables, self.bits = [], []
        for language in self.languages:
            sample = self.symbol[learned[language]]
            self.tables.append(self._table(suffix_automaton(sample.tolist())))
            self.bits.append(np.log2(len(sample) + 1))

    def _table(self, moves: list[dict[int, int]]) -> np.ndarray:
        """Next state times the width, doubled; odd where the step begins a phrase."""
        start = np.ones(self.width, np.int32)
        for c, state in moves[0].items():
            start[c] += 2 * self.width * state
        table = np.tile(start, (len(moves), 1))
        for state, row in enumerate(moves[1:], 1):
            table[state, list(row)] = np.fromiter(row.values(), np.int32, len(row)) * (2 * self.width)
        return table.ravel()

    def _bytes(self, text: str) -> np.ndarray:
        """The bytes of the lower-cased letters; whatever lies between them is one space."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        points = np.where(self.letter[points], points, np.uint32(_SPACE))
        kept = points[(points != _SPACE) | np.concatenate([[False], points[:-1] != _SPACE])[: len(points)]]
        return np.frombuffer(kept.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"), np.uint8)

    def symbols(self, text: str) -> np.ndarray:
        """``text`` as the automata take it; empty if it has no letters."""
        return self.symbol[self._bytes(text)]

    def entropies(self, texts: list[np.ndarray]) -> np.ndarray:
        """Estimated bits a symbol of each text (rows) in each language (columns)."""
        sizes = np.array([len(t) for t in texts])
        lanes = -(-sizes // LANE)
        owner = np.repeat(np.arange(len(texts)), lanes)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        first = np.repeat(np.cumsum(sizes) - sizes, lanes) + within * LANE
        length = np.minimum(LANE, sizes[owner] - within * LANE)
        order = np.argsort(-length, kind="stable")
        owner, first, length = owner[order], first[order], length[order]
        active = np.searchsorted(-length, -np.arange(int(length.max(initial=0))), "left")
        data = np.concatenate([*texts, np.zeros(0, np.uint8)])
        states = np.zeros((len(self.languages), len(owner)), np.int32)
        phrases = np.zeros_like(states)
        for step, n in enumerate(active):
            now = data[first[:n] + step]
            for table, state, count in zip(self.tables, states, phrases):
                move = table[state[:n] + now]
                count[:n] += move & 1
                state[:n] = move >> 1
        total = np.stack([np.bincount(owner, count, len(texts)) for count in phrases], axis=1)
        return total * self.bits / np.maximum(sizes, 1)[:, None]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its score."""
        found = [self.symbols(t or "") for t in texts]
        lettered = np.array([bool(len(t)) for t in found], bool)
        if not self.languages or not len(texts):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        bits = self.entropies(found)
        best = bits.argmin(axis=1)
        score = 1 / np.exp2(-SCORE_SYMBOLS * (bits - bits.min(axis=1, keepdims=True))).sum(axis=1)
        return [self.languages[k] if ok else UNDETERMINED for k, ok in zip(best, lettered)], np.where(lettered, score, 0.0)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model of the languages in ``labelled`` (text, lang), from a bounded sample.

    Of each language, about ``EXCERPTS`` excerpts of ``EXCERPT_CHARS`` characters
    are drawn by a hash of the text, which gives copies of a text one chance together.
    """
    usable = labelled.select("text", "lang").where("lang is not null and text is not null")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
    counts = {x["lang"]: x["count"] for x in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel({})
    chance = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, 2 * EXCERPTS / n))])
    begin = 1 + F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(1)))
    drawn = usable.select("lang", draw.alias("draw"), F.col("text").substr(begin.cast("int"), F.lit(EXCERPT_CHARS)).alias("text"))
    samples: dict[str, list[str]] = {}
    for row in sorted(drawn.where(F.col("draw") < chance[F.col("lang")]).distinct().collect(), key=lambda x: (x["draw"], x["text"])):
        if len(own := samples.setdefault(row["lang"], [])) < EXCERPTS:
            own.append(row["text"])
    return LanguageModel(samples)


def with_language(documents: DataFrame, model: LanguageModel, prediction: str = "prediction") -> DataFrame:
    """``documents`` and a struct column of ``lang`` and ``score``, from column text alone.

    A text that is null or has no letter is ``und`` with score 0; equal languages
    are decided by name.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, size, rows = [], 0, []
            for text in batch["text"].to_pylist():
                texts.append(text)
                size += len(text or "")
                if size >= BLOCK_SYMBOLS:
                    rows += zip(*sent.value.predict(texts))
                    texts, size = [], 0
            rows += zip(*sent.value.predict(texts))
            yield batch.append_column(prediction, pa.array([{"lang": a, "score": float(b)} for a, b in rows], kind))

    added = documents.withColumn(prediction, F.lit(None).cast("struct<lang: string, score: double>"))
    return documents.mapInArrow(predict, added.schema)


def predicted_languages(documents: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of ``documents``.

    A quarter of the documents, by checksum of doc_id, is held out of learning.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    model = learn_languages(documents.where(~held_out))
    found = with_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("prediction.lang").alias("lang_pred"), F.col("prediction.score").alias("score"))


def in_known_language(documents: DataFrame) -> DataFrame:
    """``documents``, all columns, without those whose language cannot be determined.

    Where no row names its language, none can be learned, and only texts without
    any letter go.
    """
    model = learn_languages(documents)
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    rows = documents.select(F.struct("*").alias("row"), "text")
    return with_language(rows, model).where(F.col("prediction.lang") != UNDETERMINED).select("row.*")
