"""Benchmark passages inside training documents, found with suffix arrays.

The suffixes of the benchmark are ranked once, by their first 1, 2, 4 and 8 words and
in full. Documents are searched in shards of a few million words: stretches of a shard take
their ranks from the benchmark's, so only the shard's own suffixes are sorted. Every
benchmark window is then searched in them by bisection, which gives all its locations,
and from each location the match is followed through the benchmark's order to its
full length.

The benchmark is taken in blocks of bounded size. Each block is sent to all
tasks and searched in one pass over the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calllists.workspace import stored

WINDOW_WORDS = 10
BLOCK_BYTES = 16_000_000
SHARD_BYTES = 4_000_000
#: Lower-cases A-Z and turns every other ASCII byte but a-z and 0-9 into a blank.
FOLD = bytes(c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else c + 32 if 0x41 <= c <= 0x5A else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from each ``low`` up to its ``high``, end to end."""
    size = high - low
    return np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())


class Benchmark:
    """A block of benchmark items, with its suffixes and windows in order.

    ``ranks[k]`` orders the stretches of ``2**k`` words that begin at each place, and ``pairs[k]``
    holds the two halves that each rank of the next level stands for. Ranks start at 1; the end of
    an item counts as the first word of all.
    """

    LEVELS = WINDOW_WORDS.bit_length()

    def __init__(self, items: list[tuple[str, str | None]]):
        self.names, texts = [], []
        for name, text in items:
            if found := words(text):
                self.names.append(name)
                texts.append(found)
        self.vocabulary = {w: k for k, w in enumerate(dict.fromkeys(w for t in texts for w in t), 2)}
        sizes = np.array([len(x) for x in texts], np.int64)
        sequence = np.fromiter((k for t in texts for k in (*map(self.vocabulary.get, t), 1)), np.int64)
        self.ranks, self.pairs, self.bases = [sequence.astype(np.int32)], [], [len(self.vocabulary) + 2]
        rank, step, longest = sequence, 1, int(sizes.max(initial=0)) + WINDOW_WORDS
        while texts and step < longest:
            after = np.zeros(len(rank), np.int64)
            after[:-step] = rank[step:]
            pairs, rank = np.unique(rank * (int(rank.max()) + 1) + after, return_inverse=True)
            rank = rank + 1
            step *= 2
            if len(self.ranks) < self.LEVELS:
                self.ranks.append(rank.astype(np.int32))
                self.pairs.append(pairs)
                self.bases.append(len(pairs) + 1)
        self.order = np.argsort(rank, kind="stable").astype(np.int32)

        starts = np.cumsum(sizes + 1) - sizes - 1
        lengths = np.minimum(sizes, WINDOW_WORDS)
        #: By length: the windows in order, where the items of each begin, and these items.
        self.windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for length in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == length)
            many = sizes[own] - length + 1
            keys, group = np.unique(self._keys(self.ranks, _ranges(starts[own], starts[own] + many), length), return_inverse=True)
            owners = np.unique(np.stack([group, np.repeat(own, many)]), axis=1)
            self.windows[length] = keys, np.searchsorted(owners[0], np.arange(len(keys) + 1)), owners[1]

    def _keys(self, ranks: list[np.ndarray], at: np.ndarray, length: int) -> np.ndarray:
        """Numbers that order the stretches of ``length`` words: the ranks of two that cover each."""
        level = length.bit_length() - 1
        return ranks[level][at].astype(np.int64) * self.bases[level] + ranks[level][at + length - (1 << level)]

    def _ranked(self, ids: np.ndarray) -> list[np.ndarray]:
        """The ranks of a shard's stretches among those of the benchmark, 0 for stretches that it lacks."""
        ranks = [ids]
        for level, pairs in enumerate(self.pairs):
            last, step = ranks[-1], 1 << level
            at = np.flatnonzero((last[:-step] > 0) & (last[step:] > 0))
            keys = last[at] * self.bases[level] + last[at + step]
            found = np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)
            same = pairs[found] == keys
            ranks.append(np.zeros(len(ids), np.int64))
            ranks[-1][at[same]] = found[same] + 1
        return ranks

    def search(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Matches of windows in documents that begin at ``bounds`` and each end with a 0.

        ``ids`` has each word's number in the vocabulary, 0 for others. Returns
        which words lie in a window, the longest match that begins at each
        word, and (document, item) pairs without repeats.
        """
        hit, longest = np.zeros(len(ids), bool), np.zeros(len(ids), np.int64)
        both = [np.zeros((2, 0), np.int64)]
        ranks = self._ranked(ids) if self.names else []
        for length, (windows, first, owners) in self.windows.items():
            level = length.bit_length() - 1
            known, shift = ranks[level] > 0, length - (1 << level)
            suffixes = np.flatnonzero(known[: len(ids) - shift] & known[shift:])
            keys = self._keys(ranks, suffixes, length)
            order = np.argsort(keys, kind="stable")
            suffixes, keys = suffixes[order], keys[order]
            low, high = np.searchsorted(keys, windows, "left"), np.searchsorted(keys, windows, "right")
            where = suffixes[_ranges(low, high)]
            for k in range(length):
                hit[where + k] = True
            longest[where] = self._longest(ranks, where)
            window, document = np.unique(np.stack([np.repeat(np.arange(len(windows)), high - low), np.searchsorted(bounds, where, "right") - 1]), axis=1)
            both.append(np.stack([np.repeat(document, first[window + 1] - first[window]), owners[_ranges(first[window], first[window + 1])]]))
        documents, items = np.unique(np.concatenate(both, axis=1), axis=1)
        return hit, longest, documents, items

    def _longest(self, ranks: list[np.ndarray], at: np.ndarray) -> np.ndarray:
        """How many words from each place on stand in the benchmark in one piece."""
        total, low, high = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64), np.full(len(at), len(self.order))
        for level in range(len(ranks) - 1, -1, -1):
            going = np.arange(len(at))
            while len(going):
                wanted = ranks[level][at[going] + total[going]]
                first, last = (self._bisect(level, low[going], high[going], total[going], wanted + k) for k in (0, 1))
                same = (wanted > 0) & (first < last)
                going = going[same]
                low[going], high[going] = first[same], last[same]
                total[going] += 1 << level
                if level < len(ranks) - 1:
                    break
        return total

    def _bisect(self, level: int, low: np.ndarray, high: np.ndarray, skipped: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Where in ``order``, from ``low`` to ``high``, suffixes reach a rank after their ``skipped`` first words."""
        low, high = low.copy(), high.copy()
        while len(still := np.flatnonzero(low < high)):
            middle = (low[still] + high[still]) // 2
            less = self.ranks[level][self.order[middle] + skipped[still]] < wanted[still]
            low[still[less]] = middle[less] + 1
            high[still[~less]] = middle[~less]
        return low


def _shards(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    shard, size = [], 0
    for text in texts:
        shard.append(words(text))
        size += len(text or "")
        if size >= SHARD_BYTES:
            yield shard
            shard, size = [], 0
    yield shard


def _searched(benchmark: Benchmark, batch: pa.RecordBatch) -> pa.RecordBatch:
    """``batch`` with the matches of one more block added to those it has."""
    number = benchmark.vocabulary.get
    counts, hits, longest, items = [], [], [], []
    for shard in _shards(batch["text"].to_pylist()):
        bounds = np.concatenate([[0], np.cumsum([len(x) + 1 for x in shard], dtype=np.int64)]).astype(np.int64)
        ids = np.fromiter((k for found in shard for k in chain(map(number, found, repeat(0)), (0,))), np.int64, int(bounds[-1]))
        hit, match, documents, owners = benchmark.search(ids, bounds)
        own = np.searchsorted(documents, np.arange(len(shard) + 1))
        for k, (first, last) in enumerate(zip(bounds[:-1], bounds[1:] - 1)):
            counts.append(last - first)
            hits.append(np.packbits(hit[first:last]))
            longest.append(match[first:last].max(initial=0))
            items.append([benchmark.names[i] for i in owners[own[k] : own[k + 1]]])
    before = batch["found"].to_pylist()
    rows = [
        {
            "n_words": int(n),
            "hits": (h if old is None else h | np.frombuffer(old["hits"], np.uint8)).tobytes(),
            "longest": int(m if old is None else max(m, old["longest"])),
            "items": own if old is None else old["items"] + own,
        }
        for n, h, m, own, old in zip(counts, hits, longest, items, before)
    ]
    return batch.set_column(batch.schema.get_field_index("found"), "found", pa.array(rows, _FOUND))


_FOUND = pa.struct([("n_words", pa.int64()), ("hits", pa.binary()), ("longest", pa.int64()), ("items", pa.list_(pa.string()))])
_FOUND_DDL = "struct<n_words: bigint, hits: binary, longest: bigint, items: array<string>>"


def _with_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` (with a column text) and a column ``found`` with their matches."""
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    frame = documents.withColumn("found", F.lit(None).cast(_FOUND_DDL))
    schema = frame.schema
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).collect()  # about BLOCK_BYTES
        sent = spark.sparkContext.broadcast(Benchmark([tuple(x) for x in block]))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            return (_searched(sent.value, batch) for batch in batches)

        frame = (stored(frame, "benchmark-matches") if k else frame).mapInArrow(search, schema)
    return frame


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each document (doc_id, text) shares with ``benchmark`` (item_id, text).

    Returns (doc_id, n_words, n_hit, n_items, items_sha256, contaminated,
    longest_match). A word is hit if it lies in any occurrence of a window of 10
    item words; an item of fewer words is one window. Null or wordless texts
    have no words and no hits; null item_ids are left out; items that repeat an
    item_id count once.
    """
    found = _with_matches(documents.select("doc_id", "text"), benchmark).select("doc_id", "found.*")
    names = F.array_sort(F.array_distinct("items"))
    return found.select(
        "doc_id",
        "n_words",
        _ones("hits").alias("n_hit"),
        F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (_ones("hits") > 0).alias("contaminated"),
        F.col("longest").alias("longest_match"),
    )


def _ones(bits: str):
    """How many bits of a binary column are set."""
    digits = F.translate(F.hex(bits), "0", "")
    weights = {1: "1248", 2: "3569AC", 3: "7BDE", 4: "F"}
    return sum((F.length(digits) - F.length(F.translate(digits, chars, ""))) * k for k, chars in weights.items()).cast("long")


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents``, all columns, without those that hold a benchmark passage."""
    rows = documents.select(F.struct("*").alias("row"), "text")
    return _with_matches(rows, benchmark).where("found.longest = 0").select("row.*")
