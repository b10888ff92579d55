"""Token counts under a unigram vocabulary, shared between words with equal beginnings.

A text's pre-tokens are its words, each after a word mark. The best way to cut
a pre-token into pieces is found by dynamic programming from left to right, so
every beginning has a forward score of its own. The distinct pre-tokens of many
texts, sorted, are a trie read depth first: only what a word does not share with
the one before is worked out anew, and the count at its end is stored.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_MARK = "▁"
#: Characters handled together, and distinct pre-tokens remembered from one such part to the next.
PART_CHARS, REMEMBERED = 4_000_000, 300_000


class Vocabulary:
    """Pieces with log probabilities. Characters outside cost a token for each UTF-8 byte."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 10.0

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Pieces of a SentencePiece model. Those of a merge model, which has only ranks,
        get probabilities that fall with the rank, as word frequencies do."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        special = [model.is_control, model.is_unknown, model.is_byte, model.is_unused]
        pieces = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not any(f(i) for f in special)}
        ranked = all(s <= 0 and s == int(s) for s in pieces.values())
        return cls({p: -math.log(2 - s) for p, s in pieces.items()} if ranked else pieces)

    def counts(self, pre_tokens: list[str]) -> list[int]:
        """The number of tokens of each of the sorted ``pre_tokens``; equal scores prefer longer last pieces."""
        score, find, longest = self.scores, self.scores.get, self.longest
        best, tokens, found, before = [0.0], [0], [], ""
        for word in pre_tokens:
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, count = -math.inf, 0
                for start in range(max(0, end - longest), end):
                    piece = find(word[start:end])
                    if piece is not None and best[start] + piece > top:
                        top, count = best[start] + piece, tokens[start] + 1
                if word[end - 1] not in score:
                    size = len(word[end - 1].encode("utf-8", "surrogatepass"))
                    if best[end - 1] + size * self.byte_score > top:
                        top, count = best[end - 1] + size * self.byte_score, tokens[end - 1] + size
                best.append(top)
                tokens.append(count)
            found.append(tokens[-1])
            before = word
        return found


def token_counts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every row of ``documents`` (doc_id, text). Null texts have none."""
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            words, tokens = [], []
            for part in _parts(batch["text"].to_pylist()):
                if len(known) > REMEMBERED:
                    known.clear()
                fresh = sorted(set().union(*part) - known.keys())
                # The mark before every word is the root that all share.
                known.update(zip(fresh, sent.value.counts([WORD_MARK + w for w in fresh])))
                words += map(len, part)
                tokens += [sum(map(known.__getitem__, own)) for own in part]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def _parts(texts: list[str | None]) -> Iterator[list[list[str]]]:
    part, size = [], 0
    for text in texts:
        part.append((text or "").split())
        size += len(text or "")
        if size >= PART_CHARS:
            yield part
            part, size = [], 0
    yield part


def default_vocabulary_path() -> str:
    """A piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
