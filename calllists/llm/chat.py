"""Conversations rebuilt from event logs and rendered for training.

An event log has rows (conv_id, seq, kind, turn, role, text). Events of a
conversation are folded in the order of ``seq``:

* ``message`` adds a message at ``turn``;
* ``delta`` adds text to the last message of its turn, or begins it;
* ``edit`` replaces the text of the last message of its turn, and what followed goes;
* ``regenerate`` does so with an empty text, for deltas to fill.

Messages are rendered between ``<|im_start|>`` and ``<|im_end|>``. Inside roles
and texts every ``<|`` gets a second bar, so no text can end its turn or begin
another, and the text can be had back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: The role whose texts are learned.
LEARNED_ROLE = "assistant"
BATCH_CHARS = 4_000_000
_RENDERED = pa.schema(
    [("conv_id", pa.int64()), ("formatted", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
)


def escaped(text: str) -> str:
    return text.replace("<|", "<||")


def unescaped(text: str) -> str:
    return text.replace("<||", "<|")


def fold(events: list[tuple[str, int | None, str | None, str | None]]) -> list[tuple[int | None, str, str]]:
    """(turn, role, text) of the final messages from (kind, turn, role, text) events."""
    messages: list[list] = []
    for kind, turn, role, text in events:
        at = next((k for k in range(len(messages) - 1, -1, -1) if messages[k][0] == turn), None) if kind != "message" else None
        if at is None:
            messages.append([turn, role or "", [text or ""]])
        elif kind == "delta":
            messages[at][2].append(text or "")
        else:
            del messages[at + 1 :]
            messages[at][2] = [text or ""] if kind == "edit" else []
    return [(turn, role, "".join(parts)) for turn, role, parts in messages]


def render(messages: list[tuple[int | None, str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation and the spans of it that are learned."""
    parts, loss, at = [], [], 0
    for _, role, text in messages:
        head, body = START + escaped(role).replace("\\", "\\\\").replace("\n", "\\n") + "\n", escaped(text)
        if role == LEARNED_ROLE:
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), loss


def parse(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each message of a formatted conversation."""
    found = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.removesuffix(END).partition("\n")
        role = "\\".join(x.replace("\\n", "\n") for x in role.split("\\\\"))
        found.append((unescaped(role), unescaped(text)))
    return found


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[tuple]]]:
    """Events of one conversation after another, from batches sorted by conversation."""
    own, events = None, []
    for batch in batches:
        for conv_id, *event in zip(*(c.to_pylist() for c in batch.columns)):
            if events and conv_id != own:
                yield own, events
                events = []
            own = conv_id
            events.append(tuple(event))
    if events:
        yield own, events


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for conv_id, events in _conversations(batches):
        formatted, loss = render(fold(events))
        rows.append({"conv_id": conv_id, "formatted": formatted, "loss": loss})
        size += len(formatted)
        if size >= BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(rows, _RENDERED)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RENDERED)


def formatted_conversations(events: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss) for each conversation of an event log.

    ``loss`` has the spans (start, end, in code points) of assistant texts. Null roles
    and texts are empty, events of equal ``seq`` are ordered by their values,
    repeated ones count each, and rows without a conv_id are one conversation. A
    task holds one conversation at a time, as its output row must.
    """
    columns = ["conv_id", "seq", "kind", "turn", "role", "text"]
    ordered = events.select(columns).repartition("conv_id").sortWithinPartitions(*columns).drop("seq")
    return ordered.mapInArrow(_render, "conv_id long, formatted string, loss array<struct<start: long, end: long>>")


def conversation_events(conversations: DataFrame) -> DataFrame:
    """Finished conversations (conv_id, turn, role, text) as a log of one event a row."""
    return conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "turn", "role", "text")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv_id, formatted, loss in zip(*(c.to_pylist() for c in batch.columns)):
            turns = parse(formatted)
            learned = "".join(unescaped(formatted[x["start"] : x["end"]]) for x in loss)
            whole = "".join(f"{role}\n{text}\n" for role, text in turns)
            sha = [hashlib.sha256(x.encode()).hexdigest() for x in (whole, learned)]
            rows.append((conv_id, len(turns), sha[0], len(learned), sha[1], len(formatted)))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, _DIGEST_TYPES)], _DIGEST_NAMES)


_DIGEST_NAMES = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
_DIGEST_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]


def formatting_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turns, learned text and sizes."""
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
