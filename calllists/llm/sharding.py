"""Shards of nearly equal size whose documents are alike, cut by a k-d tree.

Each distinct text is a point whose coordinates are its source, language and
size. A set of points is split along the dimension in which it spreads widest, at the
cut that shares its bytes in proportion to the shards wanted on both sides, and so
on until each part is one shard. Copies of a text are one point, so they
stay together.

Cuts are found by adding up bytes between evenly spaced bounds and, where one stretch
still holds too much, between closer bounds within it. All nodes of a level are cut
by the same few jobs, and only these sums reach the driver: the tree is a handful of
numbers, and a point's shard follows from its coordinates alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calllists.operators.sequence import rank_within
from calllists.workspace import stored

DIMENSIONS = ("by_source", "by_lang", "by_size")
#: Coordinates have 31 bits and are followed by 32 bits of the text's hash, which tell points apart.
TIE_BITS = 32
#: Stretches whose bytes are added up at a time, and the share of a node's bytes a cut may be off by.
STRETCHES, TOLERANCE = 1024, 1 / 2000
#: Documents numbered together within a shard, about.
SECTION_DOCUMENTS = 4_096


@dataclass
class Node:
    """Shards ``first`` to ``first + shards - 1``, split at ``cut`` of ``dimension`` if it has parts."""

    first: int
    shards: int
    dimension: str = ""
    cut: int = 0
    parts: tuple[Node, Node] | None = None

    def place(self) -> Column:
        """The first shard of the leaf that holds a point."""
        if self.parts is None:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < self.cut, self.parts[0].place()).otherwise(self.parts[1].place())

    def leaves(self) -> list[Node]:
        return [self] if self.parts is None else [leaf for part in self.parts for leaf in part.leaves()]


@dataclass
class Search:
    """The stretch ``low`` to ``high`` of a node's widest dimension in which its cut lies."""

    node: Node
    dimension: str
    low: int
    high: int
    total: int
    below: int = 0
    cut: int | None = None

    @property
    def step(self) -> int:
        return -(-(self.high - self.low) // STRETCHES)

    def narrow(self, sizes: dict[int, int]) -> None:
        """Go on within the stretch that the wanted share ends in, or cut at its nearer bound."""
        goal = self.total * (self.node.shards // 2) // self.node.shards
        below, step = self.below, self.step
        for stretch in sorted(sizes):
            if below + sizes[stretch] >= goal:
                break
            below += sizes[stretch]
        start, end = self.low + stretch * step, min(self.low + (stretch + 1) * step, self.high)
        if step == 1 or sizes[stretch] <= TOLERANCE * self.total:
            self.cut = start if goal - below < below + sizes[stretch] - goal else end
        else:
            self.low, self.high, self.below = start, end, below


def grow(points: DataFrame, tree: Node) -> None:
    """Split each leaf of ``tree`` that is to be several shards, by the bytes of ``points``."""
    spans = points.groupBy(tree.place().alias("node")).agg(
        F.sum("bytes").alias("bytes"), *[F.min(d).alias(f"low_{d}") for d in DIMENSIONS], *[F.max(d).alias(f"high_{d}") for d in DIMENSIONS]
    )
    found = {row.node: row for row in spans.collect()}
    searches = []
    for leaf in tree.leaves():
        if leaf.shards > 1 and leaf.first in found:
            row = found[leaf.first]
            widest = max(DIMENSIONS, key=lambda d: (row[f"high_{d}"] >> TIE_BITS) - (row[f"low_{d}"] >> TIE_BITS))
            searches.append(Search(leaf, widest, row[f"low_{widest}"], row[f"high_{widest}"] + 1, row.bytes))
    while open_ := [s for s in searches if s.cut is None]:
        node, stretch = tree.place(), None
        for s in open_:
            at = F.col(s.dimension)
            inside = (node == s.node.first) & (at >= s.low) & (at < s.high)
            value = F.expr(f"({s.dimension} - {s.low}L) div {s.step}L")
            stretch = F.when(inside, value) if stretch is None else stretch.when(inside, value)
        sizes = points.select(node.alias("node"), stretch.alias("stretch"), "bytes").where("stretch is not null")
        sums: dict[int, dict[int, int]] = {}
        for row in sizes.groupBy("node", "stretch").agg(F.sum("bytes").alias("bytes")).collect():
            sums.setdefault(row.node, {})[row.stretch] = row.bytes
        for s in open_:
            s.narrow(sums[s.node.first])
    for s in searches:
        few = s.node.shards // 2
        s.node.dimension, s.node.cut = s.dimension, s.cut
        s.node.parts = (Node(s.node.first, few), Node(s.node.first + few, s.node.shards - few))
    if searches:
        grow(points, tree)


def _code(name: str) -> Column:
    """A name as a number of 31 bits."""
    return F.shiftright(F.crc32(F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")), 1)


def sharded(documents: DataFrame, shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``documents``.

    ``size`` is the text's UTF-8 bytes and one more; a null text counts as an empty one,
    and null sources and languages as ''. Shards are numbered from 0 and nearly equal in size,
    as far as copies of a text, which share a shard, allow it: a text whose copies are larger
    than a shard has one of its own. Fewer texts than shards leave some empty. ``slot``
    numbers the documents of a shard from 0.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(
        documents.select(
            "doc_id",
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_id"),
            _code("source").alias("source_code"),
            _code("lang").alias("lang_code"),
        ),
        "shard-rows",
    )
    texts = rows.groupBy("text_id").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("copies"), F.min("source_code").alias("by_source"),
        F.min("lang_code").alias("by_lang"), F.max("size").alias("by_size"),
    )
    tie = F.col("text_id").bitwiseAND(F.lit((1 << TIE_BITS) - 1))
    scaled = F.least(F.floor(F.log2("by_size") * (1 << 26)), F.lit((1 << 31) - 1))
    coordinate = {d: F.shiftleft(scaled if d == "by_size" else F.col(d), TIE_BITS).bitwiseOR(tie) for d in DIMENSIONS}
    points = stored(texts.withColumns(coordinate), "shard-points")

    whole = points.agg(F.sum("bytes").alias("bytes"), F.sum("copies").alias("documents")).first()
    # Texts whose copies outgrow a fair share get a shard each; the tree shares out the others.
    large, left = [], whole.bytes or 0
    for row in points.orderBy(F.desc("bytes"), "text_id").limit(shards - 1).collect():
        if row.bytes * (shards - len(large)) <= left:
            break
        large.append(row.text_id)
        left -= row.bytes
    tree = Node(len(large), shards - len(large))
    grow(points.where(~F.col("text_id").isin(large)) if large else points, tree)
    shard = tree.place()
    for number, text_id in enumerate(large):
        shard = F.when(F.col("text_id") == text_id, F.lit(number)).otherwise(shard)

    placed = rows.join(points.select("text_id", shard.alias("shard")), "text_id")
    section = F.pmod(F.xxhash64("doc_id"), F.lit(1 + (whole.documents or 0) // SECTION_DOCUMENTS))
    numbered = rank_within(placed, ["shard"], [F.col("doc_id"), F.col("text_crc32")], section, "number")
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("number") - 1).alias("slot"))
