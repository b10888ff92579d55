"""Groups of near-duplicate documents by circulant MinHash.

A document is the set of its 5-word shingles. Two permutations of the 64-bit
integers make all signature coordinates: the first scatters the shingles, and
coordinate ``k`` is the least value of the second over the scattered shingles
moved ``k`` places around the circle. Equal bands of coordinates propose
pairs; the full sets confirm them exactly.

Equal sets are one node, so thousands of copies cost one comparison. In each
band's bucket all nodes are first compared with one centre, the node that
meets most others, which joins a large group with one comparison a node. Where
a bucket still holds several groups, the nodes outside its largest one are
compared with all others, in blocks of bounded size, so no link between groups
is lost and no list of pairs is made. These links then join whole groups.

Nodes go by number, the least row number of their copies: joins and groupings
over numbers need far less memory than over digests of the sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from calllists.llm.words import blocks, mix, windows
from calllists.operators.components import component_labels
from calllists.workspace import stored

SHINGLE_WORDS = 5
#: Links join sets with at least this share of common shingles, in hundredths, unless asked for otherwise.
PERCENT = 85
BANDS = 32
#: How likely a pair of just the wanted similarity may be to share no band.
MISSED = 1e-5
CELL_SHINGLES = 400_000
_SCATTER = np.uint64(0x5851F42D4C957F2D)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order.

    A text of fewer words than a shingle has its whole word sequence as one;
    a text without words has none.
    """
    for block in blocks(texts, lower=True):
        starts, ends, counts = block.words()
        words = block.hashes(starts, ends)
        shingles, _ = windows(words, counts, SHINGLE_WORDS)
        for first, last in zip(counts[:-1].tolist(), counts[1:].tolist()):
            if last - first >= SHINGLE_WORDS:
                yield np.unique(shingles[first : last - SHINGLE_WORDS + 1])
            elif last > first:
                yield np.frombuffer(hashlib.blake2b(words[first:last].tobytes(), digest_size=8).digest(), np.uint64)
            else:
                yield np.zeros(0, np.uint64)


def band_rows(percent: int) -> int:
    """Coordinates of a band: as many as still propose all but ``MISSED`` of the pairs at the similarity."""
    rows = 1
    while (1 - (percent / 100) ** (rows + 1)) ** BANDS < MISSED and rows < 16:
        rows += 1
    return rows


def band_hashes(shingles: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band, of ``rows`` coordinates, of the circulant MinHash signature of a set."""
    scattered = mix(shingles ^ _SCATTER)
    shifts = np.arange(BANDS * rows, dtype=np.uint64)[:, None]
    least = np.full(BANDS * rows, np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(scattered), 512):
        x = scattered[first : first + 512] + shifts
        x *= np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xFF51AFD7ED558CCD)
        np.minimum(least, x.min(axis=1), out=least)
    total = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, rows).T:
        total = mix(total ^ row) * np.uint64(0x9E3779B97F4A7C15)
    return total.view(np.int64)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _signatures(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands = [], [], []
        for shingles in shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            digests.append(_digest(shingles) if len(shingles) else None)
            bands.append(band_hashes(shingles, rows) if len(shingles) else None)
        yield pa.record_batch(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "digest", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The set of each node whose digest its text has; other texts under the same doc_id are passed over."""
    for batch in batches:
        nodes, sets = [], []
        for node, digest, shingles in zip(batch["node"].to_pylist(), batch["digest"].to_pylist(), shingle_sets(batch["text"])):
            if _digest(shingles) == digest:
                nodes.append(node)
                sets.append(shingles.tobytes())
        yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], ["node", "shingles"])


def _similar(percent: int):
    """Whether two sets reach the similarity, from their sorted hashes."""

    @F.pandas_udf(BooleanType())
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(left, right):
            both = np.sort(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)]))
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            found.append(100 * common >= percent * (len(both) - common))
        return pd.Series(found)

    return similar


def _close_in_size(a: str, b: str, percent: int):
    """Sets whose sizes differ by more cannot reach the similarity."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those (src, dst) pairs whose full sets are similar."""
    with_left = pairs.join(sets.select(F.col("node").alias("src"), F.col("shingles").alias("left")), "src")
    with_both = with_left.join(sets.select(F.col("node").alias("dst"), F.col("shingles").alias("right")), "dst")
    return with_both.where(_similar(percent)("left", "right")).select("src", "dst")


def near_duplicate_groups(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``documents`` (doc_id, text).

    Links join texts whose sets have a similarity of ``percent`` hundredths or more.
    ``component_id`` is the smallest doc_id that can be reached over links,
    ``kept`` is true for the row of that id. Texts that are null or without
    words are linked with nothing, and so are rows without a doc_id, whose
    component_id is null and which are kept. Different texts under one doc_id
    have their own groups.
    """
    texts = documents.select("doc_id", "text")
    rows = band_rows(percent)
    signed = texts.mapInArrow(lambda batches: _signatures(batches, rows), "doc_id long, n_shingles long, digest binary, bands array<long>")
    signed = stored(signed.withColumn("row", F.monotonically_increasing_id()), "near-signatures")
    named = signed.where(F.col("doc_id").isNotNull() & F.col("digest").isNotNull())
    nodes = named.groupBy("digest").agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id"))
    members = named.join(nodes.select(F.col("node").alias("row")), "row").select(
        F.col("row").alias("node"), "digest", "doc_id", F.col("n_shingles").alias("size"), F.explode("bands").alias("bucket")
    )
    met = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("met")).where("met > 1")
    members = stored(members.join(met, "bucket"), "near-buckets")

    grouped = stored(nodes.join(_groups(texts, members, percent), "node", "left").withColumn("group", F.coalesce("group", "node")), "near-groups")
    least = grouped.groupBy("group").agg(F.min("first_id").alias("least_id"))
    component = grouped.join(least, "group").select("digest", "least_id")
    found = signed.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("digest")).alias("digest")).join(component, "digest", "left")
    component_id = F.coalesce("least_id", "doc_id")
    return found.select("doc_id", "n_shingles", component_id.alias("component_id"), F.coalesce(F.col("doc_id") == component_id, F.lit(True)).alias("kept"))


def _links_between_groups(cell: pa.Table, percent: int) -> pa.Table:
    """A link from the group of each outside node to every other group that it is similar to.

    All sets of the cell are laid end to end; marking those hashes that a node
    holds and adding them up by set gives its intersection with every set.
    """
    sets = [np.frombuffer(x, np.uint64) for x in cell["shingles"].to_pylist()]
    sizes = np.array([len(x) for x in sets])
    firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    groups = cell["group"].to_numpy()
    held, found = np.zeros(len(values), np.int64), set()
    for k in np.flatnonzero(cell["outside"].to_numpy()):
        own = places[firsts[k] : firsts[k] + sizes[k]]
        held[own] = 1
        common = np.add.reduceat(held[places], firsts)
        held[own] = 0
        linked = np.flatnonzero((100 * common >= percent * (sizes + sizes[k] - common)) & (groups != groups[k]))
        found.update((groups[k], other) for other in np.unique(groups[linked]))
    left, right = np.array(sorted(found), np.int64).reshape(-1, 2).T
    return pa.table({"src": left, "dst": right})


def _joined(links: DataFrame) -> DataFrame:
    """(node, group) for the nodes of ``links``; a group goes by its smallest node."""
    return component_labels(links.select(F.col("src").alias("node")), links).withColumnRenamed("cluster_id", "group")


def _groups(texts: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """(node, group) for the nodes that confirmed links join with another.

    ``members`` are (bucket, node, digest, doc_id, size, met), ``met`` the bucket's nodes.
    """
    # Always a merge join: the ids grow with the documents, so they are never sent to all tasks.
    wanted = members.select("doc_id", "node", "digest").distinct().hint("merge")
    sets = texts.join(wanted, "doc_id").select("node", "digest", "text").mapInArrow(_sets, "node long, shingles binary")
    sets = stored(sets.dropDuplicates(["node"]), "near-sets")

    reach = members.groupBy("node").agg(F.sum("met").alias("reach"))
    centres = (
        members.join(reach, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("reach", "node", "size")).alias("centre"))
        .select("bucket", F.col("centre.node").alias("centre"), F.col("centre.size").alias("centre_size"))
    )
    starred = members.join(centres, "bucket").where((F.col("node") != F.col("centre")) & _close_in_size("size", "centre_size", percent))
    first = stored(_confirmed(starred.select(F.col("centre").alias("src"), F.col("node").alias("dst")).distinct(), sets, percent), "near-links")

    groups = stored(_joined(first), "near-groups")
    grouped = members.join(groups, "node", "left").select("bucket", "node", "size", F.coalesce("group", "node").alias("group"))
    grouped = stored(grouped, "near-buckets")
    per_group = grouped.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("nodes"), F.sum("size").alias("size"))
    mixed = (
        per_group.groupBy("bucket")
        .agg(F.max(F.struct("nodes", "group")).alias("main"), F.count(F.lit(1)).alias("groups"), F.sum("size").alias("total"))
        .where("groups > 1")
        .select("bucket", F.col("main.group").alias("main"), F.ceil(F.col("total") / CELL_SHINGLES).alias("blocks"))
    )
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cells = (
        grouped.join(mixed, "bucket")
        .select("bucket", "node", "group", (F.col("group") != F.col("main")).alias("outside"), block.alias("block"), "blocks")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .join(sets, "node")
        .select("bucket", "low", "high", "group", "outside", "shingles")
    )
    second = cells.groupBy("bucket", "low", "high").applyInArrow(lambda cell: _links_between_groups(cell, percent), "src long, dst long")
    wider = _joined(stored(second, "near-links")).select(F.col("node").alias("group"), F.col("group").alias("wider"))
    # A node that only such a link joins is a group of its own so far.
    alone = wider.join(groups, F.col("node") == wider["group"], "left_anti").select(F.col("group").alias("node"), F.col("wider").alias("group"))
    return groups.join(wider, "group", "left").select("node", F.coalesce("wider", "group").alias("group")).union(alone)


def without_near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``documents``, all columns, with one row of each group of near copies.

    Only ids travel to the documents, not texts. Rows that repeat both doc_id and
    text count once. Different texts under one doc_id all stay if one of them does.
    """
    groups = near_duplicate_groups(documents, percent).where("doc_id is not null")
    ids = groups.groupBy("doc_id").agg(F.max("kept").alias("kept"))
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    joined = rows.join(ids.hint("merge"), "doc_id", "left").where("kept or doc_id is null")
    copy = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("row.text")).orderBy(F.lit(0)))
    return joined.withColumn("copy", copy).where("copy = 1 or doc_id is null").select("row.*")
