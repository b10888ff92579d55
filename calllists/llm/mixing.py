"""Interleaving sources so that every stretch of the mix has the target weights.

Each source's documents are dealt into blocks. With weight ``w``, a source's
block ``j`` (from 0) may be placed from slot ``floor(j / w)`` on and must be
placed before slot ``ceil((j + 1) / w)``. Taking, slot by slot, the released
block with the earliest deadline meets every deadline, so at each point of the
mix a source is less than one block away from its share.

The order is worked out block by block over the whole mix, from the weights
themselves, so no rounding adds up however long the mix is. What the order depends
on at any slot is one number for each source. The driver keeps these numbers once for
every stretch of blocks and no block itself; tasks work out the blocks of each
stretch again.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_DOCUMENTS = 32
#: Weights are whole numbers of this part of their sum.
WEIGHT_PARTS = 1 << 40
#: Blocks whose slots one task works out in one go.
STRETCH_BLOCKS = 1 << 18
#: Documents numbered together in one group of a window.
GROUP_DOCUMENTS = 4_096


def schedule(parts: list[int], blocks: list[int], placed: list[int], now: int = 0) -> Iterator[tuple[int, int]]:
    """(slot, source) of each block from slot ``now`` on, by earliest deadline among the released.

    Sources are numbered; ``parts`` are their weights in whole numbers, and ``placed`` counts
    the blocks that each has had, which this keeps up to date. Slots that sources without
    further blocks leave empty are passed over in one step.
    """
    whole = sum(parts)
    waiting = [(placed[k] * whole // parts[k], k) for k in range(len(parts)) if placed[k] < blocks[k]]
    heapq.heapify(waiting)
    ready: list[tuple[int, int]] = []
    while waiting or ready:
        if not ready:
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            _, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(placed[k] + 1) * whole // parts[k]), k))
        _, k = heapq.heappop(ready)
        placed[k] += 1
        if placed[k] < blocks[k]:
            heapq.heappush(waiting, (placed[k] * whole // parts[k], k))
        yield now, k
        now += 1


def _slots(spark: SparkSession, weights: Mapping[str, float], blocks: Mapping[str, int]) -> DataFrame:
    """(name, block, mix_slot) of every block of every source."""
    names, total, size = sorted(blocks), sum(weights.values()), STRETCH_BLOCKS
    parts = [max(1, round(WEIGHT_PARTS * (weights[k] / total))) for k in names]
    counts = [blocks[k] for k in names]
    placed, now, stretches = [0] * len(names), 0, []
    run = schedule(parts, counts, placed)
    for _ in range(0, sum(counts), size):
        stretches.append((now, list(placed)))
        for slot, _ in islice(run, size):
            now = slot + 1

    def work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                before = np.array(row["placed"], np.int64)
                found = np.fromiter(islice(schedule(parts, counts, row["placed"], row["now"]), size), np.dtype((np.int64, 2)))
                slots, sources = found[:, 0], found[:, 1]
                block = np.empty(len(found), np.int64)
                for k in np.unique(sources):
                    own = sources == k
                    block[own] = before[k] + np.arange(own.sum())
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()).take(pa.array(sources)), pa.array(block), pa.array(slots)], ["name", "block", "mix_slot"])

    return spark.createDataFrame(stretches, "now long, placed array<long>").mapInArrow(work_out, "name string, block long, mix_slot long")


def tempered_weights(counts: Mapping[str, int], power: float = 0.7) -> dict[str, float]:
    """Weights that lift small sources: their sizes to a power below one."""
    return {k: n**power for k, n in counts.items()}


def mixed(documents: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """``documents``, all rows and columns, in the order of the mix.

    Adds ``mix_slot``, the block's slot, and ``mix_place``, the document's place in its
    block; columns that had these names, as those of an earlier mix, are replaced. ``weights`` are by source and positive; by default, and for sources
    that it leaves out, they follow from the sources' sizes. The null source is one of
    its own. Every document is placed once: when a source has run out, its slots
    stay empty and the others go on in their proportions. Within a source the
    order is a shuffle by hash, so repeated runs give the same mix.
    """
    spark, documents = documents.sparkSession, documents.drop("mix_slot", "mix_place")
    name = F.coalesce(F.concat(F.lit("="), F.col("row.source").cast("string")), F.lit(""))
    rows = documents.select(F.struct("*").alias("row")).withColumn("name", name)
    order = F.xxhash64("row.doc_id", "row.source", "row.text")
    counts = {x["name"]: x["count"] for x in rows.groupBy("name").count().collect()}
    if not counts:
        return documents.select("*", F.lit(0).cast("long").alias("mix_slot"), F.lit(0).cast("long").alias("mix_place"))
    given = {"" if k is None else f"={k}": float(w) for k, w in (weights or {}).items()}
    used = {k: given.get(k, w) for k, w in tempered_weights(counts).items()}
    slots = _slots(spark, used, {k: -(-n // BLOCK_DOCUMENTS) for k, n in counts.items()})

    groups = 1 + sum(counts.values()) // GROUP_DOCUMENTS
    rows = rows.withColumn("order", order).withColumn("group", F.pmod("order", F.lit(groups)))
    before = Window.partitionBy("name").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("name", "group").agg(F.count(F.lit(1)).alias("n")).select("name", "group", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    # Each group takes the slots of its own blocks along, so the documents are not dealt out again to meet them.
    spanned = F.explode(F.expr(f"sequence(offset div {BLOCK_DOCUMENTS}, (offset + n - 1) div {BLOCK_DOCUMENTS})"))
    own = sizes.select("name", "group", "offset", spanned.alias("block")).join(slots, ["name", "block"])
    offsets = own.groupBy("name", "group", "offset").agg(F.array_sort(F.collect_list("mix_slot")).alias("slots"))
    within = F.row_number().over(Window.partitionBy("name", "group").orderBy("order")) - 1
    numbered = rows.withColumn("within", within).join(offsets, ["name", "group"]).withColumn("number", F.col("offset") + F.col("within"))
    slot = F.expr(f"slots[int(number div {BLOCK_DOCUMENTS} - offset div {BLOCK_DOCUMENTS})]")
    return numbered.select("row.*", slot.alias("mix_slot"), (F.col("number") % BLOCK_DOCUMENTS).alias("mix_place")).orderBy("mix_slot", "mix_place")
