"""Near-duplicate texts: an exact join on the Jaccard distance of their word shingles.

The distance is a metric, so a pivot tells documents apart: two documents within ``r`` of each other differ
by at most ``r`` in their distance to any third. But documents that share nothing are all at distance 1, and
pivots say nothing about them. The join therefore works on two levels:

1. Regions. Shingles are put in one fixed order, rare ones first. If two sets are similar enough, one of
   the first ``n - ceil(0.8 n) + 1`` shingles of each is common to both. Documents that share such a
   boundary shingle meet in the region of the least of them, their pivot.
2. Inside a region, distances to the pivot give windows outside of which no pair is compared; what the pivot
   links needs no further comparison among itself, and the rest is joined around new pivots in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components
from loanlens.llm.links import Forest
from loanlens.llm.runs import runs
from loanlens.llm.storage import stored
from loanlens.llm.text_bytes import shingle_sets
from loanlens.llm.worker_memory import frugal

#: Two sets are linked when 100 * common >= PERCENT * all.
PERCENT = 80
#: Counters of the frequency sketch.
SLOTS = 1 << 21
#: Shingles held back before they are counted or handed on.
FLUSH = 1 << 19
#: Shingles of one block of a region; a task holds two blocks.
BLOCK_SHINGLES = 1 << 21


@frugal
def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and two digests of each document's set; at the end, how many shingles fell on each counter."""
    counts = np.zeros(SLOTS, np.uint32)
    names = ["doc_id", "n_shingles", "set_a", "set_b", "counts"]
    for batch in batches:
        rows, held, waiting = [], [], 0
        for found in shingle_sets(batch.column(1)):
            rows.append((len(found), found.sum(dtype=np.uint64), (found * (found | np.uint64(1))).sum(dtype=np.uint64)))
            held.append((found % np.uint64(SLOTS)).astype(np.int64))
            waiting += len(found)
            if waiting > FLUSH:
                counts += np.bincount(np.concatenate(held), minlength=SLOTS).astype(np.uint32)
                held, waiting = [], 0
        if held:
            counts += np.bincount(np.concatenate(held), minlength=SLOTS).astype(np.uint32)
        described = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in zip(*rows)] if rows else [pa.nulls(0, pa.int64())] * 3
        yield pa.record_batch([batch.column(0), *described, pa.nulls(len(batch), pa.binary())], names)
    yield pa.record_batch([pa.nulls(1, pa.int64())] * 4 + [pa.array([counts.tobytes()])], names)


@frugal
def _boundary(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The boundary shingles of every document: enough of its rarest to meet any similar one.

    If a pair's first common shingle is the i-th of a document, at most its n - i last ones are common.
    That bounds the size of the partner. ``sizes`` holds n and, in the lower half, that bound.
    """
    ids, kept, sizes, waiting = [], [], [], 0

    def rows() -> pa.RecordBatch:
        columns = [np.concatenate(kept).view(np.int64), np.concatenate(ids), np.concatenate(sizes)]
        return pa.record_batch([pa.array(x) for x in columns], ["shingle", "doc_id", "sizes"])

    for batch in batches:
        for doc_id, found in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1))):
            n = len(found)
            if not n:
                continue
            enough = n - -(-PERCENT * n // 100) + 1
            order = np.minimum(counts[(found % np.uint64(SLOTS)).astype(np.int64)], 1 << 24).astype(np.uint64)
            order = order << np.uint64(39) | found >> np.uint64(25)
            first = np.flatnonzero(order <= np.partition(order, enough - 1)[enough - 1])
            first = first[np.argsort(order[first])]
            kept.append(found[first])
            left = n - np.arange(len(first))
            sizes.append((n << 32) + (100 + PERCENT) * left // PERCENT - n + 1)
            ids.append(np.full(len(first), doc_id, np.int64))
            waiting += len(first)
            if waiting > FLUSH:
                yield rows()
                ids, kept, sizes, waiting = [], [], [], 0
    if ids:
        yield rows()


def link_sets(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all similar ones of ``sets``, each given as sorted distinct integers."""
    size = np.array([len(s) for s in sets])
    begin = np.cumsum(size) - size
    known, number, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    forest, mark = Forest(len(sets)), np.zeros(len(known), bool)

    def distances(pivot: int) -> np.ndarray:
        """From the pivot to every set; those near enough are linked to it."""
        own = number[begin[pivot]:begin[pivot] + size[pivot]]
        mark[own] = True
        common = np.add.reduceat(mark[number], begin, dtype=np.int64)
        mark[own] = False
        union = size + size[pivot] - common
        forest.link(pivot, np.flatnonzero(100 * common >= PERCENT * union))
        return 1 - common / union

    # The first pivot is the set most like the others. What it links is connected, so only pairs with
    # one of the rest are left, and of those only pairs inside the window that the pivot leaves.
    reach = 1 - PERCENT / 100 + 1e-9
    from_pivot = distances(int(np.argmax(np.add.reduceat(spread[number], begin) / size)))
    for other in np.flatnonzero(from_pivot > reach):
        window = np.abs(from_pivot - from_pivot[other]) <= reach
        window &= 100 * np.minimum(size, size[other]) >= PERCENT * np.maximum(size, size[other])
        if (forest.root[window] != forest.root[other]).any():
            distances(int(other))
    return forest.edges()


@frugal
def _sets_by_region(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set once for every pair of blocks that it takes part in."""
    for batch in batches:
        for doc_id, places, found in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), shingle_sets(batch.column(1))):
            held = found.tobytes()
            columns = [[p[k] for p in places] for k in ("pivot", "low", "high")]
            yield pa.record_batch([*(pa.array(c, pa.int64()) for c in columns), pa.array([doc_id] * len(places), pa.int64()),
                                   pa.array([held] * len(places), pa.binary())], ["pivot", "low", "high", "doc_id", "shingles"])


@frugal
def _region_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, rows in runs(batches, 3):
        ids = rows["doc_id"].to_numpy()
        if len(ids) > 1:
            a, b = link_sets([np.frombuffer(x.as_buffer(), np.uint64) for x in rows["shingles"]])
            yield pa.record_batch([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])


def _regions(docs: DataFrame, sets: DataFrame, counts: np.ndarray) -> DataFrame:
    """Which regions each distinct set belongs to: doc_id, places (pivot and pair of blocks)."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    boundary = docs.mapInArrow(lambda batches: _boundary(batches, shared.value), "shingle long, doc_id long, sizes long")
    # Without a partner of fitting size around a shingle, a document cannot be similar to any other there.
    over = "OVER (PARTITION BY shingle ORDER BY sizes, doc_id)"
    size = "shiftright(sizes, 32)"
    fits = F.expr(f"100 * smaller >= {PERCENT} * {size} OR larger <= (sizes & 4294967295)")
    met = (boundary.select("doc_id", "sizes", F.expr(f"lag({size}) {over}").alias("smaller"), F.expr(f"lead({size}) {over}").alias("larger"),
                           F.expr("min(doc_id) OVER (PARTITION BY shingle)").alias("pivot"))
           .where(fits).select("pivot", "doc_id").distinct())
    members = met.join(sets.where("doc_id = first_id").select("doc_id", "n_shingles").distinct(), "doc_id")
    # Blocks of similar size: a large region is joined by several tasks, one for each pair of blocks.
    before = F.expr("sum(n_shingles) OVER (PARTITION BY pivot ORDER BY n_shingles, doc_id) - n_shingles")
    blocks = (members.withColumn("block", F.floor(before / BLOCK_SHINGLES))
              .withColumn("blocks", F.expr("max(block) OVER (PARTITION BY pivot) + 1"))
              .withColumn("members", F.expr("count(*) OVER (PARTITION BY pivot)")).where("members > 1"))
    pair = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (blocks.withColumn("other", pair).groupBy("doc_id").agg(F.collect_list(F.struct(
        "pivot", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))).alias("places")))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    A text's set holds its distinct five-word shingles, A-Z read as a-z; of fewer words, the whole
    sequence. Two texts link when their sets have at least 80 of 100 shingles in common, and component_id is
    the least doc_id reachable by links. Texts that are null, empty or without words have no shingles and
    link with nothing. Rows that share a doc_id count as one node. A row without one joins the group of an equal
    text, or has no group. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = stored(texts.mapInArrow(_described, "doc_id long, n_shingles long, set_a long, set_b long, counts binary"),
                       "shingle_sets")
    counters = described.where("counts IS NOT NULL").select("counts").rdd.map(lambda r: np.frombuffer(r[0], np.uint32))
    counts = counters.treeReduce(lambda a, b: np.minimum(a.astype(np.uint64) + b, 2**32 - 1).astype(np.uint32)) if described.take(1) else np.zeros(SLOTS, np.uint32)
    rows = described.where("counts IS NULL").drop("counts")
    content = ["n_shingles", "set_a", "set_b"]
    first = rows.where("n_shingles > 0").groupBy(*content).agg(F.min("doc_id").alias("first_id"))
    sets = stored(rows.join(first, content, "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")),
                  "shingle_classes")
    named = texts.where("doc_id IS NOT NULL")
    placed = named.join(_regions(named, sets, counts), "doc_id")
    by_region = placed.mapInArrow(_sets_by_region, "pivot long, low long, high long, doc_id long, shingles binary")
    links = (by_region.repartition("pivot", "low", "high").sortWithinPartitions("pivot", "low", "high")
             .mapInArrow(_region_links, "a long, b long"))
    groups = connected_components(links).select(F.col("node").alias("first_id"), "component")
    return sets.join(groups, "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))


def first_of_groups(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each group only the document with the least doc_id stays.

    Of rows that share a doc_id one stays. Rows without a doc_id can't be told apart, so all of them stay.
    """
    kept = similar_groups(docs).where("component_id = doc_id").select("doc_id")
    return (docs.join(kept, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
            .union(docs.where("doc_id IS NULL")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of ``data_dir``."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
