"""Near-duplicate embeddings: small-world graphs per shard, every vector looked up in every shard of its label."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components
from loanlens.llm.links import Forest
from loanlens.llm.runs import runs
from loanlens.llm.small_world import NEIGHBOURS, SHRINK, SmallWorld
from loanlens.llm.storage import stored
from loanlens.llm.text_bytes import mix

COSINE = 0.98
SHARD_VECTORS = 8192
#: First beam width and slack; both double until the audit finds all that a full comparison does.
BEAM, SLACK = 64, 0.02
AUDIT_EVERY = 50
#: Share of the audited vectors whose two nearest the graph must find; of their links it must find all.
RECALL = 0.98
_BLOCK = 256
#: Rounding of single-precision similarities, which only choose what double precision then checks.
_MARGIN = 1e-5
_MOST_TASKS = 4096


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard as one row: its ids, vectors and graph."""
    for (label, shard), rows in runs(batches, 2):
        ids = rows["vec_id"].to_numpy()
        order = np.argsort(mix(ids.astype(np.uint64)))  # higher layers then hold a random part of every group
        vectors = np.stack(rows["vector"].to_numpy())[order]
        graph = SmallWorld.build(_unit(vectors).astype(np.float32))
        links = np.concatenate(graph.layers).astype(np.int32)
        yield pa.record_batch([pa.array([label]), pa.array([shard]), *(
            pa.array([x.tobytes()]) for x in (ids[order], vectors, links))], ["label", "shard", "ids", "vectors", "links"])


def _graph(unit: np.ndarray, links: bytes) -> SmallWorld:
    flat, layers, at, size = np.frombuffer(links, np.int32).reshape(-1, NEIGHBOURS), [], 0, len(unit)
    while at < len(flat):
        layers.append(flat[at:at + size])
        at, size = at + size, size // SHRINK
    return SmallWorld(unit.astype(np.float32), layers)


def search_shard(queries: np.ndarray, unit: np.ndarray, graph: SmallWorld) -> list[np.ndarray]:
    """For each query the numbers of all vectors of a shard within ``COSINE``, checked in double precision.

    Every ``AUDIT_EVERY``-th query is compared with the whole shard. While the graph misses any of their
    links, or the two nearest vectors, which exist even where links are rare, of more than a few of them, the
    beam widens; once it would cover an eighth of the shard, every query is compared with all.
    """
    beam, slack = BEAM, SLACK
    audit = queries[::AUDIT_EVERY]
    similarity = np.partition(audit @ unit.T, max(len(unit) - 2, 0), axis=1)
    expected = (similarity >= COSINE).sum()
    second = similarity[:, -2:][:, 0] - _MARGIN  # in its own shard, a query's nearest vector is itself
    while beam * 8 < len(unit):
        found = graph.within(audit.astype(np.float32), COSINE - _MARGIN, beam, slack)
        complete = sum((unit[hits] @ q >= COSINE).sum() for q, hits in zip(audit, found)) >= expected
        if complete and (graph.nearest(audit.astype(np.float32), beam)[:, 1] >= second).mean() >= RECALL:
            found = graph.within(queries.astype(np.float32), COSINE - _MARGIN, beam, slack)
            break
        beam, slack = beam * 2, slack * 2
    else:
        found = [np.flatnonzero(row) for a in range(0, len(queries), _BLOCK)
                 for row in queries[a:a + _BLOCK] @ unit.T >= COSINE - _MARGIN]
    return [hits[unit[hits] @ q >= COSINE] for q, hits in zip(queries, found)]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from the vectors of one shard to those of another: how many each has, and a forest over them."""
    for batch in batches:
        for row in batch.to_pylist():
            own, other = (np.frombuffer(row[k], np.int64) for k in ("query_ids", "ids"))
            queries, unit = (_unit(np.frombuffer(row[k], np.float64).reshape(len(i), -1))
                             for k, i in (("query_vectors", own), ("vectors", other)))
            found = search_shard(queries, unit, _graph(unit, row["links"]))
            ids, place = np.unique(np.concatenate([own, other]), return_inverse=True)
            forest, n_links = Forest(len(ids)), np.zeros(len(ids), np.int64)
            for i, hits in enumerate(found):
                hits = place[len(own) + hits]
                hits = hits[hits != place[i]]
                n_links[place[i]] = len(hits)
                if len(hits):
                    forest.link(int(place[i]), hits)
            told = np.flatnonzero((n_links > 0) | (forest.root != np.arange(len(ids))))
            yield pa.record_batch([pa.array(ids[told]), pa.array(n_links[told]), pa.array(ids[forest.root[told]])],
                                  ["vec_id", "n_links", "linked_to"])


def link_vectors(embeddings: DataFrame) -> DataFrame:
    """Link ``embeddings`` (vec_id, embedding, label) of equal label and a cosine of at least 0.98.

    Returns one row per vector: vec_id, n_links (other vectors linked directly), component_id (least vec_id
    reachable by links) and kept (whether it is its own component_id). Vectors without label and those that
    are null, empty, zero or hold null or non-finite numbers link with nothing. Within a label, vectors
    must have one length. Rows that share a vec_id count as one vector. Other columns are ignored.
    """
    given = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"),
                              F.col("label").cast("long"))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & F.forall("vector", number) & F.exists("vector", lambda x: x != 0)
    vectors = given.where(usable).dropDuplicates(["vec_id"])
    sizes = vectors.groupBy("label").agg(F.ceil(F.count("*") / SHARD_VECTORS).alias("shards"))
    sharded = vectors.join(sizes, "label").select(
        "label", F.pmod(F.xxhash64("vec_id"), "shards").alias("shard"), "vec_id", "vector")
    n_shards, n_pairs = (int(x or 0) for x in sizes.agg(F.sum("shards"), F.sum(F.col("shards") * F.col("shards"))).first())
    tasks = lambda n: max(1, min(2 * n, _MOST_TASKS))
    shards = stored(sharded.repartition(tasks(n_shards), "label", "shard").sortWithinPartitions("label", "shard")
                    .mapInArrow(_shards, "label long, shard long, ids binary, vectors binary, links binary"), "vector_shards")
    blocks = shards.select("label", F.col("shard").alias("block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    pairs = blocks.join(shards, "label").repartition(tasks(n_pairs), "label", "block", "shard")
    found = stored(pairs.select("query_ids", "query_vectors", "ids", "vectors", "links")
                   .mapInArrow(_search, "vec_id long, n_links long, linked_to long"), "vector_links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("linked_to").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return (given.select("vec_id").join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding of ``data_dir``."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
