"""Token files: whole texts as ids in ascending document order, packed with Simple-8b.

A token file is a Parquet file whose rows hold whole documents, about ``ROW_IDS`` ids each:

* ``shard``, ``first``: the file's rank in document order, and how many of its ids stand before the row;
* ``doc_ids``, ``doc_lengths``: the row's documents and their id counts, end id included;
* ``words``, ``block_starts``: the packed ids, and the first word of each block of 1,024 ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm import simple8b
from loanlens.llm.batch_encoder import encoder
from loanlens.session import new_run_dir

ROW_IDS = 1 << 19
FILE_SCHEMA = ("shard int, first long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
               "words binary, block_starts array<long>")


def _file_rows(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    shard, first = TaskContext.get().partitionId(), 0
    docs: list[int | None] = []
    held: list[np.ndarray] = []
    size = 0

    def row() -> pa.RecordBatch:
        ids = np.concatenate(held)
        words, starts = simple8b.encode(ids.astype(np.uint64))
        columns = [[shard], [first], [len(ids)], [docs], [[len(x) for x in held]], [words.tobytes()], [starts.tolist()]]
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64())]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                               ["shard", "first", "n_ids", "doc_ids", "doc_lengths", "words", "block_starts"])

    end = np.array([end_id], np.uint32)
    with encoder(tokenizer_file) as coder:
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), coder.encode(batch.column(1))):
                docs.append(doc)
                held.append(np.concatenate([ids, end]))
                size += len(ids) + 1
                if size >= ROW_IDS:
                    yield row()
                    first, docs, held, size = first + size, [], [], 0
    if docs:
        yield row()


def write_token_files(docs: DataFrame, end_id: int, tokenizer_file: str | None = None, path: str | None = None) -> str:
    """Encode ``docs`` (doc_id, text) and write them as token files; returns their folder.

    A null text counts as empty and leaves only the end id. Rows that share a doc_id are all kept,
    next to each other. Other columns are ignored. An empty table gives a folder without rows.
    ``tokenizer_file`` defaults to the byte-level vocabulary in ``$TOKENIZER_DIR`` and must be readable
    on every executor; ``path`` defaults to a new folder below ``spark.checkpoint.dir``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = path or new_run_dir(docs.sparkSession, "token_files")
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    rows = ordered.mapInArrow(lambda batches: _file_rows(batches, tokenizer_file, end_id), FILE_SCHEMA)
    rows.write.option("compression", "zstd").parquet(path)
    return path


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = simple8b.decode(np.frombuffer(row["words"], np.uint64), np.array(row["block_starts"]), row["n_ids"])
            lengths = np.array(row["doc_lengths"])
            ends = np.cumsum(lengths)
            parts = np.split(ids.astype("<u4"), ends[:-1])
            yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + ends - lengths),
                                   pa.array(lengths), pa.array([x.tobytes() for x in parts], pa.binary())],
                                  ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder of token files.

    Returns doc_id, start (ids of all documents before it), n_tokens, and ids (little-endian unsigned
    32-bit integers, end id included).
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    totals = files.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row per file
    offsets = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("offset"))
    rows = files.join(F.broadcast(offsets), "shard").withColumn("before", F.col("first") + F.col("offset"))
    return rows.mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document of ``data_dir`` to token files, read them back and list where each one lies.

    Returns doc_id, start, n_tokens, and ids_crc32, the checksum of the ids read.
    """
    path = write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
