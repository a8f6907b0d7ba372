"""Concatenate and cut: documents laid end to end as tokens, then cut into sequences of equal length."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.batch_encoder import encoder
from loanlens.llm.storage import stored

ID_BYTES = 4


def _tokens(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Every text as ids, with its place in the row of tokens that this task lays out."""
    part, at = TaskContext.get().partitionId(), 0
    end = np.array([end_id], "<u4").tobytes()
    with encoder(tokenizer_file) as coder:
        for batch in batches:
            ids = [x.astype("<u4").tobytes() + end for x in coder.encode(batch.column(1))]
            ends = at + np.cumsum([len(x) // ID_BYTES for x in ids], dtype=np.int64)
            starts = np.concatenate([[at], ends[:-1]]).astype(np.int64) if ids else ends
            at = int(ends[-1]) if ids else at
            yield pa.record_batch([pa.array([part] * len(ids), pa.int32()), pa.array(starts), batch.column(0),
                                   pa.array(ids, pa.binary())], ["part", "at", "doc_id", "ids"])


def pack_documents(docs: DataFrame, end_id: int, length: int = 2048, tokenizer_file: str | None = None) -> DataFrame:
    """Lay the tokens of all ``docs`` (doc_id, text) end to end and cut them every ``length`` ids.

    The first pass encodes each text once, adds ``end_id`` and totals the ids of every partition; the
    running sum of those totals gives each document its place in the whole. The second cuts documents
    at multiples of ``length``. Only the last sequence can be short, so there is no padding but there.

    Returns one row per piece: doc_id, start (the document's ids before it), length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id, offset. A null text counts as empty and yields only the end
    id. Rows that share a doc_id are packed one by one. Other columns are ignored. An empty table gives
    no rows. ``tokenizer_file`` defaults to the lower-casing vocabulary in ``$TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    coded = stored(texts.mapInArrow(lambda batches: _tokens(batches, tokenizer_file, end_id),
                                    "part int, at long, doc_id long, ids binary"), "packing_tokens")
    n = F.length("ids") / ID_BYTES
    totals = coded.groupBy("part").agg(F.sum(n.cast("long")).alias("n"))  # one row per partition
    offsets = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    placed = coded.join(F.broadcast(offsets), "part").select(
        "doc_id", "ids", n.cast("long").alias("doc_tokens"), (F.col("before") + F.col("at")).alias("place"))
    window = F.explode(F.sequence(F.expr(f"place div {length}"), F.expr(f"(place + doc_tokens - 1) div {length}")))
    begin = F.greatest(F.col("place"), F.col("sequence_id") * length)
    end = F.least(F.col("place") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * length)
    cut = placed.select("*", window.alias("sequence_id")).select(
        "doc_id", (begin - F.col("place")).alias("start"), (end - begin).alias("length"), "ids", "doc_tokens",
        "sequence_id", (begin % length).alias("offset"))
    piece = F.expr(f"substring(ids, int(start * {ID_BYTES} + 1), int(length * {ID_BYTES}))")
    return cut.withColumn("ids", piece)


def join_pieces(pieces: DataFrame) -> DataFrame:
    """The sequences that ``pieces`` form: sequence_id, n_tokens, doc_ids in order, and ids."""
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts"))
    joined = F.aggregate("parts.ids", F.lit(b""), lambda a, b: F.concat(a, b))
    return grouped.select("sequence_id", "n_tokens", F.col("parts.doc_id").alias("doc_ids"), joined.alias("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document of ``data_dir`` into sequences of 2,048 tokens and list the pieces by checksum."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), end_id=1)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
