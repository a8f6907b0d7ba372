"""Best-fit packing: whole documents into as few token sequences as possible.

Two documents of equal length are interchangeable, so the packing is planned on the number of documents of each
length, a table that stays small however many documents there are. Documents of over a third of a sequence are
matched first: at most two share a sequence, and each takes the largest partner that fits. The smaller ones,
longest first, go where the least room is left that holds them. The plan speaks of documents by their rank in
order of length; Spark numbers them and looks each one up.
"""

from __future__ import annotations

import bisect
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.batch_encoder import encoder
from loanlens.llm.ranking import numbered
from loanlens.llm.storage import stored

CAPACITY = 2048
_ID_BYTES = 4


class _Plan:
    """Where documents go. A run is a row of sequences, next to each other, that hold the same lengths."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left, self.sequences = capacity, dict(counts), 0
        longest_first = sorted(counts, reverse=True)
        self.next_rank = dict(zip(longest_first, np.cumsum([0, *(counts[n] for n in longest_first)]).tolist()))
        self.rows: list[tuple[int, int, int, int, int]] = []  # first rank, length, documents a sequence, first sequence, offset
        self.rooms: list[int] = []  # sorted
        self.runs: dict[int, list[tuple[int, int]]] = {}  # room: first sequence and number of each run

    def _keep(self, room: int, first: int, n: int) -> None:
        if n and room:
            if room not in self.runs:
                bisect.insort(self.rooms, room)
            self.runs.setdefault(room, []).append((first, n))

    def _take(self, length: int, each: int, total: int, first: int, offset: int) -> None:
        self.rows.append((self.next_rank[length], length, each, first, offset))
        self.next_rank[length] += total
        self.left[length] -= total

    def match_large(self) -> None:
        """Give each document of over a third of a sequence, longest first, the largest partner that fits."""
        large = sorted(n for n in self.left if 3 * n > self.capacity)
        for length in reversed(large):
            while self.left[length]:
                fitting = bisect.bisect_right(large, min(length, self.capacity - length))
                partner = next((n for n in reversed(large[:fitting]) if self.left[n] > (n == length)), None)
                if partner is None:
                    pairs = self.left[length]
                elif partner == length:
                    pairs = self.left[length] // 2
                else:
                    pairs = min(self.left[length], self.left[partner])
                if partner == length:
                    self._take(length, 2, 2 * pairs, self.sequences, 0)
                else:
                    self._take(length, 1, pairs, self.sequences, 0)
                    if partner is not None:
                        self._take(partner, 1, pairs, self.sequences, length)
                self._keep(self.capacity - length - (partner or 0), self.sequences, pairs)
                self.sequences += pairs

    def fit_small(self) -> None:
        """Put the other documents, longest first, where the least room is left that holds them."""
        for length in sorted((n for n in self.left if 3 * n <= self.capacity), reverse=True):
            while left := self.left[length]:
                at = bisect.bisect_left(self.rooms, length)
                if at == len(self.rooms):
                    n = -(-left // (self.capacity // length))
                    self._keep(self.capacity, self.sequences, n)
                    self.sequences += n
                    continue
                room = self.rooms[at]
                first, n = self.runs[room].pop()
                if not self.runs[room]:
                    del self.runs[room], self.rooms[at]
                each = min(room // length, left)  # the fullest sequence is filled up before the next is opened
                used = min(n, left // each)
                self._take(length, each, used * each, first, self.capacity - room)
                self._keep(room - each * length, first, used)
                self._keep(room, first + used, n - used)


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Pack ``counts`` documents of each length; see :class:`_Plan` for the rows, here sorted by first rank."""
    made = _Plan(counts, capacity)
    made.match_large()
    made.fit_small()
    return np.array(sorted(made.rows), np.int64).reshape(-1, 5)


def fit_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset, so that each sequence holds at most ``capacity`` of ``length``.

    Lengths are integers from 1 to ``capacity``; other columns are kept. Equal pieces may be placed in any order.
    An empty table gives no rows.
    """
    held = stored(pieces, "unplaced_pieces")
    counts = {r["length"]: r["count"] for r in held.groupBy("length").count().collect()}  # at most ``capacity`` rows
    rows = plan(counts, capacity)
    keys = [c for c in ("doc_id", "start") if c in pieces.columns]
    ranked = numbered(held, [F.col("length").desc(), *(F.col(c) for c in keys)], "ranked_pieces")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("number").to_numpy()
            first, length, each, sequence, offset = rows[np.searchsorted(rows[:, 0], rank, "right") - 1].T
            row, nth = np.divmod(rank - first, each)
            yield pa.record_batch([*batch.columns[:-1], pa.array(sequence + row), pa.array(offset + nth * length)],
                                  [*batch.schema.names[:-1], "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def cut_documents(docs: DataFrame, end_id: int, capacity: int = CAPACITY, tokenizer_file: str | None = None) -> DataFrame:
    """The tokens of ``docs`` (doc_id, text) in pieces of at most ``capacity``: doc_id, piece, start, length, ids.

    ``end_id`` closes each document. Only longer ones are cut, and only the first of their pieces is shorter than
    ``capacity``. ``ids`` are little-endian unsigned 32-bit integers. A null text counts as empty and leaves the
    end id. Rows that share a doc_id are cut one by one. Other columns are ignored. ``tokenizer_file`` defaults to
    the byte-level vocabulary in ``$TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4")
        with encoder(tokenizer_file) as coder:
            for batch in batches:
                rows = []
                for doc, found in zip(batch.column(0).to_pylist(), coder.encode(batch.column(1))):
                    ids = np.concatenate([found.astype("<u4"), end])
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                    rows += [(doc, piece, a, b - a, ids[a:b].tobytes()) for piece, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                      ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def fitted_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document of ``data_dir`` whole into sequences of 2,048 tokens and list the pieces by checksum."""
    pieces = cut_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), end_id=0)
    return fit_pieces(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"))
