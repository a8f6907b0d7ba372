"""Importance resampling: draw the documents whose words look most like those of a target text.

Runs of one and two words are hashed into a fixed number of buckets. How much more often the target uses a
bucket than the documents do is its gain; a document's weight is the mean gain over its runs. Random noise is
added to each weight, so that the highest sums are a draw without replacement in proportion to e^weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.ranking import numbered
from loanlens.llm.storage import stored

BUCKETS = 10_000
_NO_ID = (1 << 63) - 1
#: Byte by byte: A-Z in lower case, ASCII other than letters and digits as space.
_READ_AS = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def _buckets(text: bytes) -> tuple[int, np.ndarray]:
    """The number of words in ``text`` and the bucket of each run of one and two words."""
    words = text.translate(_READ_AS).split()
    single = list(map(crc32, words))
    double = map(crc32, words[1:], map(crc32, repeat(b" "), single))
    n = len(words)
    runs = np.fromiter(single, np.uint32, n), np.fromiter(double, np.uint32, max(n - 1, 0))
    return n, np.concatenate(runs) % BUCKETS


def _texts(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 texts one at a time, null as empty."""
    return (value.as_py() or b"" for value in column.cast(pa.binary()))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs in the ``text`` column fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in _texts(batch.column(0)):
                total += np.bincount(_buckets(text)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "n"])

    rows = (texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())  # one row per bucket
    out = np.zeros(BUCKETS, np.int64)
    for row in rows:
        out[row.bucket] = row.n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, one run added to each."""
    s, t = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t)))
                     for a, b in zip(documents.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_features and weight, the floored mean gain."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in _texts(batch.column(1)):
                n, runs = _buckets(text)
                rows.append((n, len(runs), int(gains[runs].sum()) // len(runs) if len(runs) else 0))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.record_batch([batch.column(0), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """A thousand times standard Gumbel noise, floored, drawn from ``doc_id`` and ``seed``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    unit = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(unit)))


def cutoff(scored: DataFrame, k: int) -> tuple[int, int]:
    """The ``k``-th row (from 1) of ``scored`` by score descending and tie ascending.

    A quantile sketch brackets its score. Exact counts of the rows above and inside show whether the row lies
    there; if not, the bracket widens, at last to all scores. Only the rows inside are sorted.
    """
    n = scored.count()
    slack = 1e-4
    while True:
        at = [min(max(1 - k / n + side * slack, 0.0), 1.0) for side in (-1, 1)]
        low, high = scored.agg(F.percentile_approx("score", at, 10_000)).first()[0]
        if slack >= 1:
            low, high = scored.agg(F.min("score"), F.max("score")).first()
        above, inside = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < k <= above + inside:
            break
        slack *= 8
    bracket = scored.where(F.col("score").between(low, high)).select("score", "tie")
    row = numbered(bracket, [F.col("score").desc(), F.col("tie")], "bracket").where(F.col("number") == k - above - 1).first()
    return row.score, row.tie


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the ``docs`` (doc_id, text) of ``min_words`` or more that are likest to ``target`` (text).

    Words are runs of letters, digits and characters beyond ASCII; A-Z count as a-z. Returns every row's doc_id,
    n_features, weight, score, and rank: 1, 2, 3 and so on for the drawn rows, highest score first, ties to the
    smaller doc_id; null for the others. Null and empty texts have no features and weight 0. A null doc_id comes
    last among ties, and all rows with one share their noise. Rows that share a doc_id are drawn one by one. Other
    columns are ignored. An empty target makes all gains follow the documents alone; empty ``docs`` give no rows.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = stored(weigh(docs, gains).withColumn("score", F.col("weight") + noise(seed))
                    .withColumn("tie", F.coalesce("doc_id", F.lit(_NO_ID))), "weighed")
    columns = ["doc_id", "n_features", "weight", "score"]
    long_enough = F.col("n_words") >= min_words
    k = percent * scored.where(long_enough).count() // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not k:
        return scored.select(*columns, unranked)
    score, tie = cutoff(scored.where(long_enough), k)
    drawn = long_enough & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("tie") <= tie)))
    ranked = numbered(scored.where(drawn), [F.col("score").desc(), F.col("tie")], "drawn")
    rank = F.when(F.col("number") < k, F.col("number") + 1).alias("rank")  # repeated rows can pass the cutoff together
    return ranked.select(*columns, rank).union(scored.where(~drawn).select(*columns, unranked))


def drawn_documents(docs: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """The rows of ``docs`` that :func:`resample` draws, with all their columns; doc_id must be unique."""
    drawn = resample(docs, target, **options).where("rank IS NOT NULL").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(*docs.columns)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the quarter of the documents of ``data_dir`` drawn for their likeness to the benchmark texts."""
    return resample(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
