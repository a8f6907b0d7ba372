"""Phrase mining: runs of words that occur often and hold together.

Counting every run of words would ship nearly as many rows as the text has words. Toivonen's method avoids that:

1. A sample proposes phrases that are probably frequent.
2. One pass over all texts counts, exactly, every single word and every longer run whose parts were proposed:
   the proposals and their negative border, the shortest runs that were not proposed.
3. If a run of the border turns out to be frequent, longer runs around it may be frequent too and have not been
   counted yet. Another pass counts just those, and so on until no new part appears.

Proposals travel to the tasks as a bitmap of fixed size. Phrases that share a bit with a proposed one are
counted needlessly, never missed, so results are exact at any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.batch_encoder import ragged_take
from loanlens.llm.storage import stored
from loanlens.llm.text_bytes import mix, slices

#: Share of the documents that propose phrases.
SAMPLE_SHARE = 0.05
BITMAP_BITS = 1 << 25
#: Text that a task counts at once; Spark adds up what a task has counted before it ships the sums.
CHUNK_BYTES = 1 << 22

_MARKS, _GAPS = b".,;:!?\n\x0b\x0c\r", b" \t"
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts``, each with a space behind it, and whether the next word continues its piece."""
    words, follows = [], [np.zeros(0, bool)]
    for _, data, at in slices(texts):
        mark = np.isin(data, np.frombuffer(_MARKS, np.uint8))
        word = ~mark & ~np.isin(data, np.frombuffer(_GAPS, np.uint8))
        edge = np.zeros(len(data) + 1, bool)
        edge[at] = True
        begin = np.flatnonzero(word & (edge[:-1] | np.append(True, ~word[:-1])[:len(data)]))
        end = np.flatnonzero(word & (edge[1:] | np.append(~word[1:], True)[:len(data)])) + 1
        piece = np.cumsum(mark, dtype=np.int32)[begin] + np.cumsum(edge[:-1], dtype=np.int32)[begin]
        follows.append(np.append(piece[1:] == piece[:-1], False)[:len(begin)])
        offsets = np.append(0, np.cumsum(end - begin + 1)).astype(np.int32)
        spaced = np.full(offsets[-1], 32, np.uint8)
        spaced[np.arange(offsets[-1] - len(begin)) + np.repeat(np.arange(len(begin)), end - begin)] = _LOWER[data[word]]
        words.append(pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(spaced)]))
    return pa.chunked_array(words, pa.binary()).combine_chunks(), np.concatenate(follows)


def _shifted(x: np.ndarray, by: int = 1) -> np.ndarray:
    """Each element replaced by the one ``by`` places on, 0 or False at the end."""
    return np.append(x[by:], np.zeros(min(by, len(x)), x.dtype))


def _holds(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def _count(lang: str, texts: pa.Array, longest: int, proposed: np.ndarray, earlier: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Count the runs of words whose parts are all proposed now but were not all proposed ``earlier``.

    A run's parts are what remains without its first and without its last word. The first pass has no
    ``earlier`` proposals and counts the single words too, and their total as the empty phrase.
    """
    words, follows = _words(texts)
    if not len(words):
        return
    coded = words.dictionary_encode()
    ids, known = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    spelled = np.frombuffer(words.buffers()[2], np.uint8)
    offsets = np.frombuffer(words.buffers()[1], np.int32).astype(np.int64)
    seed = crc32(lang.encode())
    word_hash = mix(np.array([crc32(w, seed) for w in known.to_pylist()], np.uint64))[ids]

    def rows(size: int, first: np.ndarray, n: np.ndarray, slots: np.ndarray) -> pa.RecordBatch:
        starts = offsets[first]
        lengths = offsets[first + size] - 1 - starts
        ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
        phrases = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(ragged_take(spelled, starts, lengths))])
        return pa.record_batch([pa.array([lang] * len(first)), phrases, pa.array(n), pa.array(slots[first])], ["lang", "phrase", "n", "slot"])

    if earlier is None:
        yield pa.record_batch([[lang], [""], [len(ids)], [-1]], ["lang", "phrase", "n", "slot"])
    run, hashes = ids, word_hash
    inside, before = np.ones(len(ids), bool), np.full(len(ids), earlier is not None)
    for size in range(1, longest + 1):
        slots = (hashes % np.uint64(BITMAP_BITS)).astype(np.int64)
        counted = np.flatnonzero(inside & ~before)
        if len(counted):
            _, first, n = np.unique(run[counted], return_index=True, return_counts=True)
            yield rows(size, counted[first], n, slots)
        part = inside & _holds(proposed, slots)
        inside = part & _shifted(part) & follows
        if earlier is not None:
            part = before & _holds(earlier, slots)
            before = part & _shifted(part) & follows
        here = np.flatnonzero(inside)
        longer = np.zeros_like(run)
        longer[here] = np.unique(run[here], return_inverse=True)[1] * len(known) + _shifted(ids, size)[here]
        run, hashes = longer, mix(hashes * _STEP + _shifted(word_hash, size))


def count_phrases(docs: DataFrame, longest: int, proposed: np.ndarray, earlier: np.ndarray | None = None) -> DataFrame:
    """Exact counts over ``docs`` (lang, text) of the phrases that the proposals select: lang, phrase, n, slot."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.column(0), batch.column(1)
            for lang in pc.unique(langs).to_pylist():
                own = texts.filter(pc.equal(langs, lang))
                chunk = np.cumsum(pc.binary_length(own).to_numpy(), dtype=np.int64) // CHUNK_BYTES
                cuts = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(own)]
                for a, b in zip(cuts, cuts[1:]):
                    yield from _count(lang, own.slice(a, b - a), longest, proposed, earlier)

    return (docs.mapInArrow(count, "lang string, phrase string, n long, slot long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.first("slot").alias("slot")))


def _with(bitmap: np.ndarray, phrases: DataFrame) -> np.ndarray:
    """``bitmap`` with the bits of ``phrases`` added; at most one row per 64 bits is collected."""
    out = bitmap.copy()
    words = phrases.where("slot >= 0").groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")).toArrow()
    out.view("<i8")[words["at"].to_numpy()] |= words["bits"].to_numpy()
    return out


def frequent_phrases(docs: DataFrame, min_count: int = 10, longest: int = 3) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``min_count`` times or more in a language.

    ``docs`` holds lang and text. Returns lang, phrase and n; the empty phrase holds the number of all words.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    nothing = np.zeros(BITMAP_BITS // 8, np.uint8)
    expected = SAMPLE_SHARE * min_count
    likely = max(1, math.floor(expected - 2 * math.sqrt(expected)))  # two deviations lower, so that few are missed
    sample = texts.sample(SAMPLE_SHARE, seed=13)
    proposed = _with(nothing, count_phrases(sample, longest - 1, ~nothing).where(F.col("n") >= likely))
    passes, earlier = [], None
    while True:
        counts = count_phrases(texts, longest, proposed, earlier)
        passes.append(stored(counts.where((F.col("n") >= min_count) | (F.col("phrase") == "")), "phrases"))
        earlier, proposed = proposed, _with(proposed, passes[-1].where(_n_words() < longest))
        if np.array_equal(earlier, proposed):  # all that could be frequent has been counted
            return reduce(DataFrame.union, passes).select("lang", "phrase", "n")


def _n_words() -> Column:
    return F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))


def collocations(docs: DataFrame, min_count: int = 10, longest: int = 3, top: int = 2000, absorbed: int = 50) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words per language whose words hold together most.

    Texts are read with A-Z as a-z and cut into pieces at ``. , ; : ! ?`` and line breaks; words stand between
    spaces and tabs. A phrase that occurs ``a`` times is cut in two where that explains it best: its score is
    the least of ``1000000 * a * a / (l * r)``, rounded down, over all cuts into parts that occur ``l`` and
    ``r`` times. A phrase is left out if some longer one around it occurs at least ``absorbed`` percent as often.

    Takes lang and text; other columns are ignored. Returns lang, rank, phrase, a, l, r, n (all words of the
    language) and score; ties go to the more frequent phrase, then to the first in byte order. A null lang is
    ``und``. Null and empty texts have no words. Repeated rows count each time. An empty table gives no rows.
    """
    found = stored(frequent_phrases(docs, min_count, longest).withColumn("size", _n_words()), "frequent_phrases")
    exact = F.col("n").cast("decimal(19,0)")
    phrases = found.where("size > 1").withColumn("words", F.split("phrase", " "))

    def parts(name: str) -> DataFrame:
        return found.where("size > 0").select("lang", F.col("phrase").alias(name), exact.alias(f"n_{name}"))

    cuts = (phrases.select("lang", "phrase", "words", exact.alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumn("head", F.concat_ws(" ", F.slice("words", F.lit(1), F.col("k"))))
            .withColumn("tail", F.concat_ws(" ", F.slice("words", F.col("k") + 1, F.size("words")))))
    scored = cuts.join(parts("head"), ["lang", "head"]).join(parts("tail"), ["lang", "tail"])
    score = F.expr("(a * a * 1000000) div (n_head * n_tail)")
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct(
        score.alias("score"), "k", F.col("a").cast("long").alias("a"),
        F.col("n_head").cast("long").alias("l"), F.col("n_tail").cast("long").alias("r"))).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size - 1), w -> transform(sequence(1, size - w + 1), "
                   "i -> array_join(slice(words, i, w), ' '))))")
    around = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(
        F.max("n").alias("longer"))
    totals = found.where("size = 0").select("lang", "n")  # one row per language
    kept = best.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < absorbed * F.col("cut.a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("cut.a").desc(), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "cut.a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents in ``data_dir``."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
