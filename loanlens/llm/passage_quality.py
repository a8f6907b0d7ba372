"""Document quality by attention over passages (multiple-instance learning).

Labels stand on documents, but what makes one bad may fill only part of it. Every passage of a text is
encoded; gated attention, learned from the document labels alone, weighs the passages; the weighted mean
is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loanlens.llm.text_bytes import slices, word_bounds, word_hashes

PASSAGE_WORDS = 64
ACCEPT = 0.3
#: Labelled documents per label to fit on, and the longest of them in passages.
FIT_DOCS = 2000
FIT_PASSAGES = 256
_STEPS, _WIDTH, _RATE = 250, 24, 0.02

_KIND = np.full(256, 6)  # other marks
_KIND[[0x20]], _KIND[0x09:0x0E], _KIND[ord("a"):ord("z") + 1], _KIND[ord("A"):ord("Z") + 1] = 0, 1, 2, 3
_KIND[ord("0"):ord("9") + 1], _KIND[[ord(c) for c in ".,;:!?'\"-()"]], _KIND[128:] = 4, 5, 7
_KINDS = 8
FEATURES = _KINDS * _KINDS + 3


def passage_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features of all passages of a run of texts, and the first passage of each text, the end added.

    A passage is described by how kinds of characters follow each other, its mean word length, and how
    many of its words are new and how many repeat the word before. A text without words has one
    passage, all zero.
    """
    for _, data, at in slices(texts):
        begin, end, before = word_bounds(data, at)
        count = np.maximum(-(-np.diff(before) // PASSAGE_WORDS), 1)
        first = np.concatenate([[0], np.cumsum(count)])
        features = np.zeros((first[-1], FEATURES), np.float32)
        if len(begin):
            text = np.repeat(np.arange(len(count)), np.diff(before))
            passage = first[text] + (np.arange(len(begin)) - before[text]) // PASSAGE_WORDS
            kinds = _KIND[data]
            # Bytes between two words count with the word before.
            of_byte = np.repeat(passage, np.diff(np.append(begin, len(data))))
            pairs = of_byte[:-1] * _KINDS**2 + kinds[begin[0]:-1] * _KINDS + kinds[begin[0] + 1:]
            pairs = np.bincount(pairs, minlength=len(features) * _KINDS**2).reshape(len(features), -1)
            features[:, :-3] = np.sqrt(pairs / np.maximum(pairs.sum(1, keepdims=True), 1))
            words = np.maximum(np.bincount(passage, minlength=len(features)), 1)
            hashes = word_hashes(data, begin, end)
            again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])])
            known = np.sort((passage.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
            new = known[np.concatenate([[True], known[1:] != known[:-1]])] >> np.uint64(40)
            features[:, -3] = np.log1p(np.bincount(passage, end - begin, len(features)) / words)
            features[:, -2] = np.bincount(new.astype(np.int64), minlength=len(features)) / words
            features[:, -1] = np.bincount(passage, again, len(features)) / words
        yield features, first


@dataclass
class QualityModel:
    """A fitted scorer: scaling of the features and the weights of encoder, attention and output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, bag = self.weights, np.repeat(np.arange(len(first) - 1), np.diff(first))
        code = np.tanh(x @ w["encode"] + w["encode_bias"])
        gate, view = 1 / (1 + np.exp(-(code @ w["gate"]))), np.tanh(code @ w["view"])
        energy = (gate * view) @ w["attend"]
        energy = np.exp(energy - np.maximum.reduceat(energy, first[:-1])[bag])
        attention = energy / np.add.reduceat(energy, first[:-1])[bag]
        pooled = np.add.reduceat(attention[:, None] * code, first[:-1], axis=0)
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["out"] + w["out_bias"], -30, 30)))
        return {"bag": bag, "code": code, "gate": gate, "view": view, "attention": attention, "pooled": pooled, "score": score}

    def score(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward((features - self.mean) / self.scale, first)["score"].astype(np.float64)

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, both labels counting the same in sum."""
        w, f = self.weights, self._forward(x, first)
        weight = np.where(label == 1, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1))
        d_out = (f["score"] - label) * weight
        d_pooled = (d_out[:, None] * w["out"])[f["bag"]]
        along = (d_pooled * f["code"]).sum(1)
        mean_along = np.add.reduceat(f["attention"] * along, first[:-1])[f["bag"]]
        d_energy = (f["attention"] * (along - mean_along))[:, None]
        d_gate = d_energy * w["attend"] * f["view"] * f["gate"] * (1 - f["gate"])
        d_view = d_energy * w["attend"] * f["gate"] * (1 - f["view"] ** 2)
        d_code = f["attention"][:, None] * d_pooled + d_gate @ w["gate"].T + d_view @ w["view"].T
        d_code *= 1 - f["code"] ** 2
        return {"encode": x.T @ d_code, "encode_bias": d_code.sum(0), "gate": f["code"].T @ d_gate,
                "view": f["code"].T @ d_view, "attend": (d_energy * f["gate"] * f["view"]).sum(0),
                "out": f["pooled"].T @ d_out, "out_bias": d_out.sum(keepdims=True)}


def fit(features: np.ndarray, first: np.ndarray, label: np.ndarray) -> QualityModel:
    """Fit by gradient steps (Adam) from a fixed start; without rows every score is one half."""
    rng = np.random.default_rng(7)
    size = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    weights = {"encode": size(FEATURES, _WIDTH), "encode_bias": np.zeros(_WIDTH, np.float32), "gate": size(_WIDTH, _WIDTH),
               "view": size(_WIDTH, _WIDTH), "attend": size(_WIDTH), "out": np.zeros(_WIDTH, np.float32),
               "out_bias": np.zeros(1, np.float32)}
    if not len(label):
        return QualityModel(np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32), weights)
    model = QualityModel(features.mean(0), features.std(0) + np.float32(0.02), weights)
    x = (features - model.mean) / model.scale
    slope, curve = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, _STEPS + 1):
        for k, g in model.gradients(x, first, label).items():
            g = g + 1e-4 * weights[k]
            slope[k] = 0.9 * slope[k] + 0.1 * g
            curve[k] = 0.99 * curve[k] + 0.01 * g * g
            change = slope[k] / (1 - 0.9**step) / (np.sqrt(curve[k] / (1 - 0.99**step)) + 1e-8)
            weights[k] = (weights[k] - _RATE * change).astype(np.float32)
    return model


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, whose labels no model sees."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on ``labels`` (doc_id, quality) of ``docs`` (doc_id, text) that are not held out.

    At most ``FIT_DOCS`` documents per label are read, picked by a hash of their id. Documents without a
    label, with labels that disagree, or of over ``FIT_PASSAGES`` passages are left out.
    """
    agreed = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).where("quality = other"))
    picked = [agreed.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCS) for q in (0, 1)]
    chosen = F.broadcast(picked[0].union(picked[1]).select("doc_id", "quality"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for features, first in passage_features(batch.column(2)):
                n = len(first) - 1
                yield pa.record_batch([batch.column(0).slice(done, n), batch.column(1).slice(done, n), pa.array(
                    [features[a:b].tobytes() if b - a <= FIT_PASSAGES else None for a, b in zip(first[:-1], first[1:])],
                    pa.binary())], ["doc_id", "quality", "features"])
                done += n

    rows = (docs.join(chosen, "doc_id").select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), F.col("text").cast("string"))
            .mapInArrow(described, "doc_id long, quality int, features binary").dropna(subset=["features"]).collect())
    rows.sort(key=lambda r: (r.doc_id, r.features))
    bags = [np.frombuffer(r.features, np.float32).reshape(-1, FEATURES) for r in rows]
    first = np.concatenate([[0], np.cumsum([len(b) for b in bags])]).astype(np.int64)
    return fit(np.concatenate(bags or [np.zeros((0, FEATURES), np.float32)]), first, np.array([r.quality for r in rows], np.float32))


def quality_score(model: QualityModel, text: Column) -> Column:
    """The score of every whole text, from 0 to 1; null and empty texts are scored as one empty passage."""

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        scores = [model.score(features, first) for features, first in passage_features(texts)]
        return pa.array(np.concatenate(scores or [np.zeros(0)]))

    return score(text.cast("string"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents of ``data_dir`` with a model fitted on its quality labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
