"""Text quality from random-indexing word vectors and a small neural network.

Each word has a fixed sparse random vector, and a word vector that sums those of its
neighbours.  Words are taken twice: as written in lower case, and by their shape (case,
digits, symbols), which is what junk gives away.  A document is the mean of its words'
vectors; a network with one hidden layer scores it, and a temperature fitted on texts
that it has not seen turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.llm.samples import held_out, odds_shift, training_sample, with_label
from aerostat.llm.words import WordHasher, Words, batches, mix, sum_by_text

FOLDS, FOLD = 4, 2
GOOD_SCORE = 0.7
BUCKETS = 1 << 14  # of words and of shapes
DIMENSIONS, HIDDEN, NONZERO = 32, 16, 4
STEPS, LEARNING_RATE, DECAY = 600, 0.01, 1e-4


def _shape_hasher() -> WordHasher:
    hasher = WordHasher()
    hasher.codes[97:123], hasher.codes[128:], hasher.codes[48:58] = hasher.codes[97], hasher.codes[97], hasher.codes[48]
    hasher.codes[65:91] = mix(np.array([65], dtype=np.uint64))[0]
    return hasher


def _hashers() -> list[WordHasher]:
    return [WordHasher(), _shape_hasher()]


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def index_vectors() -> np.ndarray:
    """A sparse random vector of -1, 0 and 1 for each bucket."""
    vectors, rows = np.zeros((BUCKETS, DIMENSIONS), dtype=np.float32), np.arange(BUCKETS, dtype=np.uint64)
    for k in range(NONZERO):
        drawn = mix(rows * np.uint64(NONZERO) + np.uint64(k + 1))
        vectors[np.arange(BUCKETS), (drawn % np.uint64(DIMENSIONS)).astype(np.int64)] = np.where(drawn >> np.uint64(63), 1, -1)
    return vectors


def _neighbour_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    index, hashers = index_vectors(), _hashers()
    places = np.argsort(-np.abs(index), axis=1, kind="stable")[:, :NONZERO]
    signs = np.take_along_axis(index, places, axis=1)
    sums = np.zeros((len(hashers), BUCKETS * DIMENSIONS))
    for frame in frames:
        for _, texts in batches(list(frame["text"])):
            for hasher, total in zip(hashers, sums, strict=True):
                words = hasher(texts)
                own, text = _buckets(words), words.text_of_word()
                left = np.flatnonzero(text[1:] == text[:-1])
                for a, b in ((own[left], own[left + 1]), (own[left + 1], own[left])):
                    for k in range(NONZERO):
                        total += np.bincount(a * DIMENSIONS + places[b, k], signs[b, k], len(total))
    cells = np.flatnonzero(sums)
    yield pd.DataFrame({"cell": cells, "total": sums.ravel()[cells].astype(np.int64)})


def word_vectors(docs: DataFrame) -> list[np.ndarray]:
    """For words and for shapes, each bucket's normalised sum of the index vectors of its neighbours in all texts."""
    parts = docs.selectExpr("cast(text as string) text").mapInPandas(_neighbour_sums, "cell int, total long")
    rows = parts.groupBy("cell").agg(F.sum("total").alias("total")).toPandas()  # at most two tables of buckets by dimensions
    sums = np.zeros(2 * BUCKETS * DIMENSIONS)
    sums[rows["cell"].to_numpy(dtype=np.int64)] = rows["total"].to_numpy(dtype=np.float64)
    return [(s / np.maximum(np.linalg.norm(s, axis=1, keepdims=True), 1e-9)).astype(np.float32) for s in sums.reshape(2, BUCKETS, DIMENSIONS)]


def _means(words: Words, table: np.ndarray) -> np.ndarray:
    return sum_by_text(words, table[_buckets(words)]) / np.maximum(np.diff(words.firsts), 1)[:, None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class QualityModel:
    """Since pooling is a mean, the word tables already hold the first layer's products."""

    tables: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: float
    temperature: float

    @classmethod
    def fit(cls, texts: list[str], good: np.ndarray, vectors: Sequence[np.ndarray] = (), shift: float = 0.0) -> QualityModel:
        """Train the network on texts as means of the given word vectors; ``shift`` is added to the log odds."""
        if not len(texts):
            return cls([np.zeros((BUCKETS, HIDDEN), np.float32)] * 2, np.zeros(HIDDEN), np.zeros(HIDDEN), 0.0, 1.0)
        pooled = np.concatenate([np.concatenate([_means(hasher(few), v) for _, few in batches(texts)]) for hasher, v in zip(_hashers(), vectors, strict=True)], axis=1)
        centre, scale = pooled.mean(axis=0), pooled.std(axis=0) + 1e-3
        inputs, seen = (pooled - centre) / scale, np.arange(len(texts)) % 5 > 0
        first, bias, output, output_bias = _train(inputs[seen], good[seen].astype(float)) if seen.any() else _train(inputs, good.astype(float))
        logits = np.maximum(inputs @ first + bias, 0) @ output + output_bias
        kept = ~seen
        loss = lambda t: -np.mean(np.log(np.where(good[kept], _sigmoid(logits[kept] / t), _sigmoid(-logits[kept] / t)) + 1e-12))
        temperature = min(np.geomspace(0.25, 16, 40), key=loss)
        scaled = first / scale[:, None]
        tables = [(v @ scaled[i * DIMENSIONS : (i + 1) * DIMENSIONS]).astype(np.float32) for i, v in enumerate(vectors)]
        return cls(tables, bias - centre @ scaled, output, float(output_bias + shift * temperature), float(temperature))

    def scores(self, texts: list[bytes], hashers: list[WordHasher]) -> np.ndarray:
        hidden = self.bias + sum(_means(hasher(texts), table) for hasher, table in zip(hashers, self.tables, strict=True))
        return _sigmoid((np.maximum(hidden, 0) @ self.output + self.output_bias) / self.temperature)


def _train(inputs: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, ...]:
    """Full-batch Adam on the cross-entropy of a network with one hidden layer."""
    draw = np.random.default_rng(7)
    weights = [draw.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN), draw.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, STEPS + 1):
        first, bias, output, output_bias = weights
        hidden = np.maximum(inputs @ first + bias, 0)
        error = (_sigmoid(hidden @ output + output_bias) - target) / len(target)
        back = np.outer(error, output) * (hidden > 0)
        slopes = [inputs.T @ back + DECAY * first, back.sum(axis=0), hidden.T @ error + DECAY * output, error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope**2
            weights[i] = weights[i] - LEARNING_RATE * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return weights[0], weights[1], weights[2], weights[3][0]


def _score(frames: Iterator[pd.DataFrame], model: QualityModel) -> Iterator[pd.DataFrame]:
    hashers = _hashers()
    for frame in frames:
        ids = frame["doc_id"].to_numpy()
        for first, texts in batches(list(frame["text"]), 1 << 20):
            yield pd.DataFrame({"doc_id": ids[first : first + len(texts)], "score": model.scores(texts, hashers)})


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and the probability of good quality of every row; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInPandas(
        lambda frames: _score(frames, shared.value), "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for all documents: word vectors from all texts, the network from a bounded sample outside the held-out quarter."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    sample = training_sample(with_label(docs, labels, "quality"), "quality", FOLDS, FOLD)
    model = QualityModel.fit(list(sample["text"]), sample["quality"].to_numpy(dtype=bool), word_vectors(docs), odds_shift(sample, "quality"))
    return quality_scores(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), FOLDS, FOLD).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
