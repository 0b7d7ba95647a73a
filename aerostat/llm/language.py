"""Language identification of whole and mixed-language texts.

A word's script narrows the candidate languages; its letter triples score them.  The
best sequence of languages, where each switch has a price, labels the words of a text,
and the language with the most letters names it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.llm.samples import held_out
from aerostat.llm.words import BATCH_BYTES, WordHasher, Words, batches

FOLDS, FOLD = 3, 1
TRIPLES = 1 << 15
SWITCH_PRICE = 8.0
LEAST_SCRIPT_SHARE = 0.001
UNKNOWN = "und"
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


def _scripts() -> np.ndarray:
    """A script for every leading UTF-8 byte, by the Unicode blocks that it begins."""
    script = np.zeros(256, dtype=np.uint8)  # ASCII and continuation bytes: Latin
    for number, (first, last) in enumerate([
        (0xC3, 0xCC),  # Latin with marks
        (0xCD, 0xCF),  # Greek
        (0xD0, 0xD4),  # Cyrillic
        (0xD5, 0xD7),  # Armenian, Hebrew
        (0xD8, 0xDF),  # Arabic and its neighbours
        (0xE0, 0xE1),  # Indic, Thai, Georgian, Ethiopic
        (0xE3, 0xE9),  # Kana and Han
        (0xEA, 0xED),  # Hangul
    ]):
        script[first : last + 1] = number
    return script


SCRIPTS = _scripts()
N_SCRIPTS = int(SCRIPTS.max()) + 1


def _triples(words: Words) -> np.ndarray:
    """A bucket for the three bytes up to each byte; A-Z count as a-z, all else between words as one."""
    folded = np.where((words.data >= 65) & (words.data <= 90), words.data + 32, words.data).astype(np.uint32)
    folded[(words.data < 128) & ~((folded >= 97) & (folded <= 122))] = 32
    codes = folded * np.uint32(0x9E3779B1)
    codes[1:] += folded[:-1] * np.uint32(0x85EBCA77)
    codes[2:] += folded[:-2] * np.uint32(0xC2B2AE3D)
    return (codes ^ (codes >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17)


def _language_counts(frames: Iterable[pd.DataFrame]) -> dict[str, np.ndarray]:
    """For each language how many triples fall into each bucket, and behind them how many words use each script."""
    hasher, tables = WordHasher(NOT_LETTERS), {}
    for frame in frames:
        for language, own in frame.groupby("lang")["text"]:
            table = tables.setdefault(str(language), np.zeros(TRIPLES + N_SCRIPTS, dtype=np.int64))
            for _, texts in batches(list(own)):
                words = hasher(texts)
                table[:TRIPLES] += np.bincount(_triples(words), minlength=TRIPLES)
                table[TRIPLES:] += np.bincount(_word_scripts(words), minlength=N_SCRIPTS)
    return tables


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for language, table in _language_counts(frames).items():
        seen = np.flatnonzero(table)
        yield pd.DataFrame({"lang": language, "bucket": seen, "times": table[seen]})


def learn_languages(docs: DataFrame) -> LanguageModel:
    """A model of every language in ``lang``, from the letters of all texts that have one; only counts reach the driver."""
    labelled = docs.selectExpr("cast(lang as string) lang", "cast(text as string) text").where("lang is not null and text is not null")
    counts = labelled.mapInPandas(_count, "lang string, bucket int, times long").groupBy("lang", "bucket").agg(F.sum("times").alias("times"))
    tables: dict[str, np.ndarray] = {}
    for language, own in counts.toPandas().groupby("lang"):  # at most a row for each language and bucket
        tables[str(language)] = np.zeros(TRIPLES + N_SCRIPTS)
        tables[str(language)][own["bucket"].to_numpy(dtype=np.int64)] = own["times"]
    return LanguageModel.from_counts(tables)


@dataclass
class LanguageModel:
    names: list[str]
    weights: np.ndarray  # log probability of a triple, by bucket and language
    scripts: np.ndarray  # whether a language uses a script

    @classmethod
    def fit(cls, texts: list[str], languages: list[str]) -> LanguageModel:
        return cls.from_counts(_language_counts([pd.DataFrame({"text": texts, "lang": languages})]))

    @classmethod
    def from_counts(cls, tables: dict[str, np.ndarray]) -> LanguageModel:
        """From each language's number of triples by bucket, and of words by script behind those."""
        names = sorted(tables)
        counts = np.stack([tables[name] for name in names] or [np.zeros(TRIPLES + N_SCRIPTS)], axis=1)[:, : len(names)]
        triples, scripts = counts[:TRIPLES] + 0.1, counts[TRIPLES:]
        used = scripts >= LEAST_SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
        return cls(names, np.log(triples / triples.sum(axis=0)).astype(np.float32), used)

    def word_scores(self, texts: list[bytes], hasher: WordHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of each word by language, words' lengths in bytes, and words per text."""
        words = hasher(texts)
        if not len(words.starts):
            return np.zeros((0, len(self.names)), np.float32), np.zeros(0, np.int64), np.diff(words.firsts)
        edges = np.stack([words.starts, words.ends + 1], axis=1).ravel()  # the byte after a word closes its last triple
        edges[1::2] = np.minimum(edges[1::2], len(words.data) - 1)
        scores = np.add.reduceat(self.weights[_triples(words)], edges, axis=0)[::2]
        allowed = self.scripts[_word_scripts(words)]
        scores[~allowed & allowed.any(axis=1, keepdims=True)] -= 1000.0
        return scores, words.ends - words.starts, np.diff(words.firsts)

    def labels(self, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Language of each word on the best path through its text; all texts advance together."""
        order = np.argsort(-counts, kind="stable")
        firsts = (np.cumsum(counts) - counts)[order]
        left = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")  # texts with a word at each step
        came_from = np.zeros(scores.shape, dtype=np.min_scalar_type(scores.shape[1]))
        best, own = np.zeros((len(counts), scores.shape[1]), dtype=np.float64), np.arange(scores.shape[1])
        for step, active in enumerate(left):
            now, at = best[:active], firsts[:active] + step
            top = now.argmax(axis=1)
            switched = now[np.arange(active), top] - SWITCH_PRICE
            came_from[at] = np.where(switched[:, None] > now, top[:, None], own)
            best[:active] = np.maximum(now, switched[:, None]) + scores[at]
        label, chosen = best.argmax(axis=1), np.zeros(len(scores), dtype=np.int64)
        for step in range(len(left) - 1, -1, -1):
            active = left[step]
            at = firsts[:active] + step
            chosen[at] = label[:active]
            label[:active] = came_from[at, label[:active]]
        return chosen


def _word_scripts(words: Words) -> np.ndarray:
    if not len(words.starts):
        return np.zeros(0, dtype=np.uint8)
    edges = np.stack([words.starts, words.ends], axis=1).ravel()
    return np.maximum.reduceat(SCRIPTS[words.data], edges)[::2]


def _predict(frames: Iterator[pd.DataFrame], model: LanguageModel) -> Iterator[pd.DataFrame]:
    hasher = WordHasher(NOT_LETTERS)
    for frame in frames:
        ids = frame["doc_id"].to_numpy()
        for first, texts in batches(list(frame["text"]), 4 * BATCH_BYTES):
            parts = [model.word_scores(few, hasher) for _, few in _regroup(texts)]
            scores, lengths, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
            chosen, owner = model.labels(scores, counts), np.repeat(np.arange(len(texts)), counts)
            letters = np.bincount(owner * len(model.names) + chosen, lengths, len(texts) * len(model.names)).reshape(len(texts), -1)
            starts = np.flatnonzero(np.diff(owner * len(model.names) + chosen, prepend=-1))
            spans = np.split(np.stack([starts - (np.cumsum(counts) - counts)[owner[starts]], chosen[starts]], axis=1), np.searchsorted(owner[starts], np.arange(1, len(texts))))
            named = [letters[i].any() and (_has_ascii_letter(t) or any(map(str.isalpha, t.decode()))) for i, t in enumerate(texts)]
            top = letters.argmax(axis=1)
            yield pd.DataFrame({
                "doc_id": ids[first : first + len(texts)],
                "language": [model.names[k] if known else UNKNOWN for k, known in zip(top, named, strict=True)],
                "score": np.where(named, letters.max(axis=1) / np.maximum(letters.sum(axis=1), 1), 0.0),
                "spans": [[(int(at), model.names[k]) for at, k in own] if known else [] for own, known in zip(spans, named, strict=True)],
            })


def _regroup(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    held, total, first = [], 0, 0
    for i, text in enumerate(texts):
        held.append(text)
        total += len(text)
        if total >= BATCH_BYTES // 2 or i == len(texts) - 1:
            yield first, held
            held, total, first = [], 0, i + 1


def _has_ascii_letter(text: bytes) -> bool:
    return text[:200].upper() != text[:200].lower()


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``language``, ``score`` and ``spans`` of every row.

    ``score`` is the share of the letters in that language; a span is the number of its first
    word and its language.  A text without letters, or null, is ``und`` with a score of 0; so are all
    texts if the model knows no language.
    """
    if not model.names:
        return docs.selectExpr("cast(doc_id as long) doc_id", f"'{UNKNOWN}' language", "0D score",
                               "cast(array() as array<struct<word: long, language: string>>) spans")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInPandas(
        lambda frames: _predict(frames, shared.value),
        "doc_id long, language string, score double, spans array<struct<word: long, language: string>>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from labelled ones outside the held-out third."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"), FOLDS, FOLD)))
    return predict_languages(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), FOLDS, FOLD).alias("held_out"), F.col("language").alias("lang_pred"), "score")
