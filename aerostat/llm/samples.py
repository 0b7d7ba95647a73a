"""Bounded training samples of labelled documents, and the split that keeps some apart."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_LABEL = 4000  # to learn each value of a label from, about 16 MB of text; all other work covers every row


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the documents of one fold, which no model learns from (null ids are in none)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def sampled(docs: DataFrame, label: str, folds: int, fold: int, rows: int = ROWS_PER_LABEL) -> DataFrame:
    """About ``rows`` texts of each value of ``label``, or all if it has fewer, from outside the held-out fold.

    They are picked by a hash of the id, which they need; ``of_label`` is the number of texts they
    were picked from.  The ids are drawn first, so that no other texts are joined or moved.
    """
    usable = docs.where(~held_out(F.col("doc_id"), folds, fold) & F.col(label).isNotNull() & F.col("text").isNotNull())
    sizes = usable.groupBy(F.col(label).alias("_value")).agg(F.count("*").alias("of_label"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(label)), F.col("of_label"))
    drawn = lambda some: some.join(F.broadcast(sizes), F.col(label) == F.col("_value")).where(draw < rows)
    ids = drawn(usable.select("doc_id", label)).select(F.col("doc_id").alias("_drawn"))
    chosen = drawn(usable.join(F.broadcast(ids), F.col("doc_id") == F.col("_drawn"), "left_semi"))
    return chosen.select("doc_id", F.col("text").cast("string").alias("text"), label, "of_label")


def training_sample(docs: DataFrame, label: str, folds: int, fold: int, rows: int = ROWS_PER_LABEL) -> pd.DataFrame:
    """The texts that ``sampled`` picks, in order of their ids."""
    return sampled(docs, label, folds, fold, rows).toPandas().sort_values("doc_id", ignore_index=True)


def odds_shift(sample: pd.DataFrame, label: str) -> float:
    """What to add to log odds learned from a sample, where a rare label is more frequent than among all texts."""
    picked = sample.groupby(label)["of_label"].agg(["first", "size"])
    return float(np.diff(np.log(picked["first"] / picked["size"]))[0]) if len(picked) == 2 else 0.0


def with_label(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``doc_id``, ``text`` and the ``label`` of each labelled document; of several labels the largest."""
    known = labels.groupBy(F.col("doc_id").alias("_labelled")).agg(F.max(label).alias("_label"))
    joined = docs.select("doc_id", "text").join(known, F.col("doc_id") == F.col("_labelled"))
    return joined.select("doc_id", "text", F.col("_label").alias(label))
