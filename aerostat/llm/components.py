"""What the operators share: saved steps, removing rows, and connected components by repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostat.session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps only read it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, behind as many underscores as it takes for no column of ``df`` to have it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose ``doc_id`` and ``text_key`` (a hash of the text) aren't in ``dropped``."""
    id_name, key_name = free_name(docs, "dropped_id"), free_name(docs, "dropped_key")
    dropped = dropped.select(F.col("doc_id").alias(id_name), F.col("text_key").alias(key_name)).distinct()
    same = docs["doc_id"].eqNullSafe(F.col(id_name)) & text_key(docs["text"]).eqNullSafe(F.col(key_name))
    return docs.join(dropped, same, "left_anti")


def text_key(text: Column) -> Column:
    return F.xxhash64(text.cast("string"))


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has columns ``a`` and ``b``.  Returns ``node`` and ``root`` for each
    node of a link between two different nodes.  Every round hangs a node's larger
    neighbours, then its smaller ones, on the smallest; chains shorten by a constant
    factor each time, so even long ones take few rounds.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links, seen = saved(links.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                links.select("low", "low").distinct()
            )
        seen = state
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
        smallest = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("low"))
        links = both.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), "low").distinct()
        smallest = links.groupBy("high").agg(F.min("low").alias("root"))
        lower = links.join(smallest, "high").where("low <> root").select(F.col("low").alias("high"), "root")
        links = saved(smallest.union(lower).distinct().toDF("high", "low"))
