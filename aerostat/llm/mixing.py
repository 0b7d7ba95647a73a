"""Mixing sources to target weights by repeating and drawing whole documents.

Each source's words and its weight give a repetition rate.  A document appears
floor(rate) times, and once more with a probability equal to the fraction, drawn
from a hash of its id, so reruns and retried tasks give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostat.llm.components import free_name, saved

WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in order of their names, repeating
MAX_REPEATS = 3
SEEDS = 64
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``: the words to take from each.

    The targets share the total size by weight.  None exceeds ``max_repeats`` times
    its source; what lies above goes to the others, again by weight.  Filling sources
    in the order in which they reach their limit gives that result in one pass over
    this small table (a row for each source).
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    limit = F.col("source_size") * float(max_repeats)
    table = sources.withColumn("weight", weight).withColumn("limit", limit).withColumn("full_at", F.col("limit") / F.col("weight"))
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    table = table.withColumn("level", left / F.sum("weight").over(after))
    level = F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(Window.partitionBy())
    target = F.least("limit", F.coalesce(level * F.col("weight"), "limit"))
    return table.select("source", F.col("source_size"), target.alias("target"))


def _copies(rate: Column, doc_id: Column, seed: Column) -> Column:
    draw = F.pmod(F.xxhash64(doc_id, seed), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def source_rates(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source its size, target, repetition rate and the seed of its draws.

    ``sizes`` has ``doc_id``, ``source`` and ``size``.  Long documents make single draws
    uneven, so each source uses that of ``SEEDS`` seeds whose total comes nearest its target.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = saved(source_targets(totals, weights, max_repeats).withColumn("rate", rate))
    named = rates.select(F.col("source").alias("_source"), "rate", "target")
    draws = sizes.join(named, sizes["source"].eqNullSafe(F.col("_source"))).withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(SEEDS - 1))))
    taken = draws.groupBy("_source", "target", "seed").agg(
        F.sum(F.col("size") * _copies(F.col("rate"), F.col("doc_id"), F.col("seed"))).alias("taken"))
    best = taken.groupBy("_source").agg(F.min(F.struct(F.abs(F.col("taken") - F.col("target")), "seed")).alias("best"))
    return saved(rates.join(best, rates["source"].eqNullSafe(F.col("_source"))).select(
        "source", "source_size", "target", "rate", F.col("best.seed").alias("seed")))


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words (none in a null text)."""
    return docs.select("doc_id", F.col("source").cast("string").alias("source"),
                       F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with its ``copy`` number from 1.

    Reads ``doc_id``, ``text`` and ``source``; other columns pass through, and if ``copy`` is one of them
    the number's name begins with an underscore.  Rows without a source form a source of their own, in the
    last place.  Sources without words give nothing.
    """
    rates = source_rates(saved(sized(docs)), weights, max_repeats)
    source, rate, seed = (free_name(docs, f"mix_{name}") for name in ("source", "rate", "seed"))
    rates = rates.select(F.col("source").alias(source), F.col("rate").alias(rate), F.col("seed").alias(seed))
    joined = docs.join(rates, docs["source"].cast("string").eqNullSafe(F.col(source)))
    copies = F.sequence(F.lit(1), _copies(F.col(rate), docs["doc_id"], F.col(seed)).cast("int"), F.lit(1))
    taken = joined.where(_copies(F.col(rate), docs["doc_id"], F.col(seed)) > 0)
    return taken.select(*(docs[name] for name in docs.columns), F.explode(copies).alias(free_name(docs, "copy")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, beside its source's size and target."""
    sizes = saved(sized(spark.read.parquet(f"{folder}/documents.parquet")))
    rates = source_rates(sizes).withColumnRenamed("source", "_source")
    return sizes.join(rates, sizes["source"].eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * _copies(F.col("rate"), F.col("doc_id"), F.col("seed"))).alias("taken"))
