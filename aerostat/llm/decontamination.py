"""Finding benchmark passages in training text, with Spark expressions only.

The windows of all benchmark items form a set that is sent to every task once its
size is known to be small; documents are scanned position by position against it.
Hashes of case-folded words find candidates, and the words themselves confirm them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.llm.components import saved, text_key, without_rows

WINDOW_WORDS = 10
MAX_BROADCAST_WINDOWS = 500_000  # about 100 bytes each; a larger set is joined by a shuffle of hashes
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def _hashes(words: Column) -> Column:
    """A hash of each word in lower case: equal words stay equal, whatever stands around them."""
    return F.transform(words, lambda w: F.xxhash64(F.lower(F.replace(w, F.lit("Σ"), F.lit("σ")))))


def _key(position: Column, length: int) -> Column:
    """One hash for the ``length`` word hashes from ``position`` on."""
    return F.xxhash64(*(F.get("hashes", position + (k - 1)) for k in range(length)))


def _passage(words: Column, position: Column, length: Column) -> Column:
    return F.translate(F.array_join(F.slice(words, position, length), " "), UPPER, LOWER)


def _windows(items: DataFrame, size: int) -> DataFrame:
    """Each distinct window of the items, with its length, its key and the items that hold it."""
    words = items.select(F.col("item_id").cast("string").alias("item"), _words(F.col("text").cast("string")).alias("words"))
    words = words.where(F.size("words") > 0).withColumn("hashes", _hashes(F.col("words")))
    words = words.withColumn("length", F.least(F.size("words"), F.lit(size)))
    position = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    windows = words.select("*", position.alias("position")).select(
        "item", "length", F.coalesce(*(F.when(F.col("length") == n, _key(F.col("position"), n)) for n in range(1, size + 1))).alias("key"),
        _passage(F.col("words"), F.col("position"), F.col("length")).alias("passage"))
    return windows.groupBy("length", "key", "passage").agg(F.collect_set("item").alias("items"))


def _covered(spans: Column) -> Column:
    """Number of words inside at least one of the (position, length) spans."""
    start = F.struct(F.lit(0).alias("until"), F.lit(0).alias("covered"))
    step = lambda seen, span: F.struct(
        F.greatest(seen.until, span.position + span.length).alias("until"),
        (seen.covered + F.greatest(F.lit(0), span.position + span.length - F.greatest(seen.until, span.position))).alias("covered"))
    return F.aggregate(F.array_sort(spans), start, step, lambda seen: seen.covered)


def _found_in_words(places: DataFrame, windows: DataFrame) -> DataFrame:
    """Windows found at the given places, whose rows hold the words that must agree."""
    position, length = F.col("position"), F.col("length")
    found = places.join(F.broadcast(windows), "key").where(position + length <= F.size("words") + 1)
    return found.where(_passage(F.col("words"), position, length) == F.col("passage"))


def _found_by_shuffle(keyed: DataFrame, places: DataFrame, windows: DataFrame) -> DataFrame:
    """The same for any number of windows: only hashes are shuffled, and texts with hits read again for their words."""
    hits = places.select("doc_id", "text_key", "position", "key").join(windows.select("key", "length").distinct(), "key")
    hits = hits.groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).agg(
        F.collect_set(F.struct("position", "length", "key")).alias("hits"))
    same = (F.col("text_key") == F.col("hit_key")) & F.col("doc_id").eqNullSafe(F.col("hit_id"))
    with_words = lambda hit: F.struct("doc_id", "text_key", hit.position.alias("position"), hit.length.alias("length"), hit.key.alias("key"),
                                      _passage(F.col("words"), hit.position, hit.length).alias("passage"))
    return keyed.join(hits, same).select(F.inline(F.transform("hits", with_words))).join(windows, ["key", "length", "passage"])


def benchmark_overlap(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, broadcast_windows: int = MAX_BROADCAST_WINDOWS) -> DataFrame:
    """Words of each document that lie in a run of ``size`` words of a benchmark item.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``items``.
    Words are runs of letters, digits and characters beyond ASCII, A-Z in lower case;
    an item with fewer than ``size`` words is one window, one without words none.
    Returns a row per input row: ``doc_id``, ``text_key`` (a hash of the text),
    ``n_words``, ``n_hit``, ``items`` (item ids as sorted strings), ``spans`` (position
    from 1, and length, of every window found).  Null texts have no words.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    windows = saved(_windows(items, size))
    lengths = sorted(row["length"] for row in windows.select("length").distinct().collect())  # at most ``size`` of them
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), _words(F.col("text")).alias("words"))
    position = F.col("position")
    places = (
        keyed.where(F.size("words") > 0).withColumn("hashes", _hashes(F.col("words")))
        .select("*", F.explode(F.sequence(F.lit(1), F.size("words"))).alias("position"))
    )
    if len(lengths) == 1:
        places = places.select("*", _key(position, lengths[0]).alias("key"))
    else:
        places = places.select("*", F.explode(F.array(*(_key(position, n) for n in lengths)).cast("array<bigint>")).alias("key"))
    few = windows.limit(broadcast_windows + 1).count() <= broadcast_windows
    found = _found_in_words(places, windows) if few else _found_by_shuffle(keyed, places, windows)
    hits = found.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("position", "length")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    ).toDF("hit_id", "hit_key", "spans", "items")
    counted = keyed.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
    same = F.col("text_key").eqNullSafe(F.col("hit_key")) & F.col("doc_id").eqNullSafe(F.col("hit_id"))
    none = lambda name, kind: F.coalesce(F.col(name), F.array().cast(kind)).alias(name)
    return counted.join(hits, same, "left").select(
        "doc_id", "text_key", "n_words", F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        none("items", "array<string>"), none("spans", "array<struct<position:int,length:int>>"))


def without_benchmark_text(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that share no window with an item."""
    return without_rows(docs, benchmark_overlap(docs, items, size).where("n_hit > 0"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text every document holds, and a digest of the items concerned."""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_overlap(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
