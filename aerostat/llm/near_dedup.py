"""Near-duplicate documents by word shingles, MinHash and tensored banding.

Two small collections of MinHash triples are drawn per document, and every pair of
one from each collection forms the key of a hash table: 72 minimum hashes serve 144
tables of six hashes each.  Texts with a similarity of 0.8 share a table with
probability 0.9996, and unrelated ones hardly ever.  Documents that share a table form families; within a family
the full shingle sets decide which documents are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.llm.components import component_roots, saved, text_key, without_rows
from aerostat.llm.words import WordHasher, batches, mix

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
HALF_KEYS = 12  # in each of the two collections; tables are their pairs
HASHES_PER_HALF = 3
BLOCK_SHINGLES = 1_000_000  # of a family compared in one task, against as many others

_ODD = mix(np.arange(1, 129, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes], hasher: WordHasher, words: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``words`` words as sorted hashes; a shorter text is one run."""
    found = hasher(texts)
    total, counts = len(found.hashes), np.diff(found.firsts)
    place = np.arange(total)
    room = np.repeat(found.firsts[1:], counts) - place
    runs = np.zeros(total, dtype=np.uint64)
    for j in range(words):
        inside = np.flatnonzero(room > j)
        runs[inside] += found.hashes[inside + j] * _ODD[j]
    runs = mix(runs)
    ends = found.firsts[:-1] + np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    return [np.unique(runs[a:b]) for a, b in zip(found.firsts[:-1], ends, strict=True)]


def _signatures(frames: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    hasher = WordHasher()
    count = 2 * HALF_KEYS * HASHES_PER_HALF
    for frame in frames:
        for first, texts in batches(list(frame["text"])):
            sets = shingle_sets(texts, hasher, words)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            halves = np.zeros((len(sets), 2 * HALF_KEYS), dtype=np.uint64)
            digests = np.zeros((len(sets), 2), dtype=np.uint64)
            if len(full):
                flat, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
                lowest = [np.minimum.reduceat(flat * _ODD[-1 - i] ^ _ODD[i], starts) for i in range(count)]
                for k in range(2 * HALF_KEYS):
                    for own in lowest[k::2 * HALF_KEYS]:
                        halves[full, k] = mix(halves[full, k] * _ODD[k] + own)
                digests[full, 0] = np.add.reduceat(mix(flat), starts)
                digests[full, 1] = np.add.reduceat(mix(flat ^ _ODD[0]), starts)
            halves, digests = halves.view(np.int64), digests.view(np.int64)
            yield pd.DataFrame({
                **{name: frame[name].to_numpy()[first : first + len(sets)] for name in ("doc_id", "text_key")}, "n_shingles": sizes, "digest_a": digests[:, 0],
                "digest_b": digests[:, 1], "left": list(halves[:, :HALF_KEYS]), "right": list(halves[:, HALF_KEYS:]),
            })


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it reaches over links of at least ``percent`` similarity.

    Each set in turn is compared with those not yet reached, so large groups of
    copies empty the list at once, and no link between two groups is missed.
    """
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    roots, marked = np.full(len(sets), -1), np.zeros(int(flat.max(initial=0)) + 1, dtype=bool)
    rest, rest_flat = np.arange(len(sets)), flat
    for first in range(len(sets)):
        if roots[first] >= 0:
            continue
        roots[first], queue, fresh = first, [first], True
        while queue:
            if fresh:
                held = roots[rest] < 0
                rest_flat, rest = rest_flat[np.repeat(held, sizes[rest])], rest[held]
                starts = np.cumsum(sizes[rest]) - sizes[rest]
            if not len(rest):
                return np.where(roots < 0, np.arange(len(sets)), roots)
            one = queue.pop()
            own = flat[bounds[one] : bounds[one + 1]]
            marked[own] = True
            common = np.add.reduceat(marked[rest_flat], starts, dtype=np.int64)
            marked[own] = False
            near = rest[100 * common >= percent * (sizes[rest] + len(own) - common)]
            roots[near], fresh = first, len(near) > 0
            queue.extend(near.tolist())
    return roots


def _links(family: pd.DataFrame, words: int, percent: int) -> pd.DataFrame:
    hasher = WordHasher()
    sets = [s for _, texts in batches(list(family["text"])) for s in shingle_sets(texts, hasher, words)]
    nodes = family["node"].to_numpy()
    return pd.DataFrame({"a": nodes, "b": nodes[linked_sets(sets, percent)]})


def _table_keys(signed: DataFrame) -> DataFrame:
    """The table keys of each node, made of those half keys only that another node has too."""
    side = lambda name, first: F.transform(name, lambda half: F.struct(F.lit(first).alias("first"), half.alias("half")))
    halves = signed.select("node", F.inline(F.concat(side("left", True), side("right", False))))
    shared = halves.groupBy("half").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("half")
    half = lambda first: F.collect_set(F.when(F.col("first") == first, F.col("half")))
    pairs = halves.join(shared, "half").groupBy("node").agg(half(True).alias("left"), half(False).alias("right"))
    keys = pairs.select("node", "right", F.explode("left").alias("l")).select("node", "l", F.explode("right").alias("r"))
    return keys.select("node", F.xxhash64("l", "r").alias("key"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are at least ``percent`` % alike.

    Reads ``doc_id`` and ``text``; returns one row per input row with ``doc_id``, ``text_key``
    (a hash of the text), ``n_shingles``, ``component_id`` (the smallest doc_id reachable over
    links, null if none has an id) and ``kept``.  Of each group the text with that id is kept; of
    several such texts that with the smallest key.  Texts without words, null ones included, have
    no shingles and stand alone.  Rows that repeat id and text are kept or not together.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), text_key(F.col("text")).alias("text_key"))
    signed = saved(docs.mapInPandas(
        lambda frames: _signatures(frames, words),
        "doc_id long, text_key long, n_shingles long, digest_a long, digest_b long, left array<long>, right array<long>",
    ))
    digest = ["digest_a", "digest_b"]
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    # Every distinct set is a node, whether its rows have ids or not, and its first row stands for it.
    copies = signed.where("n_shingles > 0").groupBy(*digest).agg(F.min(row).alias("first"))
    copies = saved(copies.withColumn("node", F.monotonically_increasing_id()))
    firsts = signed.join(copies, digest).where(row.eqNullSafe(F.col("first")))
    keys = saved(_table_keys(firsts))
    shared = keys.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last")
    families = component_roots(keys.join(shared, "key").select("a", F.col("node").alias("b")))

    members = firsts.select("node", "n_shingles", *(F.col(f"first.{name}").alias(f"first_{name}") for name in ("doc_id", "text_key"))).dropDuplicates(["node"]).join(
        families.select("node", F.col("root").alias("family")), "node")
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    own, other = F.pmod(F.xxhash64("node"), "blocks"), F.col("other")
    tasks = (
        members.join(blocks, "family")
        .select("node", "first_doc_id", "first_text_key", "family", "blocks", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .where((F.col("blocks") == 1) | (F.col("own") != other))
        .select("node", "first_doc_id", "first_text_key", "family", F.least("own", other).alias("i"), F.greatest("own", other).alias("j"))
    )
    same = (F.col("text_key") == F.col("first_text_key")) & F.col("doc_id").eqNullSafe(F.col("first_doc_id"))
    links = docs.join(tasks, same).select("node", "text", "family", "i", "j").groupBy("family", "i", "j").applyInPandas(
        lambda family: _links(family, words, percent), "a long, b long")
    rooted = copies.join(component_roots(links), "node", "left").select(*digest, "first", F.coalesce("root", "node").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("group_first"))
    found = rooted.join(groups, "root").select(*digest, "group_first")
    grouped = F.col("group_first").isNotNull()
    return signed.join(found, digest, "left").select(
        "doc_id", "text_key", "n_shingles", F.when(grouped, F.col("group_first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        (~grouped | row.eqNullSafe(F.col("group_first"))).alias("kept"))


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One text of each group of ``docs``, all columns as they are; rows that repeat its id and text stay too."""
    return without_rows(docs, near_duplicates(docs, words, percent).where("not kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=4).drop("text_key")
