"""Exact duplicates through an index of live digests behind a cuckoo filter.

The filter answers most look-ups of new texts without touching the stored digests; a
hit is checked against the digests kept in that bucket.  Digests can be taken out again,
and a filter that runs full is rebuilt at twice the size from the stored digests.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.llm.components import free_name, saved

WHITE_SPACE = " \t\n\x0b\x0c\r"
SLOTS = 4  # fingerprints in a bucket
MAX_MOVES = 200
ENTRY = "digest string, keep_id long, keep_length long, group_size long"


class CuckooFilter:
    """16-bit fingerprints, each in one of two buckets of four."""

    def __init__(self, buckets: int = 1024):
        self.mask = buckets - 1
        self.slots = array("H", bytes(2 * SLOTS * buckets))

    def _places(self, key: int) -> tuple[int, int, int]:
        mark = (key & 0xFFFF) or 1
        first = (key >> 16) & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def __contains__(self, key: int) -> bool:
        mark, a, b = self._places(key)
        return mark in self.slots[SLOTS * a : SLOTS * a + SLOTS] or mark in self.slots[SLOTS * b : SLOTS * b + SLOTS]

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        for i in range(SLOTS * bucket, SLOTS * bucket + SLOTS):
            if self.slots[i] == old:
                self.slots[i] = new
                return True
        return False

    def insert(self, key: int) -> bool:
        """False when the filter is full; one fingerprint is then lost, and it must be rebuilt."""
        mark, a, b = self._places(key)
        if self._replace(a, 0, mark) or self._replace(b, 0, mark):
            return True
        for move in range(MAX_MOVES):
            i = SLOTS * b + move % SLOTS
            mark, self.slots[i] = self.slots[i], mark
            b = self._other(b, mark)
            if self._replace(b, 0, mark):
                return True
        return False

    def delete(self, key: int) -> bool:
        mark, a, b = self._places(key)
        return self._replace(a, mark, 0) or self._replace(b, mark, 0)


class LiveDigests:
    """Digests with the document that stands for each and the number of its copies."""

    def __init__(self, buckets: int = 1024):
        self.filter = CuckooFilter(buckets)
        self.content: dict[int, dict[str, tuple]] = {}  # by the digest's leading bits

    def _key(self, digest: str) -> int:
        return int(digest[:16], 16)

    def _resize(self) -> None:
        buckets, full = self.filter.mask + 1, True
        while full:
            buckets *= 2
            self.filter = CuckooFilter(buckets)
            full = not all(self.filter.insert(self._key(d)) for held in self.content.values() for d in held)

    def add(self, digest: str, keep_id: int | None, length: int, count: int) -> None:
        """Count copies of a text; the longest original, then the smallest id, stands for them."""
        key = self._key(digest)
        bucket = self.content.setdefault(key >> 40, {})
        rank = (-length, keep_id is None, keep_id or 0)
        if key in self.filter and digest in bucket:
            held = bucket[digest]
            bucket[digest] = (min(held[0], rank), held[1] + count)
            return
        bucket[digest] = (rank, count)
        if not self.filter.insert(key):
            self._resize()

    def remove(self, digest: str) -> bool:
        key = self._key(digest)
        bucket = self.content.get(key >> 40, {})
        if key not in self.filter or digest not in bucket:
            return False
        del bucket[digest]
        return self.filter.delete(key)

    def entries(self) -> Iterator[tuple]:
        for bucket in self.content.values():
            for digest, ((length, missing, keep_id), count) in bucket.items():
                yield digest, None if missing else keep_id, -length, count


def _index(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One index for a partition; rows without a count take their digest out."""
    live = LiveDigests()
    for frame in frames:
        columns = (frame[c].astype(object).where(frame[c].notna(), None) for c in ("digest", "keep_id", "keep_length", "group_size"))
        for digest, keep_id, length, count in zip(*columns, strict=True):
            if count is None:
                live.remove(digest)
            else:
                live.add(digest, keep_id if keep_id is None else int(keep_id), int(length), int(count))
    rows = list(live.entries())
    for i in range(0, len(rows), 10_000):
        yield pd.DataFrame(rows[i : i + 10_000], columns=["digest", "keep_id", "keep_length", "group_size"]).astype({"keep_id": "Int64"})


def bare_text(text: Column) -> Column:
    """The text without white space; nothing if it is null."""
    bare = F.coalesce(text.cast("string"), F.lit(""))
    for character in WHITE_SPACE:
        bare = F.replace(bare, F.lit(character), F.lit(""))
    return bare


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, the SHA-256 of the text without white space, and the length of the text itself."""
    length = F.coalesce(F.length(F.col("text").cast("string")), F.lit(0)).cast("long")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(bare_text(F.col("text")), 256).alias("digest"), length.alias("length"))


def live_digests(digests: DataFrame, live: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """The index as a table: a row per distinct digest with ``keep_id``, ``keep_length`` and ``group_size``.

    ``digests`` (from ``text_digests``) are added to those of ``live``, an earlier result,
    after the digests in ``removed`` have been taken out.  Each task first combines the
    copies among its own rows, so that a text with very many copies arrives as a few rows.
    """
    added = digests.select("digest", F.col("doc_id").alias("keep_id"), F.col("length").alias("keep_length"), F.lit(1).cast("long").alias("group_size"))
    rows = added.mapInPandas(_index, ENTRY).withColumn("step", F.lit(2))
    if live is not None:
        rows = rows.unionByName(live.select("digest", "keep_id", "keep_length", "group_size", F.lit(0).alias("step")))
    if removed is not None:
        rows = rows.unionByName(removed.select("digest", F.lit(1).alias("step")), allowMissingColumns=True)
    rows = rows.repartition("digest")
    if live is not None or removed is not None:
        rows = rows.sortWithinPartitions("step")
    return rows.mapInPandas(_index, ENTRY)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents whose texts are equal but for white space.

    Reads ``doc_id`` and ``text``; a null text counts as empty.  Returns a row per input row:
    ``doc_id``, ``keep_id`` (the document that stays: the longest original text, then the
    smallest id), ``group_size``, ``kept`` and ``text_sha256``.
    """
    digests = saved(text_digests(docs))
    index = live_digests(digests).select("digest", "keep_id", "group_size")
    return digests.join(index, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of ``docs``, all columns as they are; a repeated row stays once."""
    found = saved(exact_duplicates(docs))
    id_name, digest_name = free_name(docs, "copy_id"), free_name(docs, "copy_digest")
    copies = found.where("not kept").select(F.col("doc_id").alias(id_name), F.col("text_sha256").alias(digest_name)).distinct()
    digest = F.sha2(bare_text(docs["text"]), 256)
    rest = docs.join(copies, docs["doc_id"].eqNullSafe(F.col(id_name)) & (digest == F.col(digest_name)), "left_anti")
    if found.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1").isEmpty():
        return rest
    return rest.withColumn(digest_name, F.sha2(bare_text(F.col("text")), 256)).dropDuplicates(["doc_id", digest_name]).drop(digest_name)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
