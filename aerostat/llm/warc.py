"""Web pages as deduplicated WARC archives.

Of pages with the same payload, one is written in full; the others become revisit
records that refer to it.  Only headers are grouped by payload, so copies of one page
never meet in one task.  Records are written by Spark's text writer, whose line end
is the blank line that closes a record, and read back by their stated lengths.  Archives
are not compressed, so that any tool can read one record by its offset.
"""

from __future__ import annotations

import hashlib
import io
import math
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.llm.components import saved
from aerostat.session import checkpoint_dir

LEAST_SHARED_BYTES = 1000
FILE_BYTES = 64 * 2**20  # of payload in an archive on average; a reader holds one archive in memory
RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string"


def payload_headers(pages: DataFrame) -> DataFrame:
    """``page_id``, ``payload_digest`` (SHA-1) and ``payload_bytes`` of every page, without its text."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.sha1(payload).alias("payload_digest"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"))


def resolve_revisits(headers: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """For each payload that several records share, the page that keeps it: the largest ``page_id``."""
    large = headers.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
    return large.agg(F.max("page_id").alias("original"), F.count("*").alias("records")).where("records > 1").drop("records")


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field without a value is left out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields))


def write_archives(pages: DataFrame, path: str, least_bytes: int = LEAST_SHARED_BYTES, file_bytes: int = FILE_BYTES) -> None:
    """Write a record for every row of ``pages`` into WARC files of about ``file_bytes`` in the new folder ``path``.

    Reads ``page_id``, ``url`` and ``html``; a null html is an empty payload.  Payloads of at
    least ``least_bytes`` are stored once.  Rows that repeat the page_id of the stored record
    are stored as well.
    """
    headers = saved(payload_headers(pages))
    copies = headers.join(resolve_revisits(headers, least_bytes), "payload_digest").where(~F.col("original").eqNullSafe(F.col("page_id")))
    page = F.concat_ws(" ", "page_id", "payload_digest").alias("page")  # a page without an id has its digest alone
    copies = copies.where("original is not null").select(page, "original").distinct()
    # One archive for each shuffle partition, cut into volumes where those are larger.  Partitions are set
    # explicitly, since Spark would otherwise join them by their compressed size.
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    volumes = math.ceil((headers.agg(F.sum("payload_bytes")).first()[0] or 0) / file_bytes / tasks)
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("payload_digest")).select("page_id", "url", "payload", page)
    rows = rows.repartition(tasks, "page").join(copies.repartition(tasks, "page").hint("merge"), "page", "left")
    revisit, digest = F.col("original").isNotNull(), F.substring_index("page", " ", -1)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload"), F.lit("\r\n\r\n"))
    rows = rows.select("*", revisit.alias("revisit"), F.when(revisit, http).otherwise(F.concat(http, "payload")).alias("block"))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.col(column), F.lit(">"))
    header = _lines(
        ("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        ("WARC-Record-ID", F.coalesce(name("page_id"), F.lit("<urn:page:>"))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        ("WARC-Refers-To", F.when(F.col("revisit"), name("original"))),
        ("WARC-Profile", F.when(F.col("revisit"), PROFILE)),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("block").cast("string")),
    )
    record = F.concat(F.lit("WARC/1.1\r\n"), header, F.lit("\r\n"), F.col("block"))
    volume = F.pmod(F.xxhash64("page"), F.lit(volumes)) if volumes > 1 else F.lit(0)
    rows.select(record.alias("value"), volume.alias("volume")).write.partitionBy("volume").option("lineSep", RECORD_END).text(path)


def _header_lines(archive: BinaryIO) -> list[str]:
    """Lines up to the next blank one; none at the end of the archive."""
    lines = []
    while line := archive.readline():
        if line == b"\r\n":
            return lines
        lines.append(line.decode().removesuffix("\r\n"))
    if lines:
        raise ValueError("the archive ends inside a header")
    return lines


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record, one record in memory at a time."""
    fields = lambda lines: dict(line.split(": ", 1) for line in lines)
    while lines := _header_lines(archive):
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record where one should begin: {lines[0][:80]!r}")
        header = fields(lines[1:])
        length = int(header["Content-Length"])
        block = archive.read(length)
        if len(block) < length or archive.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError(f"record {header['WARC-Record-ID']} does not end where it should")
        http, payload = block.split(b"\r\n\r\n", 1)
        yield header, fields(http.decode().split("\r\n")[1:]), payload


def _read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    page = lambda name: int(found[0]) if (found := re.findall(r"-?\d+", name or "")) else None
    for frame in frames:
        for content in frame["content"]:
            rows = []
            for header, http, payload in parse_records(io.BytesIO(content)):
                full = header["WARC-Type"] == "response"
                digest = hashlib.sha1(payload).hexdigest() if full else header["WARC-Payload-Digest"].removeprefix("sha1:")
                size = len(payload) if full else int(http["Content-Length"])
                rows.append((page(header["WARC-Record-ID"]), header["WARC-Type"], page(header.get("WARC-Refers-To")), size, digest))
            columns = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]
            yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row per record of the archives in ``path``; the digests of full payloads are computed anew."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInPandas(_read, RECORD)


def deduplicated_page_archives(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Archive all pages, then list the records as read back, revisits checked against their originals."""
    path = output or f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    records = saved(read_archives(spark, path))
    originals = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("bytes")).distinct()
    found = records.join(originals, ["refers_to", "payload_digest"], "left")  # one page may hold several texts
    return found.select("page_id", F.coalesce("bytes", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
