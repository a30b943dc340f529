"""WARC archives without repeated payloads.

Headers alone are shuffled by payload digest to find the first page of each payload. That
page is written as a response; every other page with the payload becomes a revisit record,
which has fresh headers, names the response and carries no payload. Reading an archive back
joins revisits to their responses again.

Archives are written by Spark's text writer, so they can lie in any storage that Spark
reaches: a record is one value, and the two line ends that close it are the separator.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastelake.sources.lake import Workspace

#: Payloads of fewer bytes are stored with every page that has them.
MIN_REVISIT_BYTES = 0
#: An archive is read as one value. So it has at most this many records, and fewer if the largest
#: of them would together take more than ``ARCHIVE_BYTES``.
RECORDS_PER_ARCHIVE, ARCHIVE_BYTES = 2000, 1 << 30

_END = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in base32: 160 bits as 32 digits of 5 bits."""
    digest = F.sha1(text.cast("binary"))
    digits = [F.lpad(F.conv(F.substring(digest, start, length), 16, 32), length * 4 // 5, "0")
              for start, length in ((1, 15), (16, 15), (31, 10))]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def plan_revisits(headers: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """(digest, first): the least id of each payload of at least ``min_bytes`` bytes, from
    headers (id, digest, bytes)."""
    return headers.where(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.min("id").alias("first"))


def _record(date: str) -> Column:
    """The text of one record, but for the line ends that close it."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(_END * 2))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    line = lambda label, value: F.concat(F.lit(f"{label}: "), value, F.lit(_END))
    return F.concat(
        F.lit("WARC/1.0" + _END), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.col("id"))), line("WARC-Date", F.lit(date)),
        # White space and control characters would break the header.
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("uri", F.lit("")), r"[\x00-\x20\x7F]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(_PROFILE)), line("WARC-Refers-To", name(F.col("refers_to"))))).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))).cast("string")),
        F.lit(_END), http, F.when(revisit, "").otherwise(F.col("payload")))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html",
                   min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write gzipped archives with one record for each row of ``pages`` to a new folder.

    Of equal payloads the row with the least id is the response; rows that repeat that id
    and payload are responses too. A null payload is empty, a null id comes after all others
    and is written as an empty name. Other columns are ignored."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("uri"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload")) \
        .withColumns({"digest": base32_sha1(F.col("payload")), "bytes": F.octet_length("payload").cast("bigint")})
    # Written first, so that Spark can split the join where very many pages are equal.
    first = Workspace(pages.sparkSession, "warc").save(plan_revisits(rows.select("id", "digest", "bytes"), min_bytes), "first")
    largest = rows.agg(F.max("bytes")).first()[0] or 1
    per_archive = max(1, min(RECORDS_PER_ARCHIVE, ARCHIVE_BYTES // max(largest, 1)))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (rows.join(first, "digest", "left")
     .withColumn("refers_to", F.when((F.col("bytes") >= min_bytes) & ~F.col("id").eqNullSafe(F.col("first")), F.col("first")))
     .select(_record(date).alias("value"))
     .write.option("lineSep", _END * 2).option("compression", "gzip").option("maxRecordsPerFile", per_archive)
     .text(path))


def records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers, with names in lower case, and the block of each record of an archive."""
    while line := archive.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers["content-length"])
        block = archive.read(length)
        if len(block) < length:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        yield headers, block


_READ = pa.schema([("id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
                   ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _reader(with_payload: bool):
    name = lambda text: text[len("<urn:page:"):-1] if text else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for headers, block in records(gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer()))):
                    payload, revisit = block.partition(b"\r\n\r\n")[2], headers["warc-type"] == "revisit"
                    # A response's digest and size are those of what was read, not what its header claims.
                    digest = (headers["warc-payload-digest"].removeprefix("sha1:") if revisit
                              else base64.b32encode(hashlib.sha1(payload).digest()).decode())
                    rows.append((name(headers["warc-record-id"]), headers["warc-type"], headers["warc-target-uri"],
                                 name(headers.get("warc-refers-to")), digest, None if revisit else len(payload),
                                 payload if with_payload and not revisit else None))
                for i in range(0, len(rows), 500):
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[i:i + 500]), _READ)], schema=_READ)
    return read


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row for each record of the archives in a folder: id, record_type, uri, refers_to,
    payload_digest, payload_bytes, payload. Revisits have no payload and no size yet."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
            .mapInArrow(_reader(with_payload), "id string, record_type string, uri string, refers_to string, "
                                               "payload_digest string, payload_bytes bigint, payload binary"))


def resolve_revisits(found: DataFrame) -> DataFrame:
    """Records as ``read_archives`` returns them, with the size and payload of each revisit
    taken from the response that it names."""
    work = Workspace(found.sparkSession, "revisits")
    found = work.save(found, "records")
    # Pages may share an id, so the digest tells which of them is meant.
    originals = work.save(found.where("record_type = 'response'").dropDuplicates(["id", "payload_digest"]).select(
        F.col("id").alias("_id"), F.col("payload_digest").alias("_digest"), F.col("payload_bytes").alias("_bytes"),
        F.col("payload").alias("_payload")), "responses")
    named = (F.col("refers_to") == F.col("_id")) & (F.col("payload_digest") == F.col("_digest"))
    revisits = (found.where("record_type = 'revisit'").join(originals, named, "left")
                .withColumns({"payload_bytes": F.col("_bytes"), "payload": F.col("_payload")}).select(*found.columns))
    return found.where("record_type <> 'revisit'").unionByName(revisits)
