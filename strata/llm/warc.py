"""Web archives without repeated payloads.

Of all records with the same payload one stays a response; the others become
revisit records that name it. Only short headers are shuffled to find out
which: by payload digest, and then joined to the payloads. The archives are
written anew with fresh headers and can be read back record by record.

Spark's text files do the storing: a record ends in an empty line (two line
ends), so it is one row of a text file with that row end. That works on every
file system that Spark can write, and a lost task is simply written again.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import join_groups, read_table, saved
from strata.session import scratch_path

RECORD_URN = "urn:record:"
RECORDS = ("id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
           "payload binary")
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 text of a payload's SHA-1: 160 bits in 8 pieces of 20, four letters each."""
    digest = F.sha1(payload)
    pieces = [F.conv(F.substring(digest, 5 * k + 1, 5), 16, 10).cast("int") for k in range(8)]
    return F.concat(*[F.substring(F.lit(_BASE32), F.shiftright(p, s).bitwiseAND(F.lit(31)) + 1, F.lit(1))
                      for p in pieces for s in (15, 10, 5, 0)])


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> DataFrame:
    """One response record per page, its payload in UTF-8; a null body is an empty payload."""
    body = F.coalesce(F.col(body_col).cast("binary"), F.lit("").cast("binary"))
    return pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        body.alias("payload"))


def resolve_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Decide which of ``records(id, url, payload)`` are responses and which revisit them.

    Of records with equal payloads of at least ``min_bytes`` the one with the
    largest id is the response (repeated rows of that id all are); the others
    get its id in ``refers_to``. Records without an id are responses only if
    no equal payload has one.
    """
    headers = saved(records.select("id", "url", base32_sha1(F.col("payload")).alias("payload_digest"),
                                   F.octet_length("payload").cast("long").alias("payload_bytes")), "headers")
    long_enough = headers.where(F.col("payload_bytes") >= min_bytes)
    originals = saved(long_enough.groupBy("payload_digest").agg(
        F.max("id").alias("original"), F.count("*").alias("copies")), "originals")
    judged = join_groups(headers, originals, "payload_digest", "copies", "id")
    return judged.select("id", "url", "payload_digest", "payload_bytes",
                         F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to"))


def write_archives(records: DataFrame, resolved: DataFrame, path: str, date: str) -> None:
    """Write WARC 1.1 files to ``path``: responses with their payload, revisits with headers alone.

    ``date`` (such as ``2025-01-01T00:00:00Z``) goes into the fresh headers.
    """
    line = "\r\n"
    known = F.coalesce("id", F.lit(-1 << 63)).alias("_id")  # so that records without an id keep their payload too
    kept = records.select(known, base32_sha1(F.col("payload")).alias("payload_digest"), "payload")
    rows = resolved.withColumn("_id", known).join(
        kept.dropDuplicates(["_id", "payload_digest"]), ["_id", "payload_digest"], "left")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{line}Content-Type: text/html; charset=utf-8{line}Content-Length: "),
                    F.col("payload_bytes"), F.lit(line * 2))
    payload = F.when(revisit | F.col("payload").isNull(), "").otherwise(F.col("payload").cast("string"))
    name = F.concat(F.lit(f"<{RECORD_URN}"), F.coalesce(F.col("id").cast("string"), F.lit("none")), F.lit(">"))
    origin = F.concat(F.lit(f"WARC-Refers-To: <{RECORD_URN}"), F.col("refers_to"),
                      F.lit(f">{line}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{line}"))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    head = F.concat(
        F.lit(f"WARC/1.1{line}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{line}WARC-Record-ID: "), name, F.lit(f"{line}WARC-Date: {date}{line}WARC-Target-URI: "), url,
        F.lit(f"{line}WARC-Payload-Digest: sha1:"), F.col("payload_digest"), F.lit(line), F.when(revisit, origin).otherwise(""),
        F.lit(f"Content-Type: application/http;msgtype=response{line}Content-Length: "),
        F.octet_length(http) + F.octet_length(payload), F.lit(line * 2))
    rows.select(F.concat(head, http, payload)).write.text(path, compression="gzip", lineSep=line * 2)


def _parse(lines: Iterator[bytes]) -> Iterator[tuple]:
    """Records of archive lines (without their CR LF), which come file by file and in order."""

    def fields(end: bytes = b"") -> dict[str, str]:
        found = {}
        for text in lines:
            if text == end:
                return found
            key, _, value = text.partition(b":")
            found[key.strip().lower().decode()] = value.strip().decode("utf-8", "replace")
        raise ValueError("an archive ends inside a header")

    def number(urn: str) -> int | None:
        last = urn.strip("<>").rpartition(":")[2]
        return int(last) if last.lstrip("-").isdigit() else None

    for first in lines:
        if not first.startswith(b"WARC/"):
            if first:
                raise ValueError("an archive record does not start with its version")
            continue
        head = fields()
        size, parts = int(head["content-length"]), []
        while size >= 0:  # a block ends where its length says, and then the line does too
            text = next(lines)
            parts.append(text)
            size -= len(text) + 2
        if size != -2:
            raise ValueError("an archive record is longer than its header says")
        http, _, payload = b"\r\n".join(parts).partition(b"\r\n\r\n")
        revisit = head["warc-type"] == "revisit"
        length = next(int(h.partition(b":")[2]) for h in http.split(b"\r\n") if h.lower().startswith(b"content-length"))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if not revisit and (len(payload) != length or f"sha1:{digest}" != head["warc-payload-digest"]):
            raise ValueError(f"payload of {head['warc-record-id']} does not match its header")
        yield (number(head["warc-record-id"]), head["warc-target-uri"], head["warc-type"],
               number(head["warc-refers-to"]) if revisit else None, head["warc-payload-digest"].partition(":")[2],
               length, None if revisit else payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives that ``write_archives`` wrote; payloads are checked against their digests.

    A compressed file is read by one task, line by line, so memory holds one
    batch of records at a time.
    """
    schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lines():
            for batch in batches:
                yield from (text.as_py() for text in batch.column(0))

        held, size = [], 0
        for record in _parse(lines()):
            held.append(record)
            size += record[5]
            if size > 4_000_000 or len(held) >= 5_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    return spark.read.text(path, lineSep="\r\n").select(F.col("value").cast("binary")).mapInArrow(run, RECORDS)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the ``pages`` table without repeated payloads and list the records read back."""
    records = page_records(read_table(spark, sf_dir, "pages"))
    path = scratch_path(spark, "archives")
    write_archives(records, resolve_revisits(records), path, "2025-01-01T00:00:00Z")
    return read_archives(spark, path).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest",
                                             "record_type", "refers_to", "url")
