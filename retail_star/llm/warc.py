"""Write web pages as WARC archives and read archives back into whole payloads.

Long records are split into segments: continuation records that name the first
segment's id and may lie in any archive.  Reading groups segments by that id,
puts them in order, checks the total length and removes the chunked transfer
framing of HTTP.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1"
END = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("record_id string, record_type string, uri string, refers_to string, payload_digest string, "
                 "origin_id string, segment int, total_length long, block binary")
#: Field of RECORD_SCHEMA by WARC header, lower case.
FIELDS = {"warc-record-id": "record_id", "warc-type": "record_type", "warc-target-uri": "uri",
          "warc-refers-to": "refers_to", "warc-payload-digest": "payload_digest",
          "warc-segment-origin-id": "origin_id", "warc-segment-number": "segment",
          "warc-segment-total-length": "total_length"}


def chunked(payload: bytes, size: int = 8192) -> bytes:
    """HTTP chunked transfer coding."""
    parts = [b"%x\r\n%b\r\n" % (len(part := payload[i:i + size]), part) for i in range(0, len(payload), size)]
    return b"".join(parts) + b"0" + END


def dechunked(body: bytes) -> bytes:
    """The payload inside chunked framing; chunk extensions and trailers are ignored."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One record without the blank lines that end it; empty headers are left out."""
    lines = [f"{name}: {quote(str(value), safe=''':/?#[]@!$&'()*+,;=%-._~ <>''')}\r\n"
             for name, value in headers.items() if value is not None]
    return b"%b\r\n%bContent-Length: %d%b%b" % (VERSION, "".join(lines).encode(), len(block), END, block)


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 32 << 10,
                   records_per_file: int = 100_000, captured_at: dt.datetime | None = None) -> None:
    """Write ``pages`` (``record_id``, ``uri``, ``digest``, ``refers_to``, ``payload``) as gzipped archives.

    A page with ``refers_to`` becomes a revisit record without a body; all others
    are response records.  Null payloads count as empty.  Records end in blank
    lines, which Spark's text writer puts between them.  All are dated
    ``captured_at`` (UTC), or else the time of the call.
    """
    date = (captured_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in range(len(batch)):
                own, uri, digest, earlier, payload = (column[row].as_py() for column in batch.columns)
                kind = "revisit" if earlier is not None else "response"
                head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked" + END
                block = head if earlier is not None else head + chunked(payload or b"")
                pieces = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
                several = len(pieces) > 1
                out.append(record({
                    "WARC-Type": kind, "WARC-Record-ID": f"<{own}>", "WARC-Date": date, "WARC-Target-URI": uri,
                    "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http;msgtype=response",
                    "WARC-Profile": SAME_PAYLOAD if earlier is not None else None,
                    "WARC-Refers-To": f"<{earlier}>" if earlier is not None else None,
                    "WARC-Segment-Number": 1 if several else None}, pieces[0]))
                for number, piece in enumerate(pieces[1:], 2):
                    out.append(record({
                        "WARC-Type": "continuation", "WARC-Record-ID": f"<{own}/{number}>", "WARC-Date": date,
                        "WARC-Segment-Origin-ID": f"<{own}>", "WARC-Segment-Number": number,
                        "WARC-Segment-Total-Length": len(block) if number == len(pieces) else None}, piece))
            yield pa.record_batch([pa.array(out, pa.binary())], names=["record"])

    (pages.select("record_id", "uri", "digest", "refers_to", "payload").mapInArrow(records, "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", END.decode()).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def unzipped(data: bytes) -> bytes:
    """All gzip members of an archive, or the archive itself if it is not compressed."""
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts) or data


def split_records(archive: bytes) -> Iterator[dict]:
    """The records of an archive as rows of RECORD_SCHEMA."""
    at = archive.find(VERSION[:5])
    while at >= 0:
        body = archive.index(END, at) + 4
        row = dict.fromkeys(name.split()[0] for name in RECORD_SCHEMA.split(", "))
        length = 0
        for line in archive[at:body].decode("utf-8", "replace").split("\r\n")[1:]:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            if name == "content-length":
                length = int(value)
            elif name in FIELDS:
                row[FIELDS[name]] = int(value) if name.startswith("warc-segment-") and value.isdigit() \
                    else value.strip("<>")
        row["block"] = archive[body:body + length]
        yield row
        at = archive.find(VERSION[:5], body + length)


def read_records(spark: SparkSession, path: str, segmented: bool) -> DataFrame:
    """The whole records, or the segments, of all archives under ``path``."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()),
                            ("refers_to", pa.string()), ("payload_digest", pa.string()), ("origin_id", pa.string()),
                            ("segment", pa.int32()), ("total_length", pa.int64()), ("block", pa.binary())])
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for row in split_records(unzipped(archive.as_py())):
                    if (row["segment"] is not None) == segmented:
                        rows.append(row)
                        size += len(row["block"])
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path`` with its payload.

    Returns ``record_id``, ``record_type``, ``uri``, ``refers_to``,
    ``payload_digest`` (as written), ``payload`` and ``complete``: false, with
    a null payload, where segments are missing or the total length is wrong.
    Only segmented records are shuffled.
    """
    whole = read_records(spark, path, segmented=False).withColumn("complete", F.lit(True))
    parts = F.array_sort(F.collect_list(F.struct("segment", "total_length", "block")))
    first = lambda c: F.min(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    joined = (read_records(spark, path, segmented=True)
              .groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
              .agg(*[first(c) for c in ("record_type", "uri", "refers_to", "payload_digest")], parts.alias("parts")))
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda total, part: total + F.octet_length(part["block"]))
    joined = joined.withColumn("blocks", F.col("parts.block")).withColumn("complete", F.coalesce(
        (F.element_at("parts", -1)["total_length"] == length)
        & (F.element_at("parts", -1)["segment"] == F.size("parts")) & F.col("record_type").isNotNull(), F.lit(False)))

    def payloads(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out = []
            for value in column:
                head, _, body = b"".join(value.as_py() or ()).partition(END)
                framed = b"transfer-encoding: chunked" in head.lower()
                out.append(dechunked(body) if framed and body else body)
            yield pa.array(out, pa.binary())

    payloads.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    names = ["record_id", "record_type", "uri", "refers_to", "payload_digest", "complete", "blocks"]
    payload = F.arrow_udf(payloads, "binary")(F.when(F.col("complete"), F.col("blocks")))
    return (whole.withColumn("blocks", F.array("block")).select(names).union(joined.select(names))
            .withColumn("payload", F.when(F.col("complete"), payload)).drop("blocks"))


def repeated_payloads(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``record_id`` of each later page with an earlier page's payload, and that page's as ``refers_to``.

    ``pages`` has ``record_id`` (unique), ``page_id``, ``digest`` and
    ``payload_bytes``.  The smallest ``page_id`` with a payload is its first;
    payloads under ``least_bytes`` never repeat, nor do pages without an id.
    """
    pages = pages.where((F.col("payload_bytes") >= least_bytes) & F.col("page_id").isNotNull())
    firsts = (pages.groupBy("digest").agg(F.min(F.struct("page_id", "record_id")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    return (pages.join(firsts, "digest").where("page_id > first.page_id")
            .select("record_id", F.col("first.record_id").alias("refers_to")))
