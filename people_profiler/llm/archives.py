"""Web archives in which equal pages are stored once.

Pages are written as WARC records. Only headers are shuffled, by payload
digest, to find the first page of each payload; later pages become revisit
records that name it instead of repeating the payload. Reading joins revisits
back to their originals.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from people_profiler.llm.storage import stored
from people_profiler.runtime import maybe_broadcast

END = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A file is read back as one value, which can't pass 2 GiB.
FILE_BYTES, RECORDS_PER_FILE = 2**29, 2000
RECORD = "record_id string, page_id long, record_type string, original string, url string, payload_bytes long, payload_digest string, payload binary"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: five hexadecimal digits make four of it."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column, digest: Column) -> Column:
    h = F.md5(F.concat_ws("|", page_id.cast("string"), digest).cast("binary"))
    parts = [F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archive(pages: DataFrame, path: str, min_payload: int = 0, date: str | None = None, file_bytes: int = FILE_BYTES) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) to WARC
    files below ``path``.

    Of pages with equal payloads of at least ``min_payload`` bytes, the one
    with the smallest page_id is a response and the others are revisits of it.
    Null html is an empty payload; rows that share the smallest id are all
    responses, and rows without id revisit the others. Line breaks in a URL are
    percent-encoded. ``date`` (``yyyy-mm-ddThh:mm:ssZ``) defaults to now.
    Files hold payloads of at most ``file_bytes``, or a single one that is
    longer. An empty table gives an archive without records; further columns
    are ignored.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("digest", base32_sha1(F.encode("html", "UTF-8")))
    headers = rows.select("page_id", "digest", F.octet_length("html").alias("size")).where(F.col("size") >= min_payload)
    repeated = stored(
        headers.groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count("*").alias("n")).where("n > 1"),
        "repeated-payloads",
    )
    resolved = rows.join(maybe_broadcast(repeated.drop("n")), "digest", "left")
    revisit = F.col("first_page").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(END + END),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    lines = F.concat_ws(
        END,
        F.lit("WARC/1.1"),
        field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        field("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, field("WARC-Refers-To", _record_id(F.col("first_page"), F.col("digest")))),
        F.when(revisit, field("WARC-Profile", F.lit(SAME_PAYLOAD))),
        field("Page-ID", F.col("page_id").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response"),
        field("Content-Length", F.octet_length("block").cast("string")),
    )
    records = resolved.withColumn("block", block).select(
        F.octet_length("html").alias("size"), F.concat(lines, F.lit(END + END), F.col("block")).alias("record")
    )
    # Long pages are written apart, fewer to a file.
    largest = rows.agg(F.max(F.octet_length("html"))).first()[0] or 0
    shorter, per_file = -1, RECORDS_PER_FILE
    while shorter < largest or shorter < 0:
        longest = file_bytes // per_file if per_file > 1 else largest
        # The text writer ends each row with two line breaks, as a record must.
        records.where((F.col("size") > shorter) & (F.col("size") <= longest)).select("record").write.mode("append").option(
            "lineSep", END + END
        ).option("maxRecordsPerFile", per_file).text(path)
        shorter, per_file = longest, max(1, per_file // 16)


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one uncompressed WARC file of HTTP responses."""
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        version, *lines = data[at:end].decode().split(END)
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        header = dict(line.split(": ", 1) for line in lines)
        block = data[end + 4 : end + 4 + int(header["Content-Length"])]
        payload = block[block.index(b"\r\n\r\n") + 4 :]
        page = header.get("Page-ID")
        yield {
            "record_id": header["WARC-Record-ID"],
            "page_id": int(page) if page else None,
            "record_type": header["WARC-Type"],
            "original": header.get("WARC-Refers-To"),
            "url": header.get("WARC-Target-URI"),
            "payload": payload,
        }
        at = end + 4 + len(block) + 4


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the WARC files below ``path``, with the columns
    of ``RECORD``. Size and digest are measured on the payload; a revisit has
    neither, nor a payload. Without ``payloads`` that column stays null."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [("record_id", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()), ("original", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for row in parse_records(content.as_py()):
                    if row["record_type"] == "revisit":
                        row["payload"] = None
                    else:
                        row["payload_bytes"] = len(row["payload"])
                        row["payload_digest"] = base64.b32encode(hashlib.sha1(row["payload"]).digest()).decode()
                    if not payloads:
                        row["payload"] = None
                    rows.append(row)
                yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(read, RECORD)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give each revisit what its original response has: size and digest of
    the full payload, and ``refers_to``, the original's page_id."""
    headers = stored(records.drop("payload"), "archive-headers")
    originals = headers.where("record_type = 'response'").groupBy(F.col("record_id").alias("original")).agg(
        F.min("page_id").alias("first_page"),
        F.min("payload_bytes").alias("original_bytes"),
        F.min("payload_digest").alias("original_digest"),
    )
    # A response is its own original, so that no join key is null.
    return (
        headers.withColumn("original", F.coalesce("original", "record_id"))
        .join(originals, "original", "left")
        .select(
            "page_id",
            F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"),
            F.coalesce("payload_digest", "original_digest").alias("payload_digest"),
            "record_type",
            F.when(F.col("record_type") == "revisit", F.col("first_page")).alias("refers_to"),
            "url",
        )
    )
