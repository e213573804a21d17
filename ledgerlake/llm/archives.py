"""Convert legacy ARC web archives to WARC, and read WARC archives back.

An ARC file starts with a version block that names its header fields: version 1 has five (URL, address, date,
type, length), version 2 has ten. Each record is one header line, then as many bytes as the line declares. The
conversion makes up what WARC needs besides: record ids (from a hash of the record, so a task that runs again
writes the same), ISO timestamps, record types, and SHA-1 digests.

Of several records with the same payload, one is written in full as a response; the others become revisits
that name it. Payloads may hold any bytes. A record whose declared length passes the end of its file gets the
bytes that are there. An empty or null file has no records. Text after a header line that can't be parsed is
skipped up to the next line that can.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Fields of a record's header line by the version that the file's first block gives.
ARC_FIELDS = {
    b"1": ["url", "address", "date", "type", "length"],
    b"2": ["url", "address", "date", "type", "status", "checksum", "location", "offset", "filename", "length"],
}
RECORD = ("url string, date string, type string, address string, head binary, payload binary, "
          "digest string, record_id string")
READ_BACK = ("record_type string, record_id string, url string, date string, refers_to_id string, "
             "refers_to_url string, payload_digest string, payload_bytes long")
#: What follows each record in a WARC file.
RECORD_END = "\r\n\r\n"


def arc_records(data: bytes) -> Iterator[dict]:
    """Records of one ARC file, without its version block."""
    at, fields = 0, ARC_FIELDS[b"1"]
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        parts = data[at:end].rstrip(b"\r").split(b" ")
        at = end + 1
        if parts[0].startswith(b"filedesc:") and parts[-1].isdigit():
            block = data[at:at + int(parts[-1])]
            fields = ARC_FIELDS.get(block[:1], fields)
        elif len(parts) == len(fields) and parts[-1].isdigit():
            record = dict(zip(fields, parts))
            yield record | {"body": data[at:at + int(parts[-1])]}
        else:
            continue
        at += int(parts[-1])


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def iso_date(digits: str) -> str:
    """ARC dates have up to 14 digits, from the year to the second."""
    d = (digits + "00000101000000"[len(digits):])[:14]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def converted(record: dict) -> tuple:
    body = record["body"]
    head, gap, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
    line = b" ".join(v for k, v in record.items() if k != "body")
    url, date, kind, address = (record[k].decode("utf-8", "replace") for k in ("url", "date", "type", "address"))
    name = uuid.UUID(bytes=hashlib.sha1(line + hashlib.sha1(body).digest()).digest()[:16], version=5)
    return url, iso_date(date), kind, address, head + gap, payload, sha1(payload), f"<urn:uuid:{name}>"


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def parse_archives(archives: DataFrame, content: str = "content") -> DataFrame:
    """The records of all ARC files in ``archives``, one file's bytes in each row."""
    schema = to_arrow_schema(StructType.fromDDL(RECORD))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for data in batch.column(0):
                for record in arc_records(data.as_py() or b""):
                    rows.append(converted(record))
                    held += len(record["body"])
                    if held > 8 << 20:
                        yield batch_of(rows, schema)
                        rows, held = [], 0
        if rows:
            yield batch_of(rows, schema)

    return archives.select(content).mapInArrow(run, RECORD)


def write_warc(records: DataFrame, path: str, prefer: Column) -> None:
    """Write parsed records as gzipped WARC files below ``path``.

    Of records with equal payloads, the one with the greatest ``prefer`` is the response. Only digests are
    grouped; payloads meet their group's one row again in a join, whose large groups Spark can split.
    """
    records = records.withColumn("prefer", prefer)
    chosen = (records.groupBy("digest")
              .agg(F.max(F.struct("prefer", "record_id", "url", "date")).alias("kept"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "kept"))
    again = F.col("kept").isNotNull() & (F.col("kept.record_id") != F.col("record_id"))
    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.col("record_id")), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("address")),
        F.when(again, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
            line("WARC-Refers-To", F.col("kept.record_id")), line("WARC-Refers-To-Target-URI", F.col("kept.url")),
            line("WARC-Refers-To-Date", F.col("kept.date")))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("X-Payload-Length", F.octet_length("payload").cast("string")),
        line("Content-Type", F.when(F.octet_length("head") > 0, "application/http; msgtype=response")
             .otherwise(F.col("type"))),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    (records.join(chosen, "digest", "left").select(F.concat(head.cast("binary"), block).cast("string").alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))


def warc_records(data: bytes) -> Iterator[tuple[dict, bytes]]:
    """Header fields (names in lower case) and block of each record of one gzipped WARC file."""
    with gzip.open(io.BytesIO(data)) as lines:
        while first := lines.readline():
            if not first.startswith(b"WARC/"):
                continue  # the empty lines after a record
            fields = {}
            while (line := lines.readline().rstrip(b"\r\n")):
                name, _, value = line.partition(b": ")
                fields[name.lower().decode()] = value.decode()
            yield fields, lines.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """What the WARC files below ``path`` hold, one row for each record; digests of responses are computed."""
    schema = to_arrow_schema(StructType.fromDDL(READ_BACK))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows = []
                for f, block in warc_records(data.as_py()):
                    payload = block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block
                    full = f["warc-type"] == "response"
                    rows.append((f["warc-type"], f["warc-record-id"], f["warc-target-uri"], f["warc-date"],
                                 f.get("warc-refers-to"), f.get("warc-refers-to-target-uri"),
                                 sha1(payload) if full else f["warc-payload-digest"].removeprefix("sha1:"),
                                 len(payload) if full else int(f["x-payload-length"])))
                if rows:
                    yield batch_of(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, READ_BACK)
