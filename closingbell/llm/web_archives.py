"""Old web archives (ARC) rewritten as WARC, and WARC archives read back.

An ARC file starts with a block that names its version, which says what the header
line of each record holds; the line ends with the record's length. WARC records
have named fields instead. What ARC lacks is derived: an identifier, the digest of
the payload, and the type. A page captured again with the same payload becomes a
`revisit` that refers to the first capture and leaves the payload out.

Archives are files of a folder, written and read by Spark: a stopped task leaves
no half-written archive behind. An archive is read whole by one task.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.frames import saved

# The fields of a record's header line, by version of the format.
ARC_FIELDS = {
    1: ("URL", "IP-address", "Archive-date", "Content-type", "Archive-length"),
    2: ("URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset",
        "Filename", "Archive-length"),
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 100
RECORDS_PER_ARCHIVE = 20_000
_LOT = 1 << 23

ARC_COLUMNS = ("archive string, position long, url string, ip string, captured_at string, mime string, "
               "http binary, payload binary")
WARC_COLUMNS = ("record_id string, record_type string, url string, captured_at string, payload_digest string, "
                "payload_bytes long, refers_to string, refers_to_url string, http binary, payload binary")


def _opened(content: bytes) -> io.BufferedIOBase:
    file = io.BytesIO(content)
    return gzip.GzipFile(fileobj=file) if content[:2] == b"\x1f\x8b" else file


def _block(file: io.BufferedIOBase, length: str) -> bytes:
    block = file.read(int(length))
    if len(block) < int(length):
        raise ValueError("an archive ends inside a record")
    return block


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP answer, and what follows. Other blocks have no head."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, body = block.partition(b"\r\n\r\n")
    return head + gap, body


def _iso_time(digits: str) -> str:
    """20240131235959 as 2024-01-31T23:59:59Z; missing digits are the earliest."""
    d = digits + "00000101000000"[len(digits):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def arc_records(content: bytes) -> Iterator[tuple]:
    """position, url, ip, captured_at, mime, http and payload of an archive's records."""
    file, fields, position = _opened(content), ARC_FIELDS[1], 0
    while line := file.readline():
        if not line.strip():
            continue
        # Only an address may hold spaces, so the fields are cut from the end.
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
        block = _block(file, values[-1])
        if line.startswith(b"filedesc:"):
            fields = ARC_FIELDS[int(block.split(None, 1)[0])]
            continue
        record = dict(zip(fields, values, strict=True))
        yield (position, record["URL"], record["IP-address"], _iso_time(record["Archive-date"]), record["Content-type"],
               *_split_http(block))
        position += 1


def warc_records(content: bytes) -> Iterator[tuple]:
    """The values of WARC_COLUMNS for each record of an archive."""
    file = _opened(content)
    while line := file.readline():
        if not line.strip():
            continue
        fields = {}
        while line := file.readline().decode("utf-8", "replace").strip():
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip()
        http, payload = _split_http(_block(file, fields["content-length"]))
        revisit = fields["warc-type"] == "revisit"
        size = int(fields.get("payload-length", len(payload))) if revisit else len(payload)
        yield (fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-date"),
               fields.get("warc-payload-digest", "").removeprefix("sha256:"), size, fields.get("warc-refers-to"),
               fields.get("warc-refers-to-target-uri"), http, None if revisit else payload)


def _in_lots(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches that hold about 8 MB of their last column, the payload."""
    lot, size = [], 0
    for row in rows:
        lot.append(row)
        size += len(row[-1] or b"")
        if size > _LOT:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*lot), schema)], schema=schema)
            lot, size = [], 0
    if lot:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*lot), schema)], schema=schema)


_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def _arrow_schema(columns: str) -> pa.Schema:
    return pa.schema([(name, _TYPES[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def read_arcs(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ARC files in folder `path`, plain or compressed with gzip."""
    schema = _arrow_schema(ARC_COLUMNS)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = ((name, content) for batch in batches for name, content in
                 zip(batch.column(0).to_pylist(), batch.column(1)))
        yield from _in_lots(((name, *record) for name, content in files for record in arc_records(content.as_py())), schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, ARC_COLUMNS)


def read_warcs(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in folder `path`. A revisit has no payload;
    its digest and size are those of the payload it leaves out."""
    schema = _arrow_schema(WARC_COLUMNS)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_lots((record for batch in batches for content in batch.column(0)
                             for record in warc_records(content.as_py())), schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, WARC_COLUMNS)


def _with_identity(records: DataFrame) -> DataFrame:
    """Adds the payload's digest and an identifier made from the record's place."""
    place = F.md5(F.concat_ws(" ", "archive", "position", "url", "captured_at").cast("binary"))
    uuid = F.regexp_replace(place, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return records.withColumns({"payload_digest": F.sha2("payload", 256),
                                "record_id": F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))})


def _first_captures(records: DataFrame, first_by: Column) -> DataFrame:
    """For each payload that several records have the one to keep it in."""
    first = F.min(F.struct(first_by.alias("at"), "record_id", "url", "captured_at"))
    return (records.where(F.length("payload") >= MIN_REVISIT_BYTES).groupBy(F.col("payload_digest").alias("of"))
            .agg(first.alias("first"), F.count("*").alias("n")).where("n > 1").select("of", "first"))


def _as_text(records: DataFrame) -> DataFrame:
    """Each record as WARC writes it, but for the two line ends after it."""
    revisit = F.col("first.record_id").isNotNull() & (F.col("first.record_id") != F.col("record_id"))
    has_http = F.length("http") > 0
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))

    def field(name: str, value: Column) -> Column:  # null, and left out, where the value is null
        return F.concat(F.lit(f"{name}: "), value)

    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"),
        field("WARC-Type", F.when(revisit, "revisit").when(has_http, "response").otherwise("resource")),
        field("WARC-Record-ID", F.col("record_id")), field("WARC-Date", F.col("captured_at")),
        field("WARC-Target-URI", F.col("url")), field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        F.when(revisit, F.concat_ws(
            "\r\n", field("WARC-Profile", F.lit(SAME_PAYLOAD)), field("WARC-Refers-To", F.col("first.record_id")),
            field("WARC-Refers-To-Target-URI", F.col("first.url")), field("WARC-Refers-To-Date", F.col("first.captured_at")),
            field("Payload-Length", F.length("payload").cast("string")))),  # not in the standard, which allows more fields
        field("Content-Type", F.when(has_http, "application/http; msgtype=response").otherwise(F.col("mime"))),
        field("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    return records.select(F.concat(header.cast("binary"), block).cast("string").alias("value"))


def convert_arcs(spark: SparkSession, arc_path: str, warc_path: str, first_by: Column | None = None) -> None:
    """Write all records of the ARC files in `arc_path` as WARC files to the new
    folder `warc_path`.

    Of records with equal payloads of at least 100 bytes, the one with the least
    `first_by` (by default its time of capture, then its identifier) keeps the
    payload. Payloads are compared by SHA-256. They move once, to meet the first
    capture; a payload that very many records share is split over tasks by
    adaptive execution, as both sides of that join come straight from storage.
    """
    records = _with_identity(read_arcs(spark, arc_path))
    firsts = saved(_first_captures(records, F.col("captured_at") if first_by is None else first_by), "first-captures")
    typed = records.join(firsts, F.col("payload_digest") == F.col("of"), "left")
    (_as_text(typed).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(warc_path))
