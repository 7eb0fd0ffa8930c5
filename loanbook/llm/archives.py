"""Convert legacy ARC web archives to WARC, with equal payloads stored once.

An ARC file begins with a version block that says which fields its record
lines have.  Each record line ends with the declared length of its content.
From these the converter makes the WARC record's identifier, timestamp, type
and digests.  The first capture of a payload becomes a response; later
captures with the same payload revisit it and keep only their HTTP header.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FIELDS = {
    1: ("url", "ip", "date", "mime", "length"),
    2: ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"),
}
END = b"\r\n\r\n"
RECORDS_PER_FILE = 2000
RECORDS_PER_FRAME = 500
BYTES_PER_FRAME = 1 << 24
RECORD = "archive string, offset long, url string, ip string, date string, mime string, header binary, payload binary, payload_bytes long, digest string, truncated boolean"


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_records(content: bytes):
    """Offset, fields, content and whether it was cut short, for every record after the version block."""
    at, version = 0, None
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].rstrip(b"\r")
        if not line:
            at = end + 1 if end >= 0 else len(content)
            continue
        names = FIELDS[version or (2 if line.count(b" ") >= len(FIELDS[2]) - 1 else 1)]
        values = line.rsplit(b" ", len(names) - 1)
        if end < 0 or len(values) < len(names) or not values[-1].isdigit():
            raise ValueError(f"no ARC record at byte {at}")
        fields = dict(zip(names, (v.decode("utf-8", "replace") for v in values)))
        start, length = end + 1, int(fields["length"])
        block = content[start : start + length]
        if version is None:
            version = int(block.split(b" ", 1)[0])
        else:
            yield at, fields, block, len(block) < length
        at = start + length


def read_arc(archives: DataFrame, bodies: bool = True) -> DataFrame:
    """Records of ARC files (columns archive, a name, and content, the bytes); null content has none.

    HTTP captures are split into header and payload; other records are all
    payload.  Without ``bodies`` these two columns are null, which is enough to
    find equal payloads.
    """

    names = [column.split(" ")[0] for column in RECORD.split(", ")]

    def parse(batches):
        for batch in batches:
            rows, held = [], 0
            for archive, content in zip(batch["archive"], batch["content"]):
                for offset, fields, block, short in arc_records(content or b""):
                    header, gap, payload = block.partition(END) if block.startswith(b"HTTP/") else (b"", b"", block)
                    rows.append((archive, offset, fields["url"], fields["ip"], fields["date"], fields["mime"], *((header + gap, payload) if bodies else (None, None)), len(payload), digest_of(payload), short))
                    held += len(block) if bodies else 0
                    if full(rows, held):
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=names)

    return archives.select("archive", "content").mapInPandas(parse, RECORD)


def full(rows: list, held: int) -> bool:
    return len(rows) == RECORDS_PER_FRAME or held >= BYTES_PER_FRAME


def record_id(archive: str, offset: int) -> str:
    """The same record always gets the same identifier."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}')}>"


def to_warc(archives: DataFrame, revisit_from_bytes: int = 0) -> DataFrame:
    """One WARC record (column record, binary) for every record of ARC files.

    Of the captures with equal payloads of at least ``revisit_from_bytes``
    bytes, the earliest is stored whole; ties go to the first archive and offset.
    """
    records = read_arc(archives)
    first = (read_arc(archives, bodies=False).where(F.col("payload_bytes") >= revisit_from_bytes).groupBy("digest")
             .agg(F.min(F.struct("date", "archive", "offset")).alias("first")))

    def write(batches):
        for batch in batches:
            yield pd.DataFrame({"record": [warc_record(r) for r in batch.itertuples(index=False)]})

    joined = records.join(first, "digest", "left").select(*records.columns, F.col("first.archive").alias("first_archive"), F.col("first.offset").alias("first_offset"))
    return joined.mapInPandas(write, "record binary")


def warc_record(r) -> bytes:
    original = r.first_archive is None or (r.first_archive, int(r.first_offset)) == (r.archive, r.offset)
    http, date = bool(r.header), r.date.ljust(14, "0")
    fields = {
        "WARC-Type": ("response" if http else "resource") if original else "revisit",
        "WARC-Record-ID": record_id(r.archive, r.offset),
        "WARC-Date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
        "WARC-Target-URI": r.url,
        "WARC-IP-Address": r.ip,
        "WARC-Payload-Digest": f"sha1:{r.digest}",
        "WARC-Payload-Length": r.payload_bytes,
    }
    if not original:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = record_id(r.first_archive, int(r.first_offset))
    if r.truncated:
        fields["WARC-Truncated"] = "length"
    block = r.header + (r.payload if original else b"")
    fields["WARC-Block-Digest"] = f"sha1:{digest_of(block)}"
    fields["Content-Type"] = "application/http; msgtype=response" if http else r.mime
    fields["Content-Length"] = len(block)
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items())]).encode("utf-8") + END + block


def write_warc(records: DataFrame, folder: str, per_file: int = RECORDS_PER_FILE) -> None:
    """Write records as gzipped WARC files of at most ``per_file`` records, so that one file fits in memory."""
    text = records.select(F.col("record").cast("string").alias("value"))
    text.write.option("lineSep", END.decode()).option("compression", "gzip").option("maxRecordsPerFile", per_file).text(folder)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of gzipped WARC files, by their declared lengths: fields (a map of the header), block, payload_bytes and digest.

    The last two are measured on the payload that was read; they are null for revisits, which hold none.
    """

    def parse(batches):
        columns = ["fields", "block", "payload_bytes", "digest"]
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
                    while line := file.readline():
                        if not line.startswith(b"WARC/"):
                            continue
                        fields = {}
                        while line := file.readline().rstrip(b"\r\n"):
                            name, _, value = line.decode("utf-8").partition(": ")
                            fields[name] = value
                        block = file.read(int(fields["Content-Length"]))
                        payload = block.partition(END)[2] if fields["Content-Type"].startswith("application/http") else block
                        rows.append((fields, block, *((None, None) if fields["WARC-Type"] == "revisit" else (len(payload), digest_of(payload)))))
                        held += len(block)
                        if full(rows, held):
                            yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInPandas(parse, "fields map<string,string>, block binary, payload_bytes long, digest string")
