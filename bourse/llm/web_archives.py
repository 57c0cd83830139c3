"""Conversion of legacy ARC web archives to WARC, and reading of the result.

An ARC file starts with a version block that names the fields of its record
lines; each record line ends with the length of what follows. WARC needs more
than ARC holds: record identifiers, ISO timestamps, record types and payload
digests are derived from the ARC record. A payload that occurs again is stored
once; its other captures become revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.stored import stored
from bourse.llm.words import slices
from bourse.operators.joins import bounded_broadcast

ARC_FIELDS = {
    "1": ["url", "ip", "date", "type", "length"],
    "2": ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"],
}
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ROWS = "uri string, ip string, captured string, type string, digest string, block binary"
WARC_ROWS = (
    "uri string, captured string, record_id string, record_type string, payload_bytes bigint, "
    "payload_digest string, refers_to_uri string, refers_to_date string"
)


def arc_records(archive: bytes) -> Iterator[dict]:
    """Records of an ARC file: its fields by name and the ``block`` of the declared length.

    Version blocks are not returned; they set the fields for the records after
    them. Lines that are no record line of the current version are skipped.
    """
    fields, at = ARC_FIELDS["1"], 0
    while (end := archive.find(b"\n", at)) >= 0:
        parts = archive[at:end].decode("utf-8", "replace").rstrip("\r").split(" ")
        start = end + 1
        if parts[0].startswith("filedesc:") and parts[-1].isdigit():
            at = start + int(parts[-1])
            fields = ARC_FIELDS.get(archive[start : start + 1].decode("latin-1"), fields)
        elif len(parts) == len(fields) and parts[-1].isdigit() and start + int(parts[-1]) <= len(archive):
            at = start + int(parts[-1])
            yield dict(zip(fields, parts)) | {"block": archive[start:at]}
        else:
            at = start


def _payload(uri: str, block: bytes) -> int:
    """Where the payload begins: after the protocol's headers for HTTP records."""
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") and uri.startswith("http") else -1
    return end + 4 if end >= 0 else 0


def _parse(batches):
    for batch in batches:
        for content in batch.column("content"):
            rows = {name: [] for name in ("uri", "ip", "captured", "type", "digest", "block")}
            for record in arc_records(content.as_py() or b""):
                payload = record["block"][_payload(record["url"], record["block"]) :]
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                for name, value in zip(rows, (record["url"], record["ip"], record["date"], record["type"], digest, record["block"])):
                    rows[name].append(value)
            types = [pa.string()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), types)], list(rows))


def read_arc(archives: DataFrame) -> DataFrame:
    """The records of ARC files given as a ``content`` column, as Spark's binaryFile source returns them."""
    return archives.select("content").mapInArrow(_parse, RECORD_ROWS)


def _iso(date: str) -> str:
    date = date.ljust(14, "0")
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


def _identifier(uri: str, date: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {uri}')}>"


def _warc_record(row: dict) -> bytes:
    """A WARC record without the two line ends that close it."""
    uri, block, date = row["uri"], row["block"], row["captured"]
    at = _payload(uri, block)
    head = [
        "WARC/1.1",
        f"WARC-Record-ID: {_identifier(uri, date)}",
        f"WARC-Date: {_iso(date)}",
        f"WARC-Target-URI: {uri}",
        f"WARC-IP-Address: {row['ip']}",
        f"WARC-Payload-Digest: sha1:{row['digest']}",
        f"WARC-Payload-Length: {len(block) - at}",
    ]
    if row["first_uri"] is not None and (row["first_uri"], row["first_date"]) != (uri, date):
        block = block[:at]
        head += [
            "WARC-Type: revisit",
            f"WARC-Profile: {REVISIT}",
            f"WARC-Refers-To: {_identifier(row['first_uri'], row['first_date'])}",
            f"WARC-Refers-To-Target-URI: {row['first_uri']}",
            f"WARC-Refers-To-Date: {_iso(row['first_date'])}",
        ]
    else:
        head.append("WARC-Type: response" if at else "WARC-Type: resource")
    head += [f"Content-Type: {'application/http; msgtype=response' if at else row['type']}", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block


def _compose(batches):
    for batch in batches:
        for part in slices(batch, "block"):
            yield pa.RecordBatch.from_arrays([pa.array([_warc_record(row) for row in part.to_pylist()], pa.binary())], ["value"])


def convert_to_warc(records: DataFrame, folder: str, least_bytes: int = 0, records_per_file: int = 1000) -> None:
    """Writes ARC records (see :func:`read_arc`) as WARC files into a new folder.

    Of records with equal payloads of ``least_bytes`` or more, the latest capture
    keeps the payload (ties to the largest address); the others revisit it.
    """
    size = F.octet_length("block")
    repeated = records.where(size >= least_bytes).groupBy("digest").agg(F.max(F.struct("captured", "uri")).alias("first"), F.count("*").alias("n"))
    repeated = repeated.where("n > 1").select("digest", F.col("first.uri").alias("first_uri"), F.col("first.captured").alias("first_date"))
    repeated = stored(repeated, "repeated-payloads")
    rows = records.join(bounded_broadcast(repeated, repeated.count()), "digest", "left")
    lines = rows.mapInArrow(_compose, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file).text(folder)


def warc_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record, by the declared lengths."""
    at = 0
    while archive.startswith(b"WARC/", at) and (end := archive.find(b"\r\n\r\n", at)) >= 0:
        lines = archive[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        head = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = end + 4
        at = start + int(head["content-length"])
        yield head, archive[start:at]
        at += 4


def _describe(batches):
    names = ("warc-target-uri", "warc-date", "warc-record-id", "warc-type", "warc-payload-length", "warc-payload-digest")
    names += ("warc-refers-to-target-uri", "warc-refers-to-date")
    for batch in batches:
        for content in batch.column("content"):
            rows = [[head.get(name) for name in names] for head, _ in warc_records(content.as_py())]
            columns = [pa.array(c, pa.string()) for c in (zip(*rows) if rows else [[]] * len(names))]
            columns[4] = columns[4].cast(pa.int64())
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in WARC_ROWS.split(", ")])


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files in a folder; digests without their algorithm's name."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInArrow(_describe, WARC_ROWS).withColumn("payload_digest", F.substring_index("payload_digest", ":", -1))
