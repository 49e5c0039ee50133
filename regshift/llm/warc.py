"""Web archives (WARC 1.1) written and read as Spark tables, and their deduplication.

A capture of a page is a ``response`` record with the HTTP response in it. Where many
captures hold the same payload, one response keeps it and the others become ``revisit``
records that refer to it. To find them, only the records' headers are shuffled by
payload digest; then the archives are written anew with fresh headers.

Archives are gzip files in one folder, a few thousand records each, so a task reads a
file as a stream and never holds more than one payload of it uncompressed.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_A_FILE = 4000
#: Smaller payloads are kept: a reference would save nothing.
LEAST_SHARED_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n"


def _headers(**values: Column) -> Column:
    """``Name: value`` lines; a null value leaves its line out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(name.replace("_", "-") + ": "), value.cast("string"), F.lit(_END)), F.lit("")) for name, value in values.items()))


def _name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _record(kind: Column, page_id: Column, url: Column, date: Column, digest: Column, payload_bytes: Column, payload: Column,
            refers_to: Column | None = None) -> Column:
    none = F.lit(None).cast("string")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "), payload_bytes.cast("string"), F.lit(_END * 2))
    block = F.concat(http, F.coalesce(payload, F.lit("")))
    return F.concat(
        F.lit(f"WARC/1.1{_END}"),
        _headers(
            WARC_Type=kind, WARC_Record_ID=F.coalesce(_name(page_id), F.lit("<urn:page:>")), WARC_Date=date,
            WARC_Target_URI=F.regexp_replace(url, r"[\x00-\x20]+", "%20"), WARC_Payload_Digest=F.concat(F.lit("sha1:"), digest),
            WARC_Refers_To=_name(refers_to) if refers_to is not None else none,
            WARC_Profile=F.when(kind == "revisit", REVISIT_PROFILE),
            Content_Type=F.lit("application/http;msgtype=response"), Content_Length=F.octet_length(block)),
        F.lit(_END), block)


def _write(records: Column, rows: DataFrame, path: str) -> None:
    rows.select(records.alias("value")).write.option("lineSep", _END * 2).option("compression", "gzip") \
        .option("maxRecordsPerFile", RECORDS_A_FILE).text(path)


def write_captures(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one response record for each row of ``page_id``, ``url`` and ``html`` (null: empty) to a new folder."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    _write(_record(F.lit("response"), F.col("page_id"), F.col("url"), F.lit(captured_at), F.sha1(html), F.octet_length(html), html), pages, path)


def _page_id(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _parse(file: io.BufferedIOBase) -> Iterator[dict]:
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record was expected, not {line[:40]!r}")
        head = {}
        while (line := file.readline()).strip():
            key, _, value = line.decode().partition(":")
            head[key.lower()] = value.strip()
        http, _, payload = file.read(int(head["content-length"])).partition(b"\r\n\r\n")
        file.read(4)
        response = head["warc-type"] == "response"
        yield {
            "page_id": _page_id(head.get("warc-record-id")), "record_type": head["warc-type"], "url": head.get("warc-target-uri"), "date": head["warc-date"],
            "payload_digest": hashlib.sha1(payload).hexdigest() if response else head["warc-payload-digest"].removeprefix("sha1:"),
            "payload_bytes": len(payload) if response else int(http.lower().rpartition(b"content-length:")[2]),
            "refers_to": _page_id(head.get("warc-refers-to")), "payload": payload.decode() if response else None,
        }


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of an archive folder. Digest and size of a response are taken from the payload itself."""
    fields = {"page_id": "long", "record_type": "string", "url": "string", "date": "string", "payload_digest": "string",
              "payload_bytes": "long", "refers_to": "long"} | ({"payload": "string"} if payloads else {})
    schema = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in fields.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for record in _parse(io.BufferedReader(gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer())))):
                    rows.append({name: record[name] for name in fields})
                    size += record["payload_bytes"] if payloads else 100
                    if size > 1 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content") \
        .mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in fields.items()))


def revisits(headers: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """(page_id, payload_digest, refers_to) of the records whose payload the response of the largest ``page_id`` with it keeps.

    Only responses hold a payload; revisits that are there already refer to the one that is kept, too.
    """
    response = F.col("record_type") == "response"
    large = headers.where(F.col("payload_bytes") >= least_bytes).select("page_id", "payload_digest", response.alias("response"))
    kept = large.groupBy("payload_digest").agg(F.max(F.when(F.col("response"), F.col("page_id"))).alias("refers_to"), F.min("page_id").alias("least"), F.max("page_id").alias("most")) \
        .where("refers_to IS NOT NULL AND least != most").select("payload_digest", "refers_to")
    return large.drop("response").join(kept, "payload_digest").where("page_id != refers_to").select("page_id", "payload_digest", "refers_to").distinct()


def deduplicate(spark: SparkSession, source: str, target: str, least_bytes: int = LEAST_SHARED_BYTES) -> None:
    """Write the archives in ``source`` to the new folder ``target`` with every large payload only once.

    Of responses with equal payloads of at least ``least_bytes``, that with the largest ``page_id`` stays a
    response; rows that repeat its id do, too. Records without id stay as they are. Revisits stay revisits: they
    refer to the response that keeps their payload, or as before if ``source`` has none or it is smaller.
    """
    found = revisits(read_records(spark, source, payloads=False), least_bytes).withColumnRenamed("refers_to", "original")
    # A page may have been captured several times, with other payloads.
    joined = read_records(spark, source).join(found, ["page_id", "payload_digest"], "left")
    revisit = F.col("original").isNotNull() | (F.col("record_type") == "revisit")
    _write(_record(F.when(revisit, "revisit").otherwise("response"), F.col("page_id"), F.col("url"), F.col("date"), F.col("payload_digest"),
                   F.col("payload_bytes"), F.when(~revisit, F.col("payload")), F.coalesce("original", "refers_to")), joined, target)
