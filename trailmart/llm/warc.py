"""Write pages to WARC archives, and read archives in a single sequential pass per file.

Spark lists the files and distributes them across tasks. Since it has no streaming reader or writer
for binary files, tasks open them through Arrow filesystems: local or mounted disks, HDFS, S3 and GCS.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    octet_length,
    sha1,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailmart.llm import warc_format
from trailmart.llm.warc_format import WarcRecord, parse_int64
from trailmart.llm.words import SLICE_BYTES, slice_batches
from trailmart.operators.joins import broadcast_if_small
from trailmart.runtime import materialize
from trailmart.sources.folders import Folder

Batches = Iterator[pa.RecordBatch]

RECORD_COLUMNS = (
    "file string, offset long, record_type string, record_id string, url string, page_id long, "
    "refers_to long, payload binary, payload_bytes long, payload_digest string, fault string"
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNKNOWN_URL = "about:blank"
_STAGING_DIR = "_staged"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 128 << 20,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder of `.warc.gz` files.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is
    stored as a response record and the others as revisit records that refer to it. Rows tied for
    that id are all responses, and null ids rank lowest. Null HTML is written as an empty payload
    and a null URL as `about:blank`. Spaces and control characters in URLs are percent-encoded.

    Files are written to a staging directory and published once every task has succeeded, so task
    retries do not produce duplicates. A file is rolled over when it reaches `file_bytes`.

    Raises:
        FileExistsError: if the folder already exists.
    """
    target = Folder(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    target.child(_STAGING_DIR).create()
    uri = target.uri()
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(uri)
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "payload")
        )
        gzip_members = (_serialize_page_record(date=date, **row) for row in rows)
        for first_member in gzip_members:
            filename = f"{uuid.uuid4().hex}.warc.gz"
            with fs.open_output_stream(
                f"{root}/{_STAGING_DIR}/{filename}", None, SLICE_BYTES
            ) as stream:
                for member in chain([first_member], gzip_members):
                    stream.write(member)
                    if stream.tell() >= file_bytes:
                        break
            yield pa.record_batch({"name": [filename]})

    def publish_files(rows: Iterator) -> None:
        fs, root = FileSystem.from_uri(uri)
        for (filename,) in rows:
            if fs.get_file_info(f"{root}/{filename}").type == FileType.NotFound:
                fs.move(f"{root}/{_STAGING_DIR}/{filename}", f"{root}/{filename}")

    staged_files = _mark_duplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        write_partition, "name string"
    )
    materialize(staged_files).foreachPartition(publish_files)
    target.mark("_SUCCESS")


def read_warc(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Read a folder of `.warc.gz` files, returning one row of `RECORD_COLUMNS` per record.

    A revisit record has a null `payload`, but carries the size and digest of the original payload.
    `page_id` and `refers_to` are null in archives from other writers. Framing and digests are
    verified: a corrupt record fails the job if `strict`, and is otherwise returned with `fault` set.
    """
    schema = StructType.fromDDL(RECORD_COLUMNS)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for uri in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            fs, path = FileSystem.from_uri(uri)
            with fs.open_input_stream(path, None, SLICE_BYTES) as stream:
                for record in warc_format.read_records(stream):
                    if strict and record.fault:
                        raise ValueError(
                            f"{uri} at byte {record.offset}: {record.fault}"
                        )
                    rows.append(_record_to_row(uri, record))
                    buffered_bytes += len(record.block) + 1_000
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    file_listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    return file_listing.select("_metadata.file_path").mapInArrow(read_partition, schema)


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's payload and digest, plus the `original` page id for revisits."""
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    records = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )
    duplicate_digests = materialize(
        records.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    records = records.join(broadcast_if_small(duplicate_digests), "digest", "left")
    return records.withColumn("original", nullif("original", "page_id"))


def _serialize_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    original: int | None,
    date: str,
) -> bytes:
    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{record_page_id}:{digest.hex()}').urn}>"

    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url or _UNKNOWN_URL
        ),
        "WARC-Payload-Digest": warc_format.format_digest(digest),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = f"{http_head}Content-Length: {len(payload)}\r\n\r\n".encode()
    if original is None:
        return warc_format.build_gzip_member(fields, block + payload)
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "Refers-To-Page-ID": original,
    }
    return warc_format.build_gzip_member(fields | revisit_fields, block)


def _record_to_row(file_uri: str, record: WarcRecord) -> dict[str, object]:
    get_field = record.fields.get
    http_headers, payload = record.http_message()
    is_revisit = get_field("warc-type") == "revisit"
    return {
        "file": file_uri,
        "offset": record.offset,
        "record_type": get_field("warc-type"),
        "record_id": get_field("warc-record-id"),
        "url": get_field("warc-target-uri"),
        "page_id": parse_int64(get_field("page-id")),
        "refers_to": parse_int64(get_field("refers-to-page-id")),
        "payload": None if is_revisit else payload,
        "payload_bytes": (
            parse_int64(http_headers.get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "payload_digest": get_field("warc-payload-digest", "").partition(":")[2]
        or None,
        "fault": record.fault,
    }
