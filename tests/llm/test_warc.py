"""Test WARC reading and writing. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.llm.corpora import EDGE_CASE_TEXTS, assert_rows, with_conflicting_columns
from trailmart.llm.warc import read_warc, write_warc
from trailmart.llm.warc_format import build_gzip_member, read_records

VALID_RECORD = build_gzip_member({"WARC-Type": "resource"}, b"sound")


def pages(spark, rows):
    schema = "page_id long, url string, html string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def make_modified_record(old, new):
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


def test_round_trip_preserves_payloads_and_urls(spark, tmp_path):
    nested_record = gzip.decompress(VALID_RECORD).decode()
    texts = [
        *EDGE_CASE_TEXTS[1:],
        nested_record,
        "\r\n\r\n",
        random.Random(0).randbytes(3 << 20).hex(),
    ]
    input_urls = {0: None, 1: "http://a/ é\r\nContent-Length: 1"}
    expected_urls = {0: "about:blank", 1: "http://a/%20é%0D%0AContent-Length:%201"}
    output_dir = str(tmp_path / "web archives")
    rows = [
        (page_id, input_urls.get(page_id, "http://a/"), html)
        for page_id, html in enumerate(texts)
    ]
    write_warc(pages(spark, rows).coalesce(1), output_dir, file_bytes=1_000)
    assert len(list(Path(output_dir).glob("*.warc.gz"))) > 2

    def compute_digest(html):
        return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()

    expected = [
        (page_id, expected_urls.get(page_id, url), html.encode(), compute_digest(html))
        for page_id, url, html in rows
    ]
    records_df = read_warc(spark, output_dir)
    assert_rows(
        records_df.select("page_id", "url", "payload", "payload_digest"), expected
    )


@pytest.mark.parametrize("min_revisit_bytes, empty_refers_to", [(0, 6), (2, None)])
def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, no_broadcasts, min_revisit_bytes, empty_refers_to
):
    rows = [
        (1, "é"),
        (1, "é"),
        (3, "é"),
        (3, "é"),
        (None, "é"),
        (4, "e"),
        (5, None),
        (6, ""),
    ]
    expected_refers_to = [3, 3, None, None, 3, None, empty_refers_to, None]
    output_dir = str(tmp_path / "archives")
    write_warc(
        pages(spark, [(page_id, "u", html) for page_id, html in rows]),
        output_dir,
        min_revisit_bytes,
    )
    assert_rows(
        read_warc(spark, output_dir).select(
            "page_id", "payload_bytes", "record_type", "refers_to"
        ),
        [
            (
                page_id,
                len((html or "").encode()),
                "revisit" if refers_to else "response",
                refers_to,
            )
            for (page_id, html), refers_to in zip(rows, expected_refers_to)
        ],
    )


@pytest.mark.parametrize(
    "damaged, fault",
    [
        (make_modified_record(b"sound", b"Sound"), "wrong block digest"),
        (make_modified_record(b"Length: 5", b"Length: 4"), "wrong Content-Length"),
        (make_modified_record(b"Length: 5", b"Length: 6"), "wrong Content-Length"),
        (make_modified_record(b"Length: 5", b"Length: x"), "no usable Content-Length"),
        (
            build_gzip_member({"WARC-Payload-Digest": "sha1:AAAA"}, b""),
            "wrong payload digest",
        ),
        (gzip.compress(b"x" * 100_000), "no WARC header"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_continues_after_corrupt_record(damaged, fault):
    records = list(read_records(io.BytesIO(VALID_RECORD + damaged + VALID_RECORD)))
    assert [record.fault for record in records] == [None, fault, None]
    assert [record.offset for record in records] == [
        0,
        len(VALID_RECORD),
        len(VALID_RECORD + damaged),
    ]


def test_detects_truncation_at_any_offset():
    for length in range(1, len(VALID_RECORD)):
        first, second = read_records(io.BytesIO(VALID_RECORD + VALID_RECORD[:length]))
        assert first.fault is None and second.fault.startswith("unreadable")


def test_strict_read_raises_on_corrupt_record(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        VALID_RECORD + make_modified_record(b"sound", b"Sound")
    )
    permissive_df = read_warc(spark, str(tmp_path), strict=False)
    assert_rows(permissive_df.select("fault"), [(None,), ("wrong block digest",)])
    with pytest.raises(PythonException, match="wrong block digest"):
        read_warc(spark, str(tmp_path)).collect()


def test_handles_empty_table_orphaned_staging_files_and_existing_output(
    spark, tmp_path
):
    output_dir = tmp_path / "archives"
    write_warc(pages(spark, []), str(output_dir))
    (output_dir / "_staged" / "of-a-lost-task.warc.gz").write_bytes(VALID_RECORD)
    assert read_warc(spark, str(output_dir)).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, []), str(output_dir))
