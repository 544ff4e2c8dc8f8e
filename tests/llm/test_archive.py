"""Tests for WARC files and the content-addressed archive. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loadwatch.llm.archive import Archive, resolve_revisits
from loadwatch.llm.warc import (
    list_warc,
    read_warc,
    build_response_records,
    get_warc_field,
    write_warc,
)
from tests.support import START_TIME, make_df, collect_sorted_tuples, values

PAGE_SCHEMA = "page_id bigint, url string, html string"
WARC_LIKE_CONTENT = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 5\r\n\r\né😀\0"
)
PAGE_ROWS = [
    (1, "http://a.example/", "<p>same</p>"),
    (10, "http://b.example/ü\r\nPage-ID: 7", "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (2, "", None),
    (3, "http://c.example/", ""),
    (4, "http://d.example/", WARC_LIKE_CONTENT),
    (4, "http://d.example/", WARC_LIKE_CONTENT),
    (None, "http://e.example/", "long " * 1_000_000),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    page_archive = Archive(spark, str(tmp_path_factory.mktemp("archive")))
    pages_df = make_df(spark, PAGE_SCHEMA, PAGE_ROWS).withColumns(
        {"payload": F.lit(1), "digest": F.lit(2)}
    )
    page_archive.store(build_response_records(pages_df.repartition(3), START_TIME))
    return page_archive


def export_and_list_records(records_df, output_dir):
    files_df = write_warc(records_df, str(output_dir))
    resolved_df = resolve_revisits(
        read_warc(files_df), get_warc_field("Page-ID").cast("long")
    )
    return collect_sorted_tuples(
        resolved_df,
        "key",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def test_payloads_are_deduplicated_by_sha256(archive):
    payloads = {(html or "").encode() for _, _, html in PAGE_ROWS}
    assert collect_sorted_tuples(archive.payloads()) == sorted(
        (hashlib.sha256(p).digest(), p) for p in payloads
    )


def test_records_round_trip_byte_for_byte(spark, archive):
    assert collect_sorted_tuples(archive.records()) == collect_sorted_tuples(
        build_response_records(make_df(spark, PAGE_SCHEMA, PAGE_ROWS), START_TIME)
    )
    assert values(
        archive.records(archive.headers().filter("position = 9")), "position"
    ) == [9]


@pytest.mark.parametrize(
    ("min_bytes", "owners"), [(0, {1: 10, 9: 10, 2: 3}), (1, {1: 10, 9: 10})]
)
def test_duplicates_become_revisits_of_highest_page_id(
    archive, tmp_path, min_bytes, owners
):
    actual = export_and_list_records(archive.records_with_revisits(min_bytes), tmp_path)
    expected = [
        (page_id, len((html or "").encode()), digest(html))
        + (("revisit", owners[page_id]) if page_id in owners else ("response", None))
        for page_id, _, html in PAGE_ROWS
    ]
    assert actual == sorted(expected, key=lambda row: row[0] or 0)


@pytest.mark.usefixtures("no_broadcast")
def test_deduplicates_skewed_payloads_without_broadcast(spark, tmp_path):
    pages_df = spark.range(300).selectExpr(
        "id AS page_id",
        "'http://a.example/' AS url",
        "string(IF(id % 3 = 0, 0, id)) AS html",
    )
    skewed_archive = Archive(spark, str(tmp_path))
    skewed_archive.store(build_response_records(pages_df, START_TIME))
    assert skewed_archive.payloads().count() == 201
    actual = export_and_list_records(
        skewed_archive.records_with_revisits(), tmp_path / "warc"
    )
    assert {row[0]: row[4] for row in actual if row[4]} == dict.fromkeys(
        range(0, 297, 3), 297
    )


def test_incremental_add_is_idempotent_and_stores_only_new_payloads(
    spark, archive, tmp_path
):
    first_crawl = [PAGE_ROWS[0], PAGE_ROWS[3]]
    second_crawl = [*PAGE_ROWS[1:3], *PAGE_ROWS[4:]]
    incremental_archive = Archive(spark, str(tmp_path))
    incremental_archive.store(
        build_response_records(make_df(spark, PAGE_SCHEMA, first_crawl), START_TIME)
    )
    for crawl in (second_crawl, second_crawl, []):
        incremental_archive.add(
            build_response_records(make_df(spark, PAGE_SCHEMA, crawl), START_TIME)
        )
    assert collect_sorted_tuples(
        incremental_archive.payloads()
    ) == collect_sorted_tuples(archive.payloads())
    assert collect_sorted_tuples(
        incremental_archive.records()
    ) == collect_sorted_tuples(archive.records())


def test_each_record_is_written_as_separate_gzip_member(archive, tmp_path):
    files = collect_sorted_tuples(
        write_warc(archive.records().coalesce(1), str(tmp_path), 700)
    )
    members = []
    for path, _ in files:
        remaining = Path(path).read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert 1 < len(files) < sum(count for _, count in files) == len(PAGE_ROWS)
    expected = [
        header + payload + b"\r\n\r\n"
        for _, header, payload in collect_sorted_tuples(archive.records())
    ]
    assert sorted(members) == sorted(expected)


def make_external_warc_record(record_type, content_type, block):
    fields = b"warc-type:%s\r\ncontent-type: %s\r\nX-Odd: \xff" % (
        record_type,
        content_type,
    )
    return b"WARC/1.0\r\n%s\r\ncontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


EXTERNAL_WARC_RECORDS = [
    make_external_warc_record(
        b"warcinfo", b"application/warc-fields", b"software: made-up\r\n"
    ),
    make_external_warc_record(
        b"request", b"application/http; msgtype=request", b"GET / HTTP/1.0\r\n\r\n"
    ),
    make_external_warc_record(
        b"response", b"application/http", b"HTTP/1.0 200 OK\n\n\x89PNG\r\n\r\n\xfe"
    ),
]


def test_external_warc_files_round_trip_through_archive(spark, tmp_path):
    crawl_dir = tmp_path / "some crawl"
    crawl_dir.mkdir()
    (crawl_dir / "a.warc").write_bytes(b"".join(EXTERNAL_WARC_RECORDS))
    (crawl_dir / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_WARC_RECORDS))
    )
    external_archive = Archive(spark, str(tmp_path / "archive"))
    external_archive.store(read_warc(list_warc(spark, str(crawl_dir))))
    restored = collect_sorted_tuples(
        external_archive.records(),
        "position.path",
        "position.offset",
        "head",
        "payload",
    )
    assert [
        header + payload + b"\r\n\r\n" for _, _, header, payload in restored
    ] == EXTERNAL_WARC_RECORDS * 2
    assert external_archive.payloads().count() == 3


@pytest.mark.parametrize("kept_bytes", [20, -6])
def test_truncated_file_raises_error(spark, tmp_path, kept_bytes):
    (tmp_path / "cut.warc").write_bytes(EXTERNAL_WARC_RECORDS[2][:kept_bytes])
    with pytest.raises(PySparkException, match="no whole WARC record"):
        read_warc(list_warc(spark, str(tmp_path))).collect()


def test_digests_are_verified_on_write_and_read(spark, archive, tmp_path):
    overrides = {"payload": F.lit(b"something else")}
    tampered_df = build_response_records(
        make_df(spark, PAGE_SCHEMA, PAGE_ROWS[:1]), START_TIME
    ).withColumns(overrides)
    with pytest.raises(Exception, match="contradicts its digest"):
        Archive(spark, str(tmp_path / "forged")).store(tampered_df)
    archive.headers().write.parquet(str(tmp_path / "headers"))
    archive.payloads().withColumns(overrides).write.parquet(str(tmp_path / "payloads"))
    with pytest.raises(PySparkException, match="missing or altered"):
        Archive(spark, str(tmp_path)).records().collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    empty_archive = Archive(spark, str(tmp_path))
    empty_archive.store(
        build_response_records(make_df(spark, PAGE_SCHEMA, []), START_TIME)
    )
    assert (
        export_and_list_records(
            empty_archive.records_with_revisits(), tmp_path / "warc"
        )
        == []
    )
