"""Tests for WARC archives: round trips, file layout, and handling of synthetic corruption."""

import random
import struct
from hashlib import sha1
from pathlib import Path

import pytest
import zstandard

from snapfleet.llm import queries
from snapfleet.llm.queries_sql import ARCHIVED_PAGES_SQL
from snapfleet.llm.warc import (
    index_pages,
    list_warc,
    read_warc,
    read_warc_at,
    write_warc,
)
from snapfleet.llm.warc_format import (
    compress_records,
    labelled_digest,
    read_records,
    serialize_record,
)
from tests.helpers import assert_same_rows, collect_rows, sql_rows, collect_tuples
from tests.llm.corpora import sort_by_repr, prose, table
from tests.test_storage import CrashAfterWriteStorage

PAGES_SCHEMA = "page_id bigint, url string, html string"
LOCATIONS_SCHEMA = "path string, offset bigint, n_bytes bigint"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:made-up:1>",
    "WARC-Date": "2025-04-01T00:00:00Z",
    "WARC-Target-URI": "https://example.org/",
}
BLOCKS = [" ".join(prose(random.Random(seed), 300)).encode() for seed in range(120)]


def outcomes(*chunks: bytes, **options) -> list:
    return [
        record.error or record.payload for record in read_records(chunks, **options)
    ]


@pytest.fixture(scope="module")
def frames() -> list[bytes]:
    return list(compress_records(serialize_record(HEADERS, block) for block in BLOCKS))


def test_archive_has_dictionary_followed_by_independent_frames(frames):
    assert struct.unpack("<II", frames[0][:8]) == (0x184D2A5D, len(frames[0]) - 8)
    dictionary = zstandard.decompress(frames[0][8:])
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    assert decompressor.decompress(frames[8]) == serialize_record(HEADERS, BLOCKS[7])
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(frames[8])

    archive = b"".join(frames)
    records = list(
        read_records(
            archive[offset : offset + 97] for offset in range(0, len(archive), 97)
        )
    )
    assert [
        archive[record.offset : record.offset + record.n_bytes] for record in records
    ] == frames[1:]
    raw_dict_frame = struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary
    skippable_frame = struct.pack("<II", 0x184D2A50, 0)
    assert (
        [record.payload for record in records]
        == outcomes(raw_dict_frame, frames[1], skippable_frame, *frames[2:])
        == BLOCKS
    )


def test_corruption_is_isolated_to_affected_frame(frames):
    corrupt_frame = frames[2][:50] + bytes([frames[2][50] ^ 1]) + frames[2][51:]
    results = outcomes(
        frames[0],
        frames[1],
        corrupt_frame,
        frames[3],
        b"junk",
        frames[4],
        frames[5][:-9],
    )
    payloads = [result if isinstance(result, bytes) else None for result in results]
    assert payloads == [BLOCKS[0], None, BLOCKS[2], None, BLOCKS[3], None]
    assert all(
        isinstance(result, str)
        for result in outcomes(*frames[1:4]) + outcomes(frames[0][:99])
    )
    assert outcomes(zstandard.compress(b"x" * 9999), max_record_bytes=999) == [
        "the frame holds more than 999 bytes"
    ]
    assert outcomes() == outcomes(b"") == []


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"WARC/1.1", b"WARC/9.9", "version"),
        (b"Content-Length: 4", b"Content-Length: 3", "length of the block"),
        (b"Content-Length: 4", b"Content-Length: 5", "length of the block"),
        (b"Content-Length: 4", b"Content-Length: -4", "content-length is missing"),
        (
            b"Content-Length: 4",
            b"Content-Length: 4\r\ncontent-length: 4",
            "content-length is missing",
        ),
        (b"WARC-Date: 2025", b"WARC-Date: April 2025", "warc-date"),
        (b"WARC-Record-ID", b"Other", "warc-record-id"),
        (b"WARC-Target-URI", b"Other", "warc-target-uri"),
        (b"WARC-Type: ", b"WARC-Type ", "header is malformed"),
        (b"body", b"bodY", "warc-payload-digest"),
        (b"body\r\n\r\n", b"body\r\n\r\nWARC/1.1\r\n", "length of the block"),
    ],
)
def test_headers_and_lengths_are_validated(old, new, error):
    record = serialize_record(
        HEADERS | {"WARC-Payload-Digest": labelled_digest(b"body")}, b"body"
    )
    corrupt_result, valid_result = outcomes(
        zstandard.compress(record.replace(old, new)), zstandard.compress(record)
    )
    assert error in corrupt_result and valid_result == b"body"


@pytest.mark.parametrize(
    ("head", "body", "payload"),
    [
        (
            b"Transfer-Encoding: chunked\r\n\r\n",
            b"2\r\nab\r\nA;x=y\r\n0\r\n3456789\r\n0\r\n\r\n",
            b"ab0\r\n3456789",
        ),
        (b"transfer-encoding: Chunked\n\n", b"2\nab\n0\nTrailer: x\n\n", b"ab"),
        (
            b"Transfer-Encoding: chunked\r\n\r\n",
            b"face\r\nalready undone",
            b"face\r\nalready undone",
        ),
        (b"Server: chunked\r\n\r\n", b"2\r\nab\r\n0\r\n\r\n", b"2\r\nab\r\n0\r\n\r\n"),
    ],
)
def test_decodes_chunked_encoding_with_digest_of_raw_or_decoded_body(
    head, body, payload
):
    def build_response(digest_input: bytes) -> bytes:
        headers = HEADERS | {
            "Content-Type": "application/http",
            "WARC-Payload-Digest": labelled_digest(digest_input),
        }
        return zstandard.compress(
            serialize_record(headers, b"HTTP/1.1 200 OK\r\n" + head + body)
        )

    assert outcomes(build_response(payload), build_response(body)) == [payload, payload]
    assert outcomes(build_response(b"other")) == ["warc-payload-digest does not match"]


def test_single_archive_is_split_across_tasks_by_frame_offset(spark, tmp_path, frames):
    archive = tmp_path / "one.warc.zst"
    path = str(archive)
    size = archive.write_bytes(b"".join(frames))
    locations = [
        (path, record.offset, record.n_bytes) for record in read_records(frames)
    ]
    records_df = read_warc_at(table(spark, locations, LOCATIONS_SCHEMA)).selectExpr(
        "offset", "payload", "spark_partition_id() AS task"
    )
    offsets, payloads, partition_ids = zip(*sorted(collect_tuples(records_df)))
    assert (
        list(offsets) == [location[1] for location in locations]
        and list(payloads) == BLOCKS
        and len(set(partition_ids)) > 1
    )

    edge_cases = [
        (path, offsets[-2], size),
        locations[0],
        locations[0],
        (path, offsets[3], 20),
        (path, None, 9),
        (None, 0, 9),
    ]
    result_df = read_warc_at(table(spark, edge_cases, LOCATIONS_SCHEMA)).selectExpr(
        "payload", "error IS NULL"
    )
    assert collect_tuples(result_df) == sort_by_repr(
        [*((BLOCKS[n], True) for n in (-2, -1, 0, 0)), (None, False)]
    )
    assert collect_tuples(read_warc_at(table(spark, [], LOCATIONS_SCHEMA))) == []


def test_round_trip_survives_task_failures_and_writes_large_duplicates_as_revisits(
    spark, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 90_000
    rows = [
        (1, "a b\r\nc: d", large_html),
        (5, None, large_html),
        (3, "", large_html),
        (3, "", large_html),
        (None, "u", large_html),
    ]
    rows += [
        (6, "u", small_html),
        (7, "u", small_html),
        (8, "u", None),
        (9, "u", ""),
        (10, "u", warc_like_html),
        (10, "u", warc_like_html),
    ]
    pages_df = table(spark, rows, PAGES_SCHEMA)
    output_dir = str(tmp_path / "crawl 100%")
    archives_df = write_warc(pages_df, output_dir, storage=CrashAfterWriteStorage())

    assert collect_tuples(list_warc(spark, output_dir)) == collect_tuples(
        archives_df, "path", "n_bytes"
    )
    assert len(list(Path(output_dir).iterdir())) == archives_df.count()
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 5)
            if html == large_html and page_id != 5
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *type_and_ref, None)
        )
    index_df = index_pages(read_warc(archives_df))
    assert collect_tuples(
        index_df.drop("url", "path", "offset", "n_bytes")
    ) == sort_by_repr(expected)
    assert collect_tuples(
        read_warc_at(index_df.where("page_id IN (5, 7)")), "payload"
    ) == sort_by_repr((html.encode(),) for html in (large_html, small_html))
    assert {("a%20b%0D%0Ac:%20d",), ("about:blank",)} < set(
        collect_tuples(index_df, "url")
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir)


def test_record_size_limit_applies_only_to_external_archives(spark, tmp_path):
    expected = [(1, 40_000, None), (2, 60_000, None)]
    archives_df = write_warc(
        table(spark, [(n, "u", "x" * size) for n, size, _ in expected], PAGES_SCHEMA),
        str(tmp_path),
    )
    internal_df, external_df = (
        index_pages(read_warc(df, 50_000))
        for df in (archives_df, list_warc(spark, str(tmp_path)))
    )
    assert collect_tuples(internal_df, "page_id", "payload_bytes", "error") == expected
    assert collect_tuples(external_df, "page_id", "error") == [
        (1, None),
        (None, "the frame holds more than 50000 bytes"),
    ]


def test_empty_table_writes_no_files(spark, tmp_path):
    assert (
        collect_tuples(
            index_pages(
                read_warc(write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path)))
            )
        )
        == []
    )
    assert not list(tmp_path.iterdir())


def test_warc_round_trip_matches_reference_sql(spark, sample_folder):
    actual = collect_rows(queries.warc_round_trip(spark, sample_folder))
    assert_same_rows(actual, sql_rows(sample_folder, ARCHIVED_PAGES_SQL))
