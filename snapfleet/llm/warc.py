"""Write pages to Zstandard-compressed WARC archives and read the archives as DataFrames."""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfleet.functions.compression import CHUNK_BYTES
from snapfleet.llm.frames import iter_row_tuples, split_batches
from snapfleet.llm.warc_format import (
    MAX_RECORD_BYTES,
    compress_records,
    labelled_digest,
    load_dictionary_decompressor,
    read_records,
    serialize_record,
)
from snapfleet.plans.joins import lookup_join
from snapfleet.plans.scratch import pin, qualify_path
from snapfleet.plans.tasks import (
    flat_map_rows,
    reduce_sorted_groups,
    create_local_df,
    estimate_transfer_tasks,
)
from snapfleet.sources.listing import list_files
from snapfleet.sources.storage import Storage

_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_FRAMES_PER_WRITE = 32
_ARCHIVE_SCHEMA = "path string, n_bytes bigint, longest bigint"
_RECORD_SCHEMA = "offset bigint, n_bytes bigint, headers map<string, string>, payload binary, error string"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
    storage: Storage = Storage(),
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row and return each archive's `path`, `n_bytes` and `longest`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written
    as a response record and the others as revisit records. Null ids sort first, and rows tied for the
    largest id are all written as responses. A null `html` is treated as empty and a null `url` as
    `about:blank`. Other columns are ignored, and an empty DataFrame writes no files.

    Each task writes one archive atomically, and a retried task overwrites it, so `folder` must be
    empty. `longest` is the size of the archive's largest record.
    """
    folder = qualify_path(pages.sparkSession, folder)
    if storage.children(folder):
        raise FileExistsError(f"{folder} is not empty")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url"),
        payload,
        F.sha2(payload, 256),
    )
    rows = rows.toDF("page_id", "url", "payload", "content")
    originals = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    rows = lookup_join(rows, pin(originals), ["content"], "left")
    rows = rows.select("page_id", "url", "payload", "content", "original_id")
    stamp = (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return pin(
        rows.mapInArrow(
            partial(_write_archive, storage, folder, stamp), _ARCHIVE_SCHEMA
        )
    )


def list_warc(
    spark: SparkSession, folder: str, storage: Storage = Storage()
) -> DataFrame:
    """Return the `path` and `n_bytes` of every `.warc.zst` file under `folder`."""
    files = list_files(
        create_local_df(spark, [(qualify_path(spark, folder),)], "folder string"),
        storage,
    )
    archives = files.where(F.col("relative_path").endswith(".warc.zst"))
    return pin(
        archives.select(
            F.concat_ws("/", "folder", "relative_path").alias("path"), "n_bytes"
        )
    )


def read_warc(
    archives: DataFrame,
    max_record_bytes: int = MAX_RECORD_BYTES,
    storage: Storage = Storage(),
) -> DataFrame:
    """Read the records of the given archives (`path`, `n_bytes`), streaming one frame at a time.

    Each row has `path`, the frame's `offset` and `n_bytes`, `headers` keyed by lowercase name, and the
    `payload` with HTTP headers and chunked encoding removed. A frame that is corrupt, is too large, or
    does not contain exactly one record with valid headers, length and digests gets an `error` instead,
    and subsequent records are still read. Empty archives and null paths produce no rows.

    `max_record_bytes` guards against external frames that would exhaust task memory when decompressed.
    If the `longest` column from `write_warc` is present, the limit is raised to fit that record.
    """

    def read_archive(path: str, limit: int) -> Iterator[tuple]:
        return map(tuple, read_records(storage.chunks(path), limit))

    archives = archives.where(F.col("path").isNotNull())
    longest = (
        F.col("longest").try_cast("bigint")
        if "longest" in archives.columns
        else F.lit(0)
    )
    paths = archives.select(
        "path", F.greatest(longest, F.lit(max_record_bytes)).alias("limit")
    )
    paths = paths.repartitionByRange(
        estimate_transfer_tasks(archives, "n_bytes"), "path"
    )
    return flat_map_rows(paths, read_archive, ["path", "limit"], _RECORD_SCHEMA).drop(
        "limit"
    )


def read_warc_at(
    ranges: DataFrame,
    max_record_bytes: int = MAX_RECORD_BYTES,
    storage: Storage = Storage(),
) -> DataFrame:
    """Like `read_warc`, but read frame-aligned byte ranges (`path`, `offset`, `n_bytes`), as listed in an index.

    Only those ranges and the dictionary are decompressed, so many tasks can read one large archive in
    parallel. A partially covered frame gets an `error`, ranges containing a null are dropped, and
    duplicate ranges are read again. Other columns are ignored.
    """

    def read_ranges(
        key: tuple[str], file_ranges: Iterator[tuple[int, int]]
    ) -> Iterator[tuple]:
        with storage.open(*key) as file:
            decompressor = load_dictionary_decompressor(
                _read_chunks(file, 0, file.size()), max_record_bytes
            )
            for offset, n_bytes in file_ranges:
                chunks = _read_chunks(file, offset, n_bytes)
                yield from map(
                    tuple, read_records(chunks, max_record_bytes, offset, decompressor)
                )

    ranges = pin(ranges.select("path", "offset", "n_bytes").dropna())
    partitioned = ranges.repartitionByRange(
        estimate_transfer_tasks(ranges, "n_bytes"), "path", "offset"
    )
    return reduce_sorted_groups(
        partitioned.sortWithinPartitions("path", "offset"),
        read_ranges,
        ["path"],
        ["offset", "n_bytes"],
        _RECORD_SCHEMA,
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit record, with the size and SHA-1 of its resolved payload.

    `refers_to` is the `page_id` of the response that a revisit references. If that response is not in
    `records`, the size, digest and `refers_to` are null. Corrupt frames are kept, with only `path`,
    `offset`, `n_bytes` and `error` populated.
    """
    get_header = F.col("headers").getItem
    is_revisit = F.col("record_type") == "revisit"
    metadata = records.select(
        get_header("warc-page-id").try_cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        get_header("warc-type").alias("record_type"),
        F.coalesce(get_header("warc-refers-to"), get_header("warc-record-id")).alias(
            "response_id"
        ),
        get_header("warc-target-uri").alias("url"),
        "path",
        "offset",
        "n_bytes",
        "error",
    )
    metadata = pin(
        metadata.where("record_type IN ('response', 'revisit') OR error IS NOT NULL")
    )
    response_fields = F.struct("page_id", "payload_bytes", "payload_digest")
    responses = (
        metadata.where(~is_revisit)
        .groupBy("response_id")
        .agg(F.max(response_fields).alias("response"))
    )
    return lookup_join(metadata, responses, ["response_id"], "left").select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        F.when(is_revisit, F.col("response.page_id")).alias("refers_to"),
        "url",
        "path",
        "offset",
        "n_bytes",
        "error",
    )


def _read_chunks(file: pa.NativeFile, offset: int, n_bytes: int) -> Iterator[bytes]:
    end = min(offset + n_bytes, file.size())
    return (
        file.read_at(min(CHUNK_BYTES, end - start), start)
        for start in range(offset, end, CHUNK_BYTES)
    )


def _write_archive(
    storage: Storage, folder: str, stamp: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    longest = 0

    def serialize_and_track_size(page: tuple) -> bytes:
        nonlocal longest
        record = _build_page_record(stamp, *page)
        longest = max(longest, len(record))
        return record

    records = map(
        serialize_and_track_size, iter_row_tuples(split_batches(batches, "payload"))
    )
    if first := next(records, None):
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.zst"
        frames = compress_records(chain([first], records))
        n_bytes = storage.write(path, map(b"".join, batched(frames, _FRAMES_PER_WRITE)))
        yield pa.record_batch(
            {"path": [path], "n_bytes": [n_bytes], "longest": [longest]}
        )


def _build_page_record(
    stamp: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content_hash: str,
    original_id: int | None,
) -> bytes:
    def build_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_page_id}/{content_hash}').urn}>"

    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": stamp,
        "WARC-Target-URI": re.sub(
            r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers["WARC-Page-ID"] = str(page_id)
    if is_revisit:
        headers |= {
            "WARC-Profile": _SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": build_record_id(original_id),
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return serialize_record(
        headers, http_headers.encode() + (b"" if is_revisit else payload)
    )
