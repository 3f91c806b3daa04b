"""Decompress entire repositories without using their manifests, e.g. when the manifests are lost.

Both jobs assign each archive a `state`: `unreadable`, `corrupt` or `ok`. A damaged archive stages
no content and does not block other archives.
"""

import zlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.compression import CHUNK_BYTES, Digest, gunzip_chunks
from snapfleet.keys import OBJECT_KEY
from snapfleet.plans.joins import not_among
from snapfleet.plans.scratch import pin, qualify_path
from snapfleet.plans.tasks import flat_map_rows, map_rows
from snapfleet.sources.objects import TableObjects
from snapfleet.sources.storage import Storage
from snapfleet.sources.tables import TableSet
from snapfleet.sources.transfers import EXTRACT_RESULT_SCHEMA, extract_archive

STAGING_TABLES = {
    "staged": """
        server_id bigint, object_path string, state string, staged_path string, raw_size bigint,
        sha1 string, chunk int, payload binary""",
    "damaged": "server_id bigint, object_path string, state string",
}


def extract_to_table(objects: DataFrame, staging_path: str) -> DataFrame:
    """Decompress a Parquet table's archives into `staged` under `staging_path`, listing failures in `damaged`.

    Files of any size are staged as 4 MiB rows with a zero-based `chunk` index, so Spark jobs
    can read them without the overhead of millions of small files. Reruns are incremental: only
    new archives are extracted, and existing rows are left unchanged.
    """
    staging_tables = TableSet(objects.sparkSession, staging_path, STAGING_TABLES)
    new_objects = TableObjects(objects)
    if staging_tables.version:
        new_objects = new_objects.among(
            not_among(
                objects.select(*OBJECT_KEY), staging_tables.read("staged"), OBJECT_KEY
            ),
            OBJECT_KEY,
        )

    def stage_archives(archives: DataFrame) -> str:
        output_schema = (
            "state string, raw_size bigint, sha1 string, chunk int, payload binary"
        )
        chunks = flat_map_rows(
            _select_archives(archives), _iter_staged_chunks, ["payload"], output_schema
        )
        return staging_tables.stage(
            "staged",
            _select_extraction_results(
                chunks, F.col("state"), "raw_size", "sha1", "chunk", "payload"
            ),
        )

    staged = new_objects.payloads().run(stage_archives)
    damaged = (
        staging_tables.read("staged", staged)
        .where(F.col("state") != "ok")
        .select(*OBJECT_KEY, "state")
    )
    staging_tables.commit(
        append={"staged": staged, "damaged": staging_tables.stage("damaged", damaged)}
    )
    return (
        staging_tables.read("staged")
        .where(F.col("chunk") == 0)
        .drop("chunk", "payload")
    )


def extract_to_files(
    objects: DataFrame, folder: str, storage: Storage | None = None
) -> DataFrame:
    """Decompress each archive to `<folder>/<server_id>/<staged_path>` for use outside Spark."""
    storage = storage or Storage()
    root = qualify_path(objects.sparkSession, folder, storage.filesystem)

    def extract(server_id: int, object_path: str, payload: bytes | None) -> tuple:
        return extract_archive(
            storage, lambda: [payload], root, f"{server_id}/{object_path[:-3]}", None
        )

    extracted = map_rows(
        _select_archives(objects),
        extract,
        [*OBJECT_KEY, "payload"],
        EXTRACT_RESULT_SCHEMA,
        storage.threads_for(root),
    )
    state = F.when(F.col("is_unreadable"), "unreadable").otherwise(F.col("verdict"))
    return pin(
        _select_extraction_results(
            extracted,
            state,
            F.col("n_bytes").alias("raw_size"),
            F.col("actual_sha1").alias("sha1"),
        )
    )


def _iter_staged_chunks(archive: bytes | None) -> Iterator[tuple]:
    """Yield each indexed chunk with the archive's state, size and hash. Always yields at least one row.

    The whole archive is validated first, since a damaged one must not stage any content. Only the
    first chunk is buffered during validation, so multi-chunk archives are decompressed twice.
    """
    digest = Digest()
    chunks = digest.watch(_iter_fixed_size_chunks(archive))
    try:
        first_chunk = next(chunks)
        n_remaining = sum(1 for _ in chunks)
    except zlib.error:
        yield "unreadable" if archive is None else "corrupt", None, None, 0, None
        return
    for index, chunk in enumerate(
        _iter_fixed_size_chunks(archive) if n_remaining else [first_chunk]
    ):
        yield "ok", digest.n_bytes, digest.sha1, index, chunk


def _iter_fixed_size_chunks(archive: bytes | None) -> Iterator[bytes]:
    buffer = bytearray()
    for chunk in gunzip_chunks([archive]):
        buffer += chunk
        if len(buffer) > CHUNK_BYTES:
            yield bytes(buffer[:CHUNK_BYTES])
            del buffer[:CHUNK_BYTES]
    yield bytes(buffer)


def _select_archives(objects: DataFrame) -> DataFrame:
    archives = objects.where(F.col("object_path").endswith(".gz"))
    return archives.select(
        *OBJECT_KEY, "payload", F.col("payload").isNull().alias("is_unreadable")
    )


def _select_extraction_results(
    extracted: DataFrame, state: Column, *extra_columns: Column | str
) -> DataFrame:
    staged_path = F.when(
        state == "ok", F.left("object_path", F.length("object_path") - 3)
    )
    return extracted.select(
        *OBJECT_KEY,
        state.alias("state"),
        staged_path.alias("staged_path"),
        *extra_columns,
    )
