"""A sink for JSON documents that are too large to assemble in one row.

The input has one row per document line. Lines are sorted and compressed across the cluster.
Since gzip members can be concatenated, a single task then just streams the chunks into the file.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice
from tempfile import SpooledTemporaryFile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.compression import CHUNK_BYTES, gunzip_chunks, gzip_bytes
from snapfleet.plans.tasks import reduce_sorted_groups, parallelism
from snapfleet.sources.storage import Storage
from snapfleet.uris import safe_join

LINES_PER_CHUNK = 50_000
_LINES_PER_TASK = 1_000_000


def json_line(
    path: list[Column | str], text: Column | str, inside: str, opens: str = ""
) -> Column:
    """Build a struct for one line of a JSON document. String arguments are treated as literals.

    Lines are ordered by `path`. `inside` holds the closing brackets of the enclosing objects and
    arrays, outermost first, and `opens` holds the closing brackets of those that `text` leaves open.
    Commas and closing brackets are inserted when the document is written.
    """
    # Escape path segments so they cannot contain the separator and a subtree's lines sort contiguously.
    segments = (
        F.replace(F.lit(segment), F.lit("\0"), F.lit("\0\1")) for segment in path
    )
    return F.struct(
        F.concat_ws("\0\0", *segments).alias("path"),
        F.lit(text).alias("text"),
        F.lit(len(inside)).alias("depth"),
        F.lit(inside + opens).alias("unclosed"),
    )


def write_documents(
    lines: DataFrame,
    n_lines: int,
    keys: list[str],
    root: str,
    file_names: list[str],
    storage: Storage,
) -> DataFrame:
    """Write each key's lines to `<root>/<key>/.../<file name>`, once for each of `file_names` in order.

    Returns the keys with the `gz_size` written. Each line is indented by its depth. `n_lines` is
    an approximate line count used to choose the number of partitions.
    """
    n_partitions = max(n_lines // _LINES_PER_TASK, parallelism(lines.sparkSession))
    sorted_lines = lines.repartitionByRange(
        n_partitions, *keys, "path"
    ).sortWithinPartitions(*keys, "path")
    chunk_schema = (
        "path string, depth int, unclosed string, is_open boolean, piece binary"
    )
    chunks = reduce_sorted_groups(
        sorted_lines,
        _compress_lines,
        keys,
        ["path", "depth", "unclosed", "text"],
        chunk_schema,
    )

    def write_document(key: tuple, chunk_rows: Iterator[tuple]) -> Iterator[tuple]:
        # Buffer the chunks: the iterator is single-pass, but a failed upload must restart from the beginning.
        with SpooledTemporaryFile(16 * CHUNK_BYTES) as document:
            for chunk in _joined(chunk_rows):
                document.write(chunk)

            def upload(uri: str) -> int:
                document.seek(0)
                return storage.write(
                    uri, iter(partial(document.read, CHUNK_BYTES), b"")
                )

            for name in file_names:
                gz_size = storage.retrying(
                    partial(upload, safe_join(root, "/".join(map(str, [*key, name]))))
                )
        yield (gz_size,)

    sorted_chunks = chunks.repartition(n_partitions, *keys).sortWithinPartitions(
        *keys, "path"
    )
    return reduce_sorted_groups(
        sorted_chunks,
        write_document,
        keys,
        ["depth", "unclosed", "is_open", "piece"],
        "gz_size bigint",
    )


def read_lines(storage: Storage, uri: str) -> Iterator[tuple[int, str]]:
    """Yield the depth and text of each line of a written document, using bounded memory."""
    remainder = b""
    for chunk in chain(gunzip_chunks(storage.chunks(uri)), [b"\n"]):
        *complete_lines, remainder = (remainder + chunk).split(b"\n")
        for line in complete_lines:
            text = line.lstrip(b" ")
            yield len(line) - len(text), text.decode()


def _compress_lines(_: tuple, lines: Iterator[tuple]) -> Iterator[tuple]:
    """Compress batches of consecutive lines into gzip members, with the metadata needed to concatenate them."""
    while batch := list(islice(lines, LINES_PER_CHUNK)):
        fragments = [batch[0][3]]
        for (_, _, unclosed, previous_text), (_, depth, _, text) in zip(
            batch, batch[1:]
        ):
            fragments += [_separator(unclosed, previous_text[-1] in "{[", depth), text]
        (path, depth, _, _), (_, _, unclosed, last_text) = batch[0], batch[-1]
        yield path, depth, unclosed, last_text[-1] in "{[", gzip_bytes(
            "".join(fragments).encode()
        )


def _joined(chunk_rows: Iterable[tuple]) -> Iterator[bytes]:
    previous_state = None
    for depth, unclosed, is_open, chunk in chunk_rows:
        if previous_state:
            yield gzip_bytes(_separator(*previous_state, depth).encode())
        yield chunk
        previous_state = unclosed, is_open
    yield gzip_bytes(previous_state[0][::-1].encode())


def _separator(unclosed: str, is_open: bool, next_depth: int) -> str:
    closing_brackets = unclosed[next_depth:][::-1]
    comma = "" if is_open and not closing_brackets else ","
    return f"{closing_brackets}{comma}\n{' ' * next_depth}"
