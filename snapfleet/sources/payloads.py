"""Read selected payloads with Spark's Parquet scan, without shuffling them.

A job selects rows by their metadata columns and an `address`: a Parquet file and a row index. The
addresses are encoded as 64-row bitmasks and split into size-limited batches (waves). Each wave scans
only the files it references and broadcast-joins them with its masks.

A repository's own packs are too numerous for this, so their addresses are sent to tasks that read them directly.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapfleet.functions.paths import extract_uri_path, percent_decode
from snapfleet.keys import OBJECT_KEY
from snapfleet.plans.joins import lookup_join, never_broadcast, not_among, union
from snapfleet.plans.scratch import pin
from snapfleet.plans.tasks import TASK_BYTES, parallelism, read_with
from snapfleet.plans.waves import Waves
from snapfleet.sources.packs import read_packs
from snapfleet.sources.storage import Storage

ADDRESS_TYPE = "struct<file: string, row: bigint>"

# Per-wave limits: the maximum broadcast size, and the file count beyond which no more masks are added.
WAVE_BYTES = 32 << 20
WAVE_FILES = 10_000
# Maximum number of masks per materialized part file. A part file is never split across waves.
PIECE_MASKS = 30_000

# Hadoop keeps a checksum sidecar for each local file and rejects the whole file if one byte is
# corrupt. Each archive has its own checksums, which confine corruption to that archive.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_TOLERANT_READ_OPTIONS = {
    "ignoreCorruptFiles": "true",
    "ignoreMissingFiles": "true",
    **NO_CHECKSUM_OPTIONS,
}
_MASK_BYTES = 64
# Processing one archive in a pack takes about as long as transferring this many bytes.
_ARCHIVE_COST_BYTES = 4 << 10


@dataclass(frozen=True)
class PayloadSelection:
    """The payloads referenced by `rows`, which must have `address` and `server_id` columns.

    `stored` is the read schema for their files. If `packs` (the directory of a repository's own
    packs) is set, a corrupt or missing file affects only its own rows; otherwise it is an error.
    With `packs`, the rows must be objects with their payload size in `stored_bytes`, and must be
    materialized before calling `waves`.
    """

    rows: DataFrame
    stored: StructType | str
    packs: str | None = None

    def waves(self, *extra_cols: str) -> Waves:
        """Return the stored row at each address, once per distinct combination of `extra_cols` in `rows`.

        These columns are broadcast with the masks, so include only what the stored row cannot provide.
        Objects in `packs` are read without masks and keep their key from `rows`.
        """
        if not self.packs:
            return self._scanned(self.rows, extra_cols)
        is_in_pack = F.col("address.file").startswith(f"{self.packs}/")
        columns = dict.fromkeys([*OBJECT_KEY, "address", *extra_cols])
        cost_bytes = F.sum(
            F.when(is_in_pack, F.zeroifnull("stored_bytes") + _ARCHIVE_COST_BYTES)
        )
        cost_bytes, n_shared = self.rows.agg(
            F.zeroifnull(cost_bytes), F.count_if(~is_in_pack)
        ).first()
        n_tasks = max(
            math.ceil(cost_bytes / TASK_BYTES), parallelism(self.rows.sparkSession)
        )
        pack_waves = Waves.of(
            read_packs(self.rows.where(is_in_pack).select(*columns), n_tasks)
        )
        if not n_shared:
            return pack_waves
        shared_waves = self._scanned(self.rows.where(~is_in_pack), extra_cols).map(
            lambda wave: wave.select(*columns, "payload")
        )
        return pack_waves + shared_waves if cost_bytes else shared_waves

    def reduced(
        self,
        step: Callable[[DataFrame], DataFrame],
        *extra_cols: str,
        keys: Sequence[str] = (),
    ) -> DataFrame:
        """Return all rows with the columns that `step` derives from each `payload` and its `extra_cols`.

        Unreadable rows are retried once in case the error was transient. If they still fail, they
        get a `loss` value instead: `missing` if there is no address or file, otherwise `corrupt`.
        Pass `keys` if the only input columns needed are keys that the stored rows also contain. If
        every row is read and its keys match, this skips joining the results back to the input.
        """
        lookup_key = F.struct(_file_key(), "address.row", *extra_cols).alias("pick")

        def compute_results(rows: DataFrame) -> DataFrame:
            waves = replace(self, rows=rows).waves(*extra_cols)
            waves = waves.map(
                lambda wave: wave.select(lookup_key, "payload", *extra_cols, *keys)
            )
            results = waves.map(lambda wave: step(wave).drop("payload", *extra_cols))
            return results.pinned().withColumn("state", F.lit("read"))

        rows = pin(self.rows).select("*", lookup_key)
        results, expected_rows = compute_results(rows), rows.where(
            F.col("address.row").isNotNull()
        )
        if keys and _fingerprint_rows(results, "pick", *keys) == _fingerprint_rows(
            rows, "pick", *keys
        ):
            return results.withColumn("loss", F.lit(None).cast("string")).drop(
                "pick", "state"
            )
        if self.packs and results.count() < expected_rows.count():
            unread_rows = pin(
                not_among(expected_rows, never_broadcast(results), ["pick"])
            )
            retry_results = compute_results(unread_rows)
            results = union(
                results,
                retry_results,
                _classify_unread_rows(not_among(unread_rows, retry_results, ["pick"])),
            )
        results = results.drop(*keys)
        rows = rows.drop(*{*results.columns} - {"pick"})
        failure_reason = F.nullif(F.coalesce("state", F.lit("missing")), F.lit("read"))
        return (
            lookup_join(rows, never_broadcast(results), ["pick"], "left")
            .withColumn("loss", failure_reason)
            .drop("pick", "state")
        )

    def _scanned(self, rows: DataFrame, extra_cols: tuple[str, ...]) -> Waves:
        spark = rows.sparkSession
        masks = pin(
            _build_row_bitmasks(rows, extra_cols), maxRecordsPerFile=PIECE_MASKS
        )

        def read_wave(mask_files: list[str]) -> DataFrame:
            return self._joined(scan(spark, mask_files, masks.schema), extra_cols)

        return Waves(
            spark,
            tuple(
                partial(read_wave, mask_files)
                for mask_files in _split_into_waves(masks)
            ),
        )

    def _joined(self, masks: DataFrame, extra_cols: tuple[str, ...]) -> DataFrame:
        agg_exprs = (
            F.zeroifnull(F.sum("n_bytes")),
            F.collect_set("file"),
            F.min("first_server"),
            F.max("last_server"),
        )
        n_bytes, files, *server_id_bounds = masks.agg(*agg_exprs).first()
        options = (_TOLERANT_READ_OPTIONS if self.packs else {}) | _base_path_option(
            files
        )
        # The range filter lets Parquet statistics prune the row groups of other servers.
        stored_rows = scan(masks.sparkSession, files, self.stored, **options).where(
            F.col("server_id").between(*server_id_bounds)
        )
        stored_rows = stored_rows.withColumn("address", current_row_address()).drop(
            *extra_cols
        )

        masks = masks.select(_file_key("file"), "word", "bits", *extra_cols)
        masks = F.broadcast(masks) if n_bytes <= WAVE_BYTES else never_broadcast(masks)
        join_condition = (_file_key() == F.col("file_key")) & F.expr(
            "shiftright(address.row, 6) = word"
        )
        join_condition &= F.expr("bit_get(bits, int(address.row & 63)) = 1")
        return stored_rows.join(
            masks, join_condition, "inner" if extra_cols else "left_semi"
        ).drop("file_key", "word", "bits")


def scan(
    spark: SparkSession, paths: list[str], schema: StructType | str, **options: str
) -> DataFrame:
    """Read any number of Parquet files or directories, escaping glob characters in their paths."""
    escaped_paths = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths)
    return spark.read.schema(schema).options(**options).parquet(*escaped_paths)


def scan_packs(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    """Recursively scan `folders` and return every readable row with its `address`."""
    return scan(
        spark, folders, schema, recursiveFileLookup="true", **_TOLERANT_READ_OPTIONS
    ).withColumn("address", current_row_address())


def current_row_address() -> Column:
    """Return the address (file path and row index) of the current row in a Parquet scan."""
    return F.struct(percent_decode("_metadata.file_path"), "_metadata.row_index").cast(
        ADDRESS_TYPE
    )


def replace_payload_with_address(table: DataFrame) -> DataFrame:
    """Replace the `payload` column of a Parquet-backed table with each row's `address`."""
    return (
        table
        if "address" in table.columns
        else table.withColumn("address", current_row_address())
    ).drop("payload")


def with_payloads(rows: DataFrame, folders: list[str]) -> DataFrame:
    """Add the `payload` at each row's address under `folders`, or null if it is unreadable.

    Unlike `PayloadSelection`, this returns a single lazy DataFrame, at the cost of a regular join.
    """
    join_key = F.struct(_file_key(), "address.row").alias("place")
    payloads = scan_packs(rows.sparkSession, folders, "payload binary").select(
        join_key, "payload"
    )
    return (
        rows.select("*", join_key)
        .join(never_broadcast(payloads), "place", "left")
        .drop("place")
    )


def _file_key(file: str = "address.file") -> Column:
    return F.xxhash64(extract_uri_path(file)).alias("file_key")


def _fingerprint_rows(rows: DataFrame, *columns: str) -> tuple:
    """Return the row count and a hash of `columns` that is independent of row order."""
    return tuple(
        rows.agg(
            F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(20, 0)"))
        ).first()
    )


def _build_row_bitmasks(rows: DataFrame, extra_cols: tuple[str, ...]) -> DataFrame:
    """Build a `bits` mask of selected rows per `file`, 64-row block (`word`) and `extra_cols`, clustered by file."""
    word = F.shiftright("address.row", 6).alias("word")
    bit = F.expr("shiftleft(1L, int(address.row & 63))")
    server_id_bounds = F.min("server_id").alias("first_server"), F.max(
        "server_id"
    ).alias("last_server")
    rows_by_word = rows.dropna(subset="address").groupBy(
        F.col("address.file").alias("file"), word, *extra_cols
    )
    masks = rows_by_word.agg(F.bit_or(bit).alias("bits"), *server_id_bounds)
    n_bytes = _MASK_BYTES + F.octet_length(F.concat_ws("", *extra_cols))
    return (
        masks.withColumn("n_bytes", n_bytes)
        .hint("rebalance", "file")
        .sortWithinPartitions("file", "word")
    )


def _split_into_waves(masks: DataFrame) -> Iterator[list[str]]:
    """Group the part files of materialized masks, in path order, into one or more wave-sized lists."""
    mask_file = percent_decode("_metadata.file_path").alias("piece")
    mask_file_stats = masks.groupBy(mask_file).agg(
        F.sum("n_bytes"), F.size(F.collect_set("file"))
    )
    wave, wave_bytes, wave_files = [], 0, 0
    for path, n_bytes, n_files in sorted(mask_file_stats.collect()):
        if wave and (
            wave_bytes + n_bytes > WAVE_BYTES or wave_files + n_files > WAVE_FILES
        ):
            yield wave
            wave, wave_bytes, wave_files = [], 0, 0
        wave.append(path)
        wave_bytes = wave_bytes + n_bytes
        wave_files = wave_files + n_files
    yield wave


def _base_path_option(files: list[str]) -> dict[str, str]:
    """Return the `basePath` option that preserves partition columns, if all files belong to one table."""
    base_paths = {re.sub(r"(/[^/=]+=[^/]*)*/[^/]*\Z", "", file) for file in files}
    return {"basePath": base_paths.pop()} if len(base_paths) == 1 else {}


def _classify_unread_rows(unread_rows: DataFrame) -> DataFrame:
    """Return each row's `pick` key, with `state` set to `corrupt` if its file exists and null otherwise."""
    storage = Storage()
    exists = read_with(
        lambda file: (storage.retrying(partial(storage.exists, file)),),
        F.col("file"),
        "yes boolean",
    )
    lookup_keys = unread_rows.select("pick", "address.file").distinct()
    file_states = (
        lookup_keys.select("file")
        .distinct()
        .withColumn("state", F.when(exists["yes"], "corrupt"))
    )
    return pin(lookup_join(lookup_keys, file_states, ["file"], "left").drop("file"))
