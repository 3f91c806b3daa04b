"""Operations on repository objects: filter, measure, verify, copy and extract."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.compression import content_digest, content_text
from snapfleet.functions.paths import extract_data_directory
from snapfleet.functions.text import byte_length
from snapfleet.keys import OBJECT_KEY
from snapfleet.plans.joins import among, among_few, never_broadcast
from snapfleet.plans.scratch import pin
from snapfleet.plans.tasks import map_rows
from snapfleet.plans.waves import Waves
from snapfleet.sources.payloads import PayloadSelection, replace_payload_with_address
from snapfleet.sources.storage import Storage
from snapfleet.sources.transfers import (
    DESTINATION_COLUMNS,
    EXTRACT_RESULT_SCHEMA,
    extract_archive,
)

OBJECT_SCHEMA = "server_id bigint, object_path string, payload binary"


class Objects(ABC):
    """A lazily read collection of objects. No method shuffles their payloads."""

    @abstractmethod
    def among(self, filter_df: DataFrame, join_keys: list[str]) -> "Objects":
        """Keep the objects that match `filter_df` on `join_keys`. A `snapshot_name` key matches their directory."""

    @abstractmethod
    def sized(self) -> DataFrame:
        """Return each object's key and `gz_size`, reading the payload only if the size is not indexed."""

    @abstractmethod
    def inspected(self, with_text: bool = False) -> DataFrame:
        """Return each object's key, `actual_gz_size`, and its content's `actual_raw_size` and `actual_sha1`.

        The last two, and the content's `text` if requested, are null unless the object is intact.
        `is_present` is true, or null for an object that is indexed but missing from storage.
        """

    @abstractmethod
    def payloads(self) -> Waves:
        """Return the key and `payload` of each readable object."""

    @abstractmethod
    def extract(
        self, files: DataFrame, storage: Storage, threads: int = 1
    ) -> DataFrame:
        """Decompress each file's object to `path` under `root` if its checksum matches the file's `sha1`.

        Every file is returned with a `verdict`, and one failure does not stop the others. Materialize
        the result, or reusing it may repeat the extraction.
        """


@dataclass(frozen=True)
class IndexedObjects(Objects):
    """Objects in Parquet files, located by the addresses in `index`. See `PayloadSelection` for `packs`."""

    index: DataFrame
    packs: str | None = None

    def among(self, filter_df: DataFrame, join_keys: list[str]) -> "IndexedObjects":
        # Avoid broadcasting a list of objects just because it looks small on disk.
        semi_join = among_few if "object_path" in join_keys else among
        return replace(
            self, index=semi_join(with_snapshot_name(self.index), filter_df, join_keys)
        )

    def sized(self) -> DataFrame:
        address_if_size_unknown = F.when(
            F.col("stored_bytes").isNull(), F.col("address")
        )
        selection = self._picked(
            self._places().withColumn("address", address_if_size_unknown)
        )
        sizes = selection.reduced(
            lambda wave: wave.withColumn("measured", byte_length("payload"))
        )
        return sizes.select(
            *OBJECT_KEY, F.coalesce("stored_bytes", "measured").alias("gz_size")
        )

    def inspected(self, with_text: bool = False) -> DataFrame:
        if not self.packs:
            return (
                self.payloads()
                .map(lambda wave: TableObjects(wave).inspected(with_text))
                .pinned()
            )
        results = self._picked(self._places()).reduced(
            partial(with_archive_facts, with_text=with_text), keys=OBJECT_KEY
        )
        is_present = F.when(~F.col("loss").eqNullSafe("missing"), True)
        return results.withColumn("is_present", is_present).drop(
            "address", "stored_bytes", "loss"
        )

    def payloads(self) -> Waves:
        # Object keys in a corrupt pack are unreliable, so take them from the index.
        waves = (
            self._picked(pin(self._places())).waves(*OBJECT_KEY)
            if self.packs
            else self._picked(self.index).waves()
        )
        return waves.map(lambda wave: wave.select(*OBJECT_KEY, "payload"))

    def extract(
        self, files: DataFrame, storage: Storage, threads: int = 1
    ) -> DataFrame:
        def extract_payload(payload: bytes | None, *destination: str) -> tuple:
            return extract_archive(storage, lambda: [payload], *destination)

        def extract_wave(wave: DataFrame) -> DataFrame:
            return map_rows(
                wave,
                extract_payload,
                ["payload", *DESTINATION_COLUMNS],
                EXTRACT_RESULT_SCHEMA,
                threads,
            )

        files_with_address = files.join(
            never_broadcast(self._places()), OBJECT_KEY, "left"
        )
        results = self._picked(files_with_address).reduced(
            extract_wave, *DESTINATION_COLUMNS
        )
        return results.withColumn("verdict", F.coalesce("loss", "verdict")).drop(
            "address", "stored_bytes", "loss"
        )

    def _places(self) -> DataFrame:
        """Return each object's key, `address` and `stored_bytes` (null if the size is not indexed)."""
        indexed_size = (
            F.col("gz_size")
            if "gz_size" in self.index.columns
            else F.lit(None).cast("bigint")
        )
        return self.index.select(
            *OBJECT_KEY, "address", indexed_size.alias("stored_bytes")
        )

    def _picked(self, df: DataFrame) -> PayloadSelection:
        return PayloadSelection(df, OBJECT_SCHEMA, self.packs)


@dataclass(frozen=True)
class TableObjects(Objects):
    """All objects in a table. Filtering requires the table to be read directly from Parquet."""

    table: DataFrame

    def among(self, filter_df: DataFrame, join_keys: list[str]) -> IndexedObjects:
        return IndexedObjects(replace_payload_with_address(self.table)).among(
            filter_df, join_keys
        )

    def sized(self) -> DataFrame:
        return self.table.select(*OBJECT_KEY, byte_length("payload").alias("gz_size"))

    def inspected(self, with_text: bool = False) -> DataFrame:
        objects = self.table.select(
            *OBJECT_KEY, F.lit(True).alias("is_present"), "payload"
        )
        return with_archive_facts(objects, with_text).drop("payload")

    def payloads(self) -> Waves:
        return Waves.of(self.table.select(*OBJECT_KEY, "payload"))

    def extract(
        self, files: DataFrame, storage: Storage, threads: int = 1
    ) -> DataFrame:
        return IndexedObjects(replace_payload_with_address(self.table)).extract(
            files, storage, threads
        )


def with_snapshot_name(df: DataFrame) -> DataFrame:
    """Add the top-level directory of each object or entry as `snapshot_name`."""
    if "object_path" in df.columns:
        return df.withColumn("snapshot_name", extract_data_directory("object_path"))
    if "entry_name" in df.columns:
        return df.withColumn(
            "snapshot_name", F.when(F.col("is_dir"), F.col("entry_name"))
        )
    return df


def with_archive_facts(archives: DataFrame, with_text: bool = False) -> DataFrame:
    """Add the sizes, checksum and optional text of each gzip `payload`, as described in `Objects.inspected`."""
    digest = content_digest("payload")
    metadata_cols = {
        "actual_gz_size": byte_length("payload"),
        "actual_raw_size": digest["raw_size"],
        "actual_sha1": digest["sha1"],
    }
    return archives.withColumns(
        metadata_cols | ({"text": content_text("payload")} if with_text else {})
    )
