"""Archive all frozen files as a raw fallback copy, without filters or manifests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.compression import compressed_payload_columns
from snapfleet.functions.text import byte_length
from snapfleet.keys import SERVER_KEY
from snapfleet.plans.joins import not_among
from snapfleet.sources.fleet import SCHEMAS
from snapfleet.sources.payloads import PayloadSelection, replace_payload_with_address
from snapfleet.sources.tables import TableSet

_FILE_PATH_KEY = [*SERVER_KEY, "file_path"]

ARCHIVE_TABLES = {
    "archives": f"{SCHEMAS['repo_objects']}, file_path string, raw_size bigint, gz_size bigint, sha1 string"
}


def archive_to_table(frozen_files: DataFrame, folder: str) -> DataFrame:
    """Gzip every readable frozen file into the `archives` table under `folder`.

    Includes files a snapshot would skip: unrecognized paths, name collisions and the rest of a failed table.
    Each file is read once to compute its archive, both sizes and its hash. Reruns append only new paths.
    Use `snapfleet.jobs.extract` to extract the files again.
    """
    table_set = TableSet(frozen_files.sparkSession, folder, ARCHIVE_TABLES)
    paths = (
        replace_payload_with_address(frozen_files)
        .groupBy(*_FILE_PATH_KEY)
        .agg(F.min("address").alias("address"))
    )
    new_files = PayloadSelection(
        not_among(paths, table_set.read("archives"), _FILE_PATH_KEY),
        frozen_files.schema,
    )

    def stage_archives(files: DataFrame) -> str:
        object_path = F.concat("file_path", F.lit(".gz")).alias("object_path")
        archives = files.dropna(subset="payload").select(
            *_FILE_PATH_KEY, object_path, "modified_at", *compressed_payload_columns()
        )
        return table_set.stage(
            "archives", archives.withColumn("gz_size", byte_length("payload"))
        )

    table_set.commit(append={"archives": new_files.waves().run(stage_archives)})
    return table_set.read("archives").select(
        *SERVER_KEY, "file_path", "object_path", "raw_size", "gz_size", "sha1"
    )
