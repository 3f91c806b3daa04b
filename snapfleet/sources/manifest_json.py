"""Read version 1 JSON manifests: one tree of databases, tables and files per snapshot.

A document is never fully loaded into memory. A task streams through it, emitting one row per node,
and Spark joins the rows from the root down. If a document turns out to be corrupt, no root row
references it, so the rows it has already emitted are unreachable.
"""

import json
import zlib
from collections.abc import Generator, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from snapfleet.functions.compression import CHUNK_BYTES, gunzip_chunks
from snapfleet.functions.names import is_valid_name
from snapfleet.keys import SNAPSHOT_TABLE_KEY, SNAPSHOT_KEY
from snapfleet.plans.joins import lookup_join
from snapfleet.plans.scratch import pin
from snapfleet.plans.tasks import flat_map_rows, estimate_transfer_tasks
from snapfleet.sources.json_stream import JsonStream
from snapfleet.sources.storage import Storage

# Manifest file names within a snapshot directory.
MANIFEST_FILE = "backup.json.gz"
UNCOMPRESSED_MANIFEST_FILE = "backup.json"
FALLBACK_MANIFEST_FILE = "backup.json.copy.gz"

# Maps the size counters of the flat manifests to their JSON field names.
JSON_COUNTERS = {
    "raw_size": "size",
    "gz_size": "bsize",
    "repo_raw_size": "repo_size",
    "repo_gz_size": "repo_bsize",
}


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Schemas for the version 1 manifest format.
_TEXT = StringType()
_NUMBER = LongType()
_TEXTS = ArrayType(StringType())
_COUNTER_FIELDS = dict.fromkeys(JSON_COUNTERS.values(), _NUMBER)
_DEFINITION_SCHEMA = _struct_type(size=_NUMBER, bsize=_NUMBER, sha1=_TEXT)
_FILE_SCHEMA = _struct_type(
    size=_NUMBER, bsize=_NUMBER, sha1=_TEXT, reference=_TEXT, storage=_TEXT
)
_TABLE_SCHEMA = _struct_type(
    **_COUNTER_FIELDS,
    db_dir=_TEXT,
    table_dir=_TEXT,
    backup_status=_TEXT,
    partitions=_TEXTS,
    dirs=_TEXTS,
    reference=_TEXTS,
    storages=_TEXTS,
    metadata=_DEFINITION_SCHEMA,
    files=MapType(_TEXT, _FILE_SCHEMA),
)
_DATABASE_SCHEMA = _struct_type(
    **_COUNTER_FIELDS,
    reference=_TEXTS,
    metadata=MapType(_TEXT, _DEFINITION_SCHEMA),
    tables=MapType(_TEXT, _TABLE_SCHEMA),
)
MANIFEST_SCHEMA = _struct_type(
    **_COUNTER_FIELDS,
    name=_TEXT,
    type=_TEXT,
    version=_NUMBER,
    start_date=_TEXT,
    stop_date=_TEXT,
    reference=_TEXTS,
    filter=MapType(_TEXT, _TEXTS),
    dbs=MapType(_TEXT, _DATABASE_SCHEMA),
)

# For each tree depth: the node's schema and the field that holds its children. Files are the leaves below these.
_NESTING_LEVELS = [
    (MANIFEST_SCHEMA, "dbs"),
    (_DATABASE_SCHEMA, "tables"),
    (_TABLE_SCHEMA, "files"),
]
_OUTCOME_SCHEMA = _struct_type(state=_TEXT, source_file=_TEXT, reason=_TEXT)
# A node is the entry `key` in the JSON object with ID `parent`. `members` is the ID of the object holding its children.
_NODE_SCHEMA = f"""
    depth int, parent bigint, key string, position bigint, members bigint, record string,
    file {_FILE_SCHEMA.simpleString()}"""
# Parsing one compressed byte takes about as long as transferring this many bytes.
_PARSE_COST_FACTOR = 32


@dataclass(frozen=True)
class ManifestTrees:
    """Per-level views of materialized manifest `nodes`. For duplicate sibling keys, the last one is kept.

    Snapshots, databases and tables expose their non-map fields in a `record` struct.
    """

    nodes: DataFrame

    def heads(self) -> DataFrame:
        """Return one root row per snapshot.

        `state` is `missing`, `unreadable`, `unsupported` or `ok`; `source_file` is the file that was
        parsed; `reason` describes the failure. All `record` fields are null unless `state` is `ok`.
        """
        roots = self.nodes.where(F.col("depth") == 0).withColumn(
            "outcome", F.from_json("record", _OUTCOME_SCHEMA)
        )
        return _parse_record(
            roots.select(*SNAPSHOT_KEY, "outcome.*", "members", "record"),
            MANIFEST_SCHEMA,
        )

    def databases(self) -> DataFrame:
        """Return the databases in valid manifests."""
        return _parse_record(
            self._members(self.heads(), 1, "db_name", "members", "record"),
            _DATABASE_SCHEMA,
        )

    def tables(self) -> DataFrame:
        """Return the tables in valid manifests."""
        return _parse_record(
            self._members(self.databases(), 2, "table_name", "members", "record"),
            _TABLE_SCHEMA,
        )

    def files(self) -> DataFrame:
        """Return the files in valid manifests, with their fields flattened into columns."""
        return self._members(self.tables(), 3, "file_name", "file").select(
            *SNAPSHOT_TABLE_KEY, "file_name", "file.*"
        )

    def with_file_counts(self, tables: DataFrame) -> DataFrame:
        """Add an `n_files` column to a subset of the rows from `tables()`."""
        files = self.nodes.where(F.col("depth") == 3).groupBy(
            *SNAPSHOT_KEY, F.col("parent").alias("members")
        )
        with_counts = tables.join(
            files.agg(F.count_distinct("key").alias("n_files")),
            [*SNAPSHOT_KEY, "members"],
            "left",
        )
        return with_counts.fillna(0, "n_files")

    def _members(
        self, parents: DataFrame, depth: int, name_col: str, *columns: str
    ) -> DataFrame:
        last_node = F.max_by(F.struct(*columns), "position").alias("node")
        nodes = self.nodes.where(F.col("depth") == depth).groupBy(
            *SNAPSHOT_KEY, "parent", F.col("key").alias(name_col)
        )
        parent_keys = parents.select(
            *SNAPSHOT_TABLE_KEY[: depth + 1], F.col("members").alias("parent")
        )
        return lookup_join(
            nodes.agg(last_node), parent_keys, [*SNAPSHOT_KEY, "parent"]
        ).select(*SNAPSHOT_TABLE_KEY[: depth + 1], name_col, "node.*")


def read_manifests(files: DataFrame, storage: Storage | None = None) -> ManifestTrees:
    """Parse the manifest of each validly named snapshot, given the top-level `files` of its directory.

    Each row has a `file_name` and either a `payload` or, if `storage` is given, a `path` and `n_bytes`.
    The gzip manifest takes precedence over an uncompressed one, which may be stale. If parsing fails,
    the fallback copy is tried. Corrupt files never fail the job.
    """
    content_col, size = (
        ("path", F.col("n_bytes"))
        if storage
        else ("payload", F.octet_length("payload").cast("bigint"))
    )
    n_tasks = estimate_transfer_tasks(
        files.withColumn("work", size * _PARSE_COST_FACTOR), "work"
    )
    name = F.col("file_name")
    file = F.struct("file_name", F.col(content_col).alias("content"))
    primary = F.max_by(
        file,
        F.when(
            name.isin(MANIFEST_FILE, UNCOMPRESSED_MANIFEST_FILE), name == MANIFEST_FILE
        ),
    )
    fallback = F.max(F.when(name == FALLBACK_MANIFEST_FILE, file))
    candidate_files = F.array_compact(F.array(primary, fallback)).alias("payload")
    candidates = (
        files.where(is_valid_name())
        .repartition(n_tasks, *SNAPSHOT_KEY)
        .groupBy(*SNAPSHOT_KEY)
        .agg(candidate_files)
    )
    return ManifestTrees(
        pin(
            flat_map_rows(
                candidates, partial(manifest_nodes, storage), ["payload"], _NODE_SCHEMA
            )
        )
    )


def manifest_nodes(storage: Storage | None, files: list[dict]) -> Iterator[tuple]:
    """Yield nodes from a snapshot's candidate files until one parses successfully, then yield the root node."""
    id_counter = count()
    reasons = []
    members_id = None
    for file in files:
        name = file["file_name"]
        stream = JsonStream(_read_content_chunks(storage, **file))
        try:
            record, parsed_members_id = yield from _parse_node(
                stream, 0, id_counter, may_be_null=False
            )
            stream.finish()
        except (ValueError, RecursionError, OSError, zlib.error) as error:
            reasons.append(f"{name}: {error}")
            continue
        if record.get("version") == 1:
            root = record | {"state": "ok", "source_file": name}
            members_id = parsed_members_id
        else:
            root = {
                "state": "unsupported",
                "source_file": name,
                "reason": f"version {record.get('version')}",
            }
        break
    else:
        root = {
            "state": "unreadable" if files else "missing",
            "reason": "; ".join(reasons) or "no manifest",
        }
    yield 0, None, None, None, members_id, json.dumps(root), None


def _parse_record(nodes: DataFrame, schema: StructType) -> DataFrame:
    fields = [field for field in schema if not isinstance(field.dataType, MapType)]
    return nodes.withColumn("record", F.from_json("record", StructType(fields)))


def _read_content_chunks(
    storage: Storage | None, file_name: str, content: str | bytes | None
) -> Iterator[bytes]:
    if content is None:
        raise ValueError("the file is unreadable")
    if storage:
        chunks = storage.steady_chunks(content)
    else:
        chunks = (
            content[offset : offset + CHUNK_BYTES]
            for offset in range(0, len(content), CHUNK_BYTES)
        )
    yield from gunzip_chunks(chunks) if file_name.endswith(".gz") else chunks


def _parse_node(
    stream: JsonStream, depth: int, id_counter: Iterator[int], may_be_null: bool = True
) -> Generator[tuple, None, tuple[dict, int | None]]:
    """Yield all descendants of the next node, then return its fields and the parent ID used by its children."""
    (schema, members_field), record, members_id = _NESTING_LEVELS[depth], {}, None
    for name in stream.keys(may_be_null):
        data_type = schema[name].dataType if name in schema.names else None
        if name == members_field:
            yield from _members(
                stream, depth + 1, members_id := next(id_counter), id_counter
            )
        elif isinstance(data_type, MapType):
            for _ in stream.keys():
                _conform_to_schema(stream.value(), data_type.valueType)
        elif data_type is None:
            stream.skip()
        else:
            record[name] = _conform_to_schema(stream.value(), data_type)
    return record, members_id


def _members(
    stream: JsonStream, depth: int, parent_id: int, id_counter: Iterator[int]
) -> Iterator[tuple]:
    for position, key in enumerate(stream.keys()):
        location = depth, parent_id, _conform_to_schema(key, _TEXT), position
        if depth == len(_NESTING_LEVELS):
            yield *location, None, None, _conform_to_schema(
                stream.value(), _FILE_SCHEMA
            )
        else:
            record, members_id = yield from _parse_node(stream, depth, id_counter)
            yield *location, members_id, json.dumps(record), None


def _conform_to_schema(value: object, data_type: DataType) -> object:
    """Validate a JSON value against `data_type`, dropping unknown fields and replacing lone surrogates.

    Raises `ValueError` on a type mismatch. `from_json` alone would coerce a number to a string.
    """
    match data_type, value:
        case _, None:
            return None
        case StringType(), str():
            return value if value.isascii() else value.encode(errors="replace").decode()
        case LongType(), int() if (
            not isinstance(value, bool) and -(2**63) <= value < 2**63
        ):
            return value
        case StructType(), dict():
            return {
                f.name: _conform_to_schema(value[f.name], f.dataType)
                for f in data_type.fields
                if f.name in value
            }
        case ArrayType(), list():
            return [
                _conform_to_schema(element, data_type.elementType) for element in value
            ]
    raise ValueError(f"expected {data_type.typeName()}, found {type(value).__name__}")
