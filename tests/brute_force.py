"""Row-by-row reference implementations that compute the expected output of each job.

Selections, backup chains, storage routes and plans come from the SQL queries. Logic that needs gzip or JSON is
implemented here in plain Python.
"""

import gzip
import json
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

from snapfleet.operators.catalog_sql import CATALOG_PARTITIONS_SQL
from snapfleet.operators.delta_sql import BASE_CHAIN_SQL
from snapfleet.operators.inventory_sql import NAMED_FILES
from snapfleet.operators.restore_plan_sql import (
    PARTITION_ATTACH_SQL,
    RESTORE_POINT_SQL,
    RESTORE_SELECTION_SQL,
    STORAGE_ROUTING_SQL,
)
from snapfleet.operators.retention_sql import RETENTION_PLAN_SQL
from snapfleet.operators.selection_sql import (
    BACKUP_FILTER_ERRORS_SQL,
    BACKUP_SELECTION_SQL,
)
from snapfleet.operators.snapshots_sql import COPIES, DIRECTORIES, READABLE_SNAPSHOTS
from snapfleet.operators.verification_sql import ARCHIVE_LOCATIONS_SQL
from tests.fleets import NOW, escape, gz, sha1
from tests.helpers import sql_rows, table_rows

SNAPSHOT_KEY = ("server_id", "snapshot_name")
TABLE_KEY = ("server_id", "db_name", "table_name")
TABLE_COPY_KEY = (*SNAPSHOT_KEY, "db_name", "table_name")
FILE_KEY = (*TABLE_KEY, "file_name")
ENTRY_KEY = (*TABLE_COPY_KEY, "file_name")
COUNTERS = ("size", "bsize", "repo_size", "repo_bsize")
BACKUP_TYPE_SUFFIXES = {"diff": "D", "incr": "I", "part": "P"}


def row_key(row: dict, columns: tuple) -> tuple:
    return tuple(row[column] for column in columns)


def select_columns(row: dict, columns: tuple) -> dict:
    return {column: row[column] for column in columns}


def group_rows(rows: list[dict], columns: tuple) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row_key(row, columns)].append(row)
    return groups


def decompress_archive(archive: bytes | None) -> bytes | None:
    """Decompress an archive, or return None if invalid. `gzip` ignores zero padding, so it is rejected separately."""

    def try_decompress(data: bytes) -> bytes | None:
        try:
            return gzip.decompress(data) if data else None
        except (OSError, EOFError, zlib.error):
            return None

    return (
        None
        if not archive or try_decompress(archive[:-1]) is not None
        else try_decompress(archive)
    )


@cache
def objects(folder: str) -> dict[tuple, bytes | None]:
    return {
        (row["server_id"], row["object_path"]): row["payload"]
        for row in table_rows(folder, "repo_objects")
    }


@cache
def entries(folder: str) -> dict[tuple, dict]:
    return {
        row_key(row, ENTRY_KEY): row for row in table_rows(folder, "manifest_files")
    }


def verify_archive(
    folder: str, server_id: int, path: str, expected_sha1: str | None
) -> dict:
    if (server_id, path) not in objects(folder):
        return {"verdict": "missing", "actual_sha1": None, "content": None}
    content = decompress_archive(objects(folder)[server_id, path])
    if content is None:
        return {"verdict": "corrupt", "actual_sha1": None, "content": None}
    return {
        "verdict": "ok" if sha1(content) == expected_sha1 else "mismatch",
        "actual_sha1": sha1(content),
        "content": content,
    }


@cache
def checked_files(folder: str) -> dict[tuple, dict]:
    results = {}
    for row in sql_rows(folder, ARCHIVE_LOCATIONS_SQL):
        entry = entries(folder)[row_key(row, ENTRY_KEY)]
        results[row_key(row, ENTRY_KEY)] = (
            entry
            | row
            | verify_archive(
                folder, row["server_id"], row["archive_path"], entry["sha1"]
            )
        )
    return results


@cache
def checked_definitions(folder: str) -> dict[tuple, dict]:
    results = {}
    for row in table_rows(folder, "manifest_tables"):
        db_dir = row["db_dir"] or row["db_name"]
        table_dir = row["table_dir"] or row["table_name"]
        path = f"{row['snapshot_name']}/{db_dir}/{table_dir}.sql.gz"
        if row["backup_status"] == "OK":
            results[row_key(row, TABLE_COPY_KEY)] = (
                row
                | {"object_path": path}
                | verify_archive(folder, row["server_id"], path, row["ddl_sha1"])
            )
    return results


@cache
def damaged_copies(folder: str) -> set[tuple]:
    results = [*checked_files(folder).values(), *checked_definitions(folder).values()]
    return {row_key(row, TABLE_COPY_KEY) for row in results if row["verdict"] != "ok"}


def copies_by_table(folder: str) -> dict[tuple, list[dict]]:
    return group_rows(
        sql_rows(folder, f"FROM {COPIES} ORDER BY snapshot_name"), TABLE_KEY
    )


def stored_files_in_readable_snapshots(folder: str) -> list[dict]:
    readable = group_rows(sql_rows(folder, f"FROM {READABLE_SNAPSHOTS}"), SNAPSHOT_KEY)
    return [
        row
        for row in checked_files(folder).values()
        if not row["ref_name"] and row_key(row, SNAPSHOT_KEY) in readable
    ]


def verify_checksums(folder: str) -> list[dict]:
    return [
        select_columns(row, (*ENTRY_KEY, "verdict", "actual_sha1"))
        for row in checked_files(folder).values()
    ]


def verify_definitions(folder: str) -> list[dict]:
    return [
        select_columns(row, (*TABLE_COPY_KEY, "object_path", "verdict", "actual_sha1"))
        for row in checked_definitions(folder).values()
    ]


def rolling_scrub(folder: str) -> list[dict]:
    readable = group_rows(sql_rows(folder, f"FROM {READABLE_SNAPSHOTS}"), SNAPSHOT_KEY)
    directories = defaultdict(dict)
    for row in [*checked_files(folder).values(), *checked_definitions(folder).values()]:
        if row_key(row, SNAPSHOT_KEY) in readable:
            path = row.get("archive_path") or row["object_path"]
            is_damaged = directories[row["server_id"], path.partition("/")[0]]
            is_damaged[path] = is_damaged.get(path) or row["verdict"] != "ok"
    return [
        dict(zip(SNAPSHOT_KEY, directory))
        | {"reason": "new", "scrubbed_at": NOW}
        | {
            "n_objects": len(is_damaged),
            "n_checked": len(is_damaged),
            "n_damaged": sum(is_damaged.values()),
        }
        for directory, is_damaged in directories.items()
    ]


def archive_extract(folder: str) -> list[dict]:
    rows = []
    for (server_id, path), payload in objects(folder).items():
        row = {"server_id": server_id, "object_path": path}
        content = decompress_archive(payload)
        if content is not None:
            row |= {
                "state": "ok",
                "staged_path": path[:-3],
                "raw_size": len(content),
                "sha1": sha1(content),
            }
        else:
            row |= {
                "state": "unreadable" if payload is None else "corrupt"
            } | dict.fromkeys(("staged_path", "raw_size", "sha1"))
        rows += [row] if path.endswith(".gz") else []
    return rows


def last_restorable_copy(folder: str) -> list[dict]:
    rows = []
    for copies in copies_by_table(folder).values():
        restorable = [
            c["snapshot_name"]
            for c in copies
            if c["format_version"] == 1
            and row_key(c, TABLE_COPY_KEY) not in damaged_copies(folder)
        ]
        latest_names = {
            "newest_name": copies[-1]["snapshot_name"],
            "restorable_name": max(restorable, default=None),
        }
        rows.append(
            select_columns(copies[0], TABLE_KEY)
            | {"n_copies": len(copies), "n_restorable": len(restorable)}
            | latest_names
        )
    return rows


def definition_changes(folder: str) -> list[dict]:
    def parse_column_names(copy: dict) -> set[str] | None:
        definition = checked_definitions(folder)[row_key(copy, TABLE_COPY_KEY)]
        if definition["verdict"] != "ok":
            return None
        lines = (
            line.lstrip(" ") for line in definition["content"].decode().split("\n")
        )
        return {
            line.split("`")[1]
            for line in lines
            if line.startswith("`") and line.count("`") > 1
        }

    rows = []
    for copies in copies_by_table(folder).values():
        copies = [copy for copy in copies if copy["ddl_sha1"]]
        for before, after in zip(copies, copies[1:]):
            if before["ddl_sha1"] != after["ddl_sha1"]:
                old, new = parse_column_names(before), parse_column_names(after)
                column_changes = (
                    [None, None]
                    if None in (old, new)
                    else [",".join(sorted(names)) for names in (new - old, old - new)]
                )
                row = select_columns(after, TABLE_COPY_KEY) | {
                    "previous_name": before["snapshot_name"]
                }
                rows.append(
                    row
                    | dict(zip(("added_columns", "dropped_columns"), column_changes))
                )
    return rows


def stream_archive_scrub(folder: str) -> list[dict]:
    rows = []
    for files in group_rows(
        stored_files_in_readable_snapshots(folder), SNAPSHOT_KEY
    ).values():
        verdicts = Counter(file["verdict"] for file in files)
        counts = {
            f"n_{verdict}": verdicts[verdict]
            for verdict in ("ok", "corrupt", "mismatch", "missing")
        }
        rows.append(
            select_columns(files[0], SNAPSHOT_KEY) | {"n_expected": len(files)} | counts
        )
    return rows


@cache
def _query_grouped(folder: str, sql: str, columns: tuple) -> dict[tuple, list[dict]]:
    return group_rows(sql_rows(folder, sql), columns)


def back_up(
    folder: str, server_id: int, snapshot_name: str
) -> tuple[str, int, list[dict]]:
    """Return the expected outcome, exit status and files of one server's backup."""

    def get_server_rows(sql: str) -> list[dict]:
        return _query_grouped(folder, sql, ("server_id",))[server_id,]

    type_suffix = snapshot_name[-1]
    tables = get_server_rows(BACKUP_SELECTION_SQL)
    chain = sorted(row["snapshot_name"] for row in get_server_rows(BASE_CHAIN_SQL))
    if get_server_rows(BACKUP_FILTER_ERRORS_SQL):
        return "bad_filter", 1, []
    if type_suffix == "P" and len(tables) != 1:
        return "not_one_table", 1, []
    if type_suffix in "DI" and not chain:
        return "no_base", 1, []

    base_snapshots = {"D": chain[:1], "I": chain}.get(type_suffix, [])
    tables_with_ddl = {
        row_key(row, TABLE_KEY)
        for row in get_server_rows("FROM live_tables")
        if row["ddl"] is not None
    }
    matching_partitions = {
        row_key(row, (*TABLE_KEY, "partition_label"))
        for row in get_server_rows(CATALOG_PARTITIONS_SQL)
        if row["is_match"]
    }
    status, rows = 0, []
    for table in tables:
        files = _query_grouped(folder, f"FROM {NAMED_FILES}", TABLE_KEY)[
            row_key(table, TABLE_KEY)
        ]
        if type_suffix == "P":
            dirs = [
                row
                for row in get_server_rows("FROM live_dirs")
                if row["is_active"]
                and row_key(row, TABLE_KEY) == row_key(table, TABLE_KEY)
            ]
            dirs = [
                row
                for row in dirs
                if row_key(row, (*TABLE_KEY, "partition_label")) in matching_partitions
            ]
            labels_per_file = (
                [
                    d["partition_label"]
                    for d in dirs
                    if file["file_name"].startswith(d["dir_name"] + "/")
                ]
                for file in files
            )
            files = [
                file | {"partition_label": min(labels)}
                for file, labels in zip(files, labels_per_file)
                if labels
            ]
        status |= 0 if row_key(table, TABLE_KEY) in tables_with_ddl else 32
        if any(file["payload"] is None or file["clash"] for file in files):
            status |= 4
        else:
            rows += [
                _back_up_file(folder, snapshot_name, file, base_snapshots)
                for file in files
            ]
    return "done", status, rows


def _back_up_file(
    folder: str, snapshot_name: str, file: dict, base_snapshots: list[str]
) -> dict:
    file = file | {"snapshot_name": snapshot_name, "sha1": sha1(file["payload"])}
    for base in base_snapshots:
        entry = entries(folder).get(row_key(file | {"snapshot_name": base}, ENTRY_KEY))
        if entry and not entry["ref_name"] and entry["sha1"] == file["sha1"]:
            return (
                file
                | select_columns(entry, ("raw_size", "gz_size"))
                | {"ref_name": base, "archive_path": None}
            )
    return file | {
        "gz_size": len(gz(file["payload"])),
        "ref_name": None,
        "archive_path": _archive_path(snapshot_name, file),
    }


def _archive_path(snapshot_name: str, file: dict) -> str:
    return f"{snapshot_name}/{escape(file['db_name'])}/{escape(file['table_name'])}/{file['file_name']}.gz"


def _back_up_all(folder: str, type_suffix: str, columns: tuple) -> list[dict]:
    configs = [
        row
        for row in table_rows(folder, "server_configs")
        if type_suffix != "P" or row["backup_type"] == "part"
    ]
    return [
        select_columns(file, columns)
        for row in configs
        for file in back_up(folder, row["server_id"], f"20250401_000000{type_suffix}")[
            2
        ]
    ]


_ARCHIVE_COLUMNS = ("disk_name", "raw_size", "gz_size", "sha1")


def backup_full(folder: str) -> list[dict]:
    return _back_up_all(folder, "F", (*FILE_KEY, *_ARCHIVE_COLUMNS, "archive_path"))


def backup_diff(folder: str) -> list[dict]:
    return _back_up_all(
        folder, "D", (*FILE_KEY, *_ARCHIVE_COLUMNS, "ref_name", "archive_path")
    )


def backup_incr(folder: str) -> list[dict]:
    return _back_up_all(
        folder, "I", (*FILE_KEY, *_ARCHIVE_COLUMNS, "ref_name", "archive_path")
    )


def backup_partition(folder: str) -> list[dict]:
    return _back_up_all(
        folder,
        "P",
        (*TABLE_KEY, "partition_label", "file_name", *_ARCHIVE_COLUMNS, "archive_path"),
    )


def backup_resume(folder: str) -> list[dict]:
    manifest_keys = {
        row_key(row, SNAPSHOT_KEY) for row in table_rows(folder, "manifest_heads")
    }
    rows = []
    for latest in sql_rows(
        folder, f"SELECT server_id, max(snapshot_name) FROM {DIRECTORIES} GROUP BY 1"
    ):
        server_id, snapshot_name = latest.values()
        for file in (
            back_up(folder, server_id, snapshot_name)[2]
            if snapshot_name[-1] == "F"
            and (
                server_id,
                snapshot_name,
            )
            not in manifest_keys
            else []
        ):
            existing_payload = objects(folder).get(
                (server_id, file["archive_path"]), "nothing"
            )
            action = (
                "written"
                if existing_payload == "nothing"
                else (
                    "kept"
                    if decompress_archive(existing_payload) == file["payload"]
                    else "rewritten"
                )
            )
            rows.append(
                select_columns(file, (*ENTRY_KEY, "raw_size", "sha1", "archive_path"))
                | {"action": action}
            )
    return rows


def synthetic_full(folder: str) -> list[dict]:
    latest = sql_rows(
        folder,
        f"SELECT server_id, max(snapshot_name) FROM {READABLE_SNAPSHOTS} WHERE letter <> 'P' GROUP BY 1",
    )
    sources = {
        (server_id, name)
        for server_id, name in map(dict.values, latest)
        if name[-1] != "F"
    }
    valid_copies = checked_definitions(folder).keys() - damaged_copies(folder)
    return [
        select_columns(file, FILE_KEY)
        | {
            "copied_from": file["holder_name"],
            "archive_path": _archive_path("20250401_000000F", file),
            "raw_size": len(file["content"]),
            "gz_size": len(objects(folder)[file["server_id"], file["archive_path"]]),
            "sha1": file["sha1"],
        }
        for file in checked_files(folder).values()
        if row_key(file, SNAPSHOT_KEY) in sources
        and row_key(file, TABLE_COPY_KEY) in valid_copies
    ]


def restore_tables(folder: str) -> list[dict]:
    routes = sql_rows(folder, STORAGE_ROUTING_SQL)
    aborted_servers = {row["server_id"] for row in routes if row["route"] == "abort"}
    routes, attached_partitions = group_rows(routes, TABLE_COPY_KEY), group_rows(
        sql_rows(folder, PARTITION_ATTACH_SQL), TABLE_COPY_KEY
    )
    rows = []
    for table in sql_rows(folder, RESTORE_SELECTION_SQL):
        copy_key = row_key(table, TABLE_COPY_KEY)
        files = [
            route | checked_files(folder)[row_key(route, ENTRY_KEY)]
            for route in routes[copy_key]
        ]
        counts = (0, 0, 0)
        if table["server_id"] in aborted_servers:
            outcome = "aborted"
        elif table["backup_status"] != "OK":
            outcome = "skipped"
        elif checked_definitions(folder)[copy_key]["verdict"] != "ok":
            outcome = "bad_definition"
        elif any(file["route"] == "skip" or file["verdict"] != "ok" for file in files):
            outcome = "bad_files"
        else:
            outcome = "restored"
            counts = (
                len(files),
                sum(len(file["content"]) for file in files),
                len(attached_partitions[copy_key]),
            )
        rows.append(
            select_columns(table, TABLE_COPY_KEY)
            | {"outcome": outcome}
            | dict(zip(("n_files", "n_bytes", "n_attached"), counts))
        )
    return rows


restore_rehearsal = restore_tables


def _target_has_disks(folder: str, server_id: int, files: list[dict]) -> bool:
    (config,) = (
        row
        for row in table_rows(folder, "server_configs")
        if row["server_id"] == server_id
    )
    disks = group_rows(table_rows(folder, "server_disks"), ("server_id", "origin"))
    available = {
        disk["disk_name"]
        for disk in disks[server_id, "config"] or disks[server_id, "target"]
    }
    required = {file["disk_name"] or "default" for file in files}
    return required <= available or bool(
        config["disk_fallback"] and "default" in available
    )


def restore_salvage(folder: str) -> list[dict]:
    files_by_copy = group_rows(checked_files(folder).values(), TABLE_COPY_KEY)
    damaged = damaged_copies(folder)
    copies, rows = copies_by_table(folder), []
    for requested in restore_tables(folder):
        requested_name = requested["snapshot_name"]
        restored_name = requested_name if requested["outcome"] == "restored" else None
        rows.append(
            select_columns(requested, (*TABLE_COPY_KEY, "outcome"))
            | {"restored_name": restored_name}
            | requested
        )
        if requested["outcome"] in ("restored", "aborted") or requested_name.endswith(
            "P"
        ):
            continue
        for copy in copies.get(row_key(requested, TABLE_KEY), []):
            files = files_by_copy[row_key(copy, TABLE_COPY_KEY)]
            is_restorable = (
                copy["format_version"] == 1
                and row_key(copy, TABLE_COPY_KEY) not in damaged
            )
            if (
                copy["snapshot_name"] <= requested_name
                and is_restorable
                and _target_has_disks(folder, copy["server_id"], files)
            ):
                table = checked_definitions(folder)[row_key(copy, TABLE_COPY_KEY)]
                labels = table[
                    (
                        "dir_names"
                        if table["partition_labels"] == ["tuple()"]
                        else "partition_labels"
                    )
                ]
                rows[-1] |= {
                    "restored_name": copy["snapshot_name"],
                    "n_files": len(files),
                    "n_bytes": sum(len(file["content"]) for file in files),
                    "n_attached": len(set(labels or []) - {None}),
                }
    return rows


def source_repair(folder: str) -> list[dict]:
    def is_valid_snapshot_name(name: str) -> bool:
        return bool(re.fullmatch(r"[0-9]{8}_[0-9]{6}[FDIP]", name))

    headers = [
        row
        for row in table_rows(folder, "manifest_heads")
        if is_valid_snapshot_name(row["snapshot_name"])
    ]
    readable = {
        (row["server_id"], row["snapshot_name"])
        for row in headers
        if row["read_error"] is None
    }
    existing_snapshots = {
        (row["server_id"], row["snapshot_name"]) for row in headers
    } | {
        (row["server_id"], row["entry_name"])
        for row in table_rows(folder, "repo_entries")
        if row["is_dir"] and is_valid_snapshot_name(row["entry_name"])
    }
    source_hashes = {
        (
            row["server_id"],
            sha1(content.encode() if isinstance(content, str) else content),
        )
        for table, column in [("frozen_files", "payload"), ("live_tables", "ddl")]
        for row in table_rows(folder, table)
        if (content := row[column]) is not None
    }
    references = [
        row | {"object_path": row["archive_path"]}
        for row in checked_files(folder).values()
    ]
    references += [
        row | {"sha1": row["ddl_sha1"]} for row in checked_definitions(folder).values()
    ]
    references = [
        row
        for row in references
        if (row["server_id"], row["snapshot_name"]) in readable
    ]

    rows = []
    for (server_id, path), object_refs in group_rows(
        references, ("server_id", "object_path")
    ).items():
        hashes = {ref["sha1"] for ref in object_refs} - {None}
        expected_sha1 = max(hashes, default=None)
        if (
            verdict := verify_archive(folder, server_id, path, expected_sha1)["verdict"]
        ) == "ok":
            continue
        if len(hashes) > 1:
            action = "disputed"
        elif (server_id, path.partition("/")[0]) not in existing_snapshots:
            action = "no_holder"
        else:
            action = (
                "repair" if (server_id, expected_sha1) in source_hashes else "no_source"
            )
        details = {
            "verdict": verdict,
            "n_snapshots": len({ref["snapshot_name"] for ref in object_refs}),
            "action": action,
        }
        rows.append({"server_id": server_id, "object_path": path} | details)
    return rows


_COUNTER_FIELDS = dict.fromkeys(COUNTERS, int)
_DEFINITION_SCHEMA = {"size": int, "bsize": int, "sha1": str}
_JSON_TABLE_SCHEMA = {
    **_COUNTER_FIELDS,
    **dict.fromkeys(("db_dir", "table_dir", "backup_status"), str),
    **dict.fromkeys(("partitions", "dirs", "reference", "storages"), [str]),
    "metadata": _DEFINITION_SCHEMA,
    "files": {"*": _DEFINITION_SCHEMA | {"reference": str, "storage": str}},
}
_JSON_DOCUMENT_SCHEMA = {
    **_COUNTER_FIELDS,
    **dict.fromkeys(("name", "type", "start_date", "stop_date"), str),
    "version": int,
    "reference": [str],
    "filter": {"*": [str]},
    "dbs": {
        "*": _COUNTER_FIELDS
        | {
            "reference": [str],
            "metadata": {"*": _DEFINITION_SCHEMA},
            "tables": {"*": _JSON_TABLE_SCHEMA},
        }
    },
}


def _matches_schema(value, schema) -> bool:
    if value is None or schema is None:
        return True
    if isinstance(schema, list):
        return isinstance(value, list) and all(
            _matches_schema(item, schema[0]) for item in value
        )
    if isinstance(schema, dict):
        return isinstance(value, dict) and all(
            _matches_schema(item, schema.get("*") or schema.get(name))
            for name, item in value.items()
        )
    return type(value) is schema


@cache
def documents(folder: str) -> list[tuple[dict, str, str | None, dict | None]]:
    """Return each snapshot's key, state, source file and parsed JSON manifest (None if unusable)."""
    manifests = []
    for (_, snapshot_name), rows in group_rows(
        table_rows(folder, "legacy_manifests"), SNAPSHOT_KEY
    ).items():
        files = {row["file_name"]: row["payload"] for row in rows}
        candidates = [
            file_name
            for file_name in (
                "backup.json.gz" if "backup.json.gz" in files else "backup.json",
                "backup.json.copy.gz",
            )
            if file_name in files
        ]
        result = ("unreadable" if candidates else "missing", None, None)
        for file in reversed(candidates):
            try:
                document = json.loads(
                    (
                        (
                            decompress_archive(files[file])
                            if file.endswith(".gz")
                            else files[file]
                        )
                        or b""
                    ).decode()
                )
            except ValueError:
                continue
            if document is not None and _matches_schema(
                document, _JSON_DOCUMENT_SCHEMA
            ):
                result = (
                    ("ok", file, document)
                    if document.get("version") == 1
                    else ("unsupported", file, None)
                )
        if re.fullmatch("[0-9]{8}_[0-9]{6}[FDIP]", snapshot_name):
            manifests.append((select_columns(rows[0], SNAPSHOT_KEY), *result))
    return manifests


def _members(record: dict, field: str) -> list[tuple[str, dict]]:
    return [(name, member or {}) for name, member in (record.get(field) or {}).items()]


def _json_tables(document: dict) -> list[tuple[str, str, dict]]:
    return [
        (db, name, table)
        for db, database in _members(document, "dbs")
        for name, table in _members(database, "tables")
    ]


def _json_files(document: dict) -> list[tuple[str, str, str, dict]]:
    return [
        (db, table, name, file)
        for db, table, record in _json_tables(document)
        for name, file in _members(record, "files")
    ]


def manifest_scan(folder: str) -> list[dict]:
    rows = []
    for snapshot, state, source, document in documents(folder):
        details = [None] * 5
        if document:
            details = [
                *map(document.get, ("type", "start_date", "stop_date")),
                len(_json_tables(document)),
                len(_json_files(document)),
            ]
        columns = (
            "state",
            "source_file",
            "backup_type",
            "start_date",
            "stop_date",
            "n_tables",
            "n_files",
        )
        rows.append(snapshot | dict(zip(columns, (state, source, *details))))
    return rows


def manifest_import(folder: str) -> list[dict]:
    return [
        snapshot
        | {"db_name": db, "table_name": table, "file_name": name}
        | {
            "raw_size": file.get("size") or 0,
            "gz_size": file.get("bsize") or 0,
            "sha1": file.get("sha1") or "",
        }
        | {
            "ref_name": file.get("reference") or None,
            "disk_name": file.get("storage") or "default",
        }
        for snapshot, _, _, document in documents(folder)
        for db, table, name, file in _json_files(document or {})
    ]


def manifest_counter_audit(folder: str) -> list[dict]:
    rows = []
    for snapshot, _, _, document in (
        manifest for manifest in documents(folder) if manifest[3]
    ):
        databases = [(db, None, record) for db, record in _members(document, "dbs")]
        for db, table, record in [
            (None, None, document),
            *databases,
            *_json_tables(document),
        ]:
            files = [
                file
                for file_db, file_table, _, file in _json_files(document)
                if db in (None, file_db) and table in (None, file_table)
            ]
            for counter in COUNTERS:
                counted_files = [
                    file
                    for file in files
                    if not (counter.startswith("repo_") and file.get("reference"))
                ]
                recorded = record.get(counter) or 0
                computed = sum(
                    file.get(counter.removeprefix("repo_")) or 0
                    for file in counted_files
                )
                if recorded != computed:
                    key_fields = snapshot | {"db_name": db, "table_name": table}
                    rows.append(
                        key_fields
                        | {
                            "counter_name": counter,
                            "recorded": recorded,
                            "computed": computed,
                        }
                    )
    return rows


def manifest_export(folder: str) -> list[dict]:
    tables_by_snapshot = group_rows(table_rows(folder, "manifest_tables"), SNAPSHOT_KEY)
    files_by_copy = group_rows(entries(folder).values(), TABLE_COPY_KEY)
    rows = []
    for header in (
        row
        for row in sql_rows(folder, f"FROM {READABLE_SNAPSHOTS}")
        if row["format_version"] == 1
    ):
        tables = tables_by_snapshot[row_key(header, SNAPSHOT_KEY)]
        files = [
            file
            for table in tables
            for file in files_by_copy[row_key(table, TABLE_COPY_KEY)]
        ]
        stored_files = [file for file in files if not file["ref_name"]]
        rows.append(
            select_columns(header, SNAPSHOT_KEY)
            | {
                "n_dbs": len({table["db_name"] for table in tables}),
                "n_tables": len(tables),
                "n_files": len(files),
            }
            | {
                "n_off_default": sum(
                    file["disk_name"] not in (None, "", "default") for file in files
                )
            }
            | {
                size: sum(file[size] for file in files)
                for size in ("raw_size", "gz_size")
            }
            | {
                f"repo_{size}": sum(file[size] for file in stored_files)
                for size in ("raw_size", "gz_size")
            }
            | {
                "ref_names": ",".join(
                    sorted({file["ref_name"] for file in files if file["ref_name"]})
                )
            }
        )
    return rows


def index_loss_recovery(folder: str) -> list[dict]:
    definitions = {
        row_key(row, TABLE_KEY): row["ddl"] for row in table_rows(folder, "live_tables")
    }
    frozen_files = group_rows(sql_rows(folder, f"FROM {NAMED_FILES}"), TABLE_KEY)
    stored_files = group_rows(backup_full(folder), TABLE_KEY)
    rows = []
    for table in group_rows(sql_rows(folder, BACKUP_SELECTION_SQL), TABLE_KEY):
        if definitions.get(table) is not None and (
            table in stored_files or table not in frozen_files
        ):
            ddl, columns = definitions[table].encode(), (
                *FILE_KEY,
                "disk_name",
                "raw_size",
                "gz_size",
                "sha1",
            )
            rows.append(
                dict(
                    zip(
                        columns, (*table, None, None, len(ddl), len(gz(ddl)), sha1(ddl))
                    )
                )
            )
            rows += [
                select_columns(row, columns)
                | {"disk_name": row["disk_name"] or "default"}
                for row in stored_files[table]
            ]
    return rows


def reclaimable_space(folder: str) -> list[dict]:
    plan = sql_rows(folder, RETENTION_PLAN_SQL)
    deletion_reasons = {
        row_key(row, SNAPSHOT_KEY): row["reason"]
        for row in plan
        if row["action"] == "delete"
    }
    retained = (
        group_rows(sql_rows(folder, f"FROM {READABLE_SNAPSHOTS}"), SNAPSHOT_KEY).keys()
        - deletion_reasons.keys()
    )
    references = [
        row
        for row in checked_files(folder).values()
        if row_key(row, SNAPSHOT_KEY) in retained
    ]
    references, rows = group_rows(references, ("server_id", "archive_path")), []
    for (server_id, path), payload in objects(folder).items():
        name, separator, _ = path.partition("/")
        if separator and (server_id, name) in deletion_reasons:
            needed_by = max(
                (row["snapshot_name"] for row in references[server_id, path]),
                default=None,
            )
            values = (
                server_id,
                path,
                name,
                deletion_reasons[server_id, name],
                len(payload or b""),
                needed_by,
                not needed_by,
            )
            columns = "server_id object_path snapshot_name reason n_bytes needed_by reclaimable".split()
            rows.append(dict(zip(columns, values)))
    return rows


def repository_mirror(folder: str) -> list[dict]:
    readable = group_rows(sql_rows(folder, f"FROM {READABLE_SNAPSHOTS}"), SNAPSHOT_KEY)
    references = [
        row | {"object_path": row["archive_path"]}
        for row in checked_files(folder).values()
    ]
    references = [
        row
        for row in [*references, *checked_definitions(folder).values()]
        if row_key(row, SNAPSHOT_KEY) in readable
    ]
    rows = []
    for object_key, object_refs in group_rows(
        references, ("server_id", "object_path")
    ).items():
        sync_passes = [
            1 if row["snapshot_name"] < "20250322" else 2
            for row in object_refs
            if row["verdict"] == "ok"
        ]
        details = (object_refs[0]["verdict"], None, None, None)
        if sync_passes:
            details = (
                "mirrored",
                min(sync_passes),
                len(objects(folder)[object_key]),
                sha1(objects(folder)[object_key]),
            )
        rows.append(
            dict(
                zip(
                    "server_id object_path state sync_pass gz_size gz_sha1".split(),
                    object_key + details,
                )
            )
        )
    return rows


def repository_adopt(folder: str) -> list[dict]:
    files = table_rows(folder, "legacy_objects")
    payloads = {
        (row["server_id"], row["object_path"]): row["payload"] or b"" for row in files
    }
    rows = []
    for snapshot, _, _, document in documents(folder):
        server_id, snapshot_name = row_key(snapshot, SNAPSHOT_KEY)
        for db, table, record in _json_tables(document or {}):
            table_dirs = (
                f"{record.get('db_dir') or db}/{record.get('table_dir') or table}",
                f"{db}/{table}",
            )
            expected_files = [
                (
                    name,
                    file,
                    [
                        f"{file.get('reference') or snapshot_name}/{table_dir}/{name}.gz"
                        for table_dir in table_dirs
                    ],
                )
                for name, file in _members(record, "files")
            ]
            if record.get("backup_status") == "OK":
                candidates = [
                    f"{snapshot_name}/{table_dir}{extension}"
                    for table_dir in table_dirs
                    for extension in (".sql.gz", ".sql")
                ]
                expected_files.append((None, record.get("metadata") or {}, candidates))
            for name, file, candidates in expected_files:
                details = (None, None, "missing", None)
                if path := next(
                    (
                        candidate
                        for candidate in candidates
                        if (server_id, candidate) in payloads
                    ),
                    None,
                ):
                    payload = payloads[server_id, path]
                    content = (
                        decompress_archive(payload) if path.endswith(".gz") else payload
                    )
                    expected_sha1 = file.get("sha1")
                    verdict = (
                        "corrupt"
                        if content is None
                        else "ok" if sha1(content) == expected_sha1 else "mismatch"
                    )
                    details = (
                        path,
                        len(payload),
                        verdict,
                        len(content) if verdict == "ok" else None,
                    )
                columns = (
                    *ENTRY_KEY,
                    "object_path",
                    "stored_size",
                    "verdict",
                    "raw_size",
                )
                rows.append(
                    dict(
                        zip(
                            columns,
                            (server_id, snapshot_name, db, table, name, *details),
                        )
                    )
                )
    return rows
