"""Builders for test fleet datasets. All names, hosts, file contents and corruption are synthetic."""

import gzip
import hashlib
import json
import random
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq

from snapfleet.sources.fleet import SCHEMAS

NOW = datetime(2025, 4, 1)

_STRING_LIST_TYPE = pa.list_(pa.string())
_FILTER_DDL = "array<struct<db_name: string, table_names: array<string>>>"
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": _STRING_LIST_TYPE,
    "filter": pa.list_(
        pa.struct([("db_name", pa.string()), ("table_names", _STRING_LIST_TYPE)])
    ),
}


def sha1(content: bytes) -> str:
    return hashlib.sha1(content).hexdigest()


def gz(content: bytes) -> bytes:
    return gzip.compress(content, compresslevel=6, mtime=0)


def escape(name: str) -> str:
    return quote(name, safe="$&+=:@")


def write_table(path, name: str, rows: list[dict]) -> None:
    """Write one fleet table to Parquet, filling missing columns with null."""
    columns = (
        column.split()
        for column in SCHEMAS[name].replace(_FILTER_DDL, "filter").split(",")
    )
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path, row_group_size=500)


def write_fleet(folder, **tables: list[dict]) -> str:
    """Write all fleet tables to a folder and return its path. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_table(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_server(
    server_id: int, tables: dict[str, dict[str, bytes | None]], **settings
) -> dict[str, list[dict]]:
    """Build rows for a healthy server whose `shop` database has the given files, one partition per directory."""
    rows = defaultdict(list)
    rows["server_configs"].append({"server_id": server_id, **settings})
    rows["server_disks"].append(
        {
            "server_id": server_id,
            "origin": "target",
            "disk_name": "default",
            "root_path": "/srv/db/",
        }
    )
    for table, files in tables.items():
        key = {"server_id": server_id, "db_name": "shop", "table_name": table}
        engine = f"ENGINE = ReplicatedMergeTree('/{table}', 'r1') ORDER BY id"
        rows["live_tables"].append(
            {**key, "ddl": f"CREATE TABLE shop.`{table}` (id UInt64) {engine}"}
        )
        for name, payload in files.items():
            directory = name.partition("/")[0]
            rows["live_dirs"].append(
                {
                    **key,
                    "dir_name": directory,
                    "partition_label": directory,
                    "is_active": True,
                }
            )
            path = f"/srv/db/shadow/1/data/shop/{escape(table)}/{name}"
            rows["frozen_files"].append(
                {**key, "disk_name": "default", "file_path": path, "payload": payload}
            )
    return rows


def merge_fleets(*fleets: dict[str, list[dict]]) -> dict[str, list[dict]]:
    return {
        name: [row for fleet in fleets for row in fleet.get(name, [])]
        for name in SCHEMAS
    }


DATABASES = ["shop", "Shop", "old reports", "данные", "system"]
TABLES = [
    "t",
    "T",
    "t ",
    "in/out",
    "load 100%",
    "a+b=c*~",
    ".inner.v",
    "計測😀",
    'q"[1]\\',
    "$1",
]
LABELS = [
    "202503",
    "007",
    "2025-03-01",
    "o'clock",
    "a\\b",
    "a_b",
    "a%b",
    "😀",
    "12\n",
    "tuple()",
]
PATTERNS = [
    None,
    "",
    "%",
    "2025%",
    "a\\b",
    "a_b",
    "_",
    "o'cl%",
    "0_7",
    "%\\",
    "tuple()",
    "A_B",
]
DIRECTORIES = ["p1", "p2", "_p3", "p 4"]
FILES = ["data.bin", "key.bin", ".sealed", "words.gz", "sub.d/nodot", "count.txt"]
DISKS = ["default", "default", "fast", "Fast"]
CONTENTS = [
    b"",
    b"1",
    b"abc" * 50,
    gz(b"packed"),
    *(bytes([n]) * (n * 301) for n in range(1, 6)),
]
ENGINES = [
    "ENGINE = MergeTree ORDER BY id",
    "ENGINE = ReplicatedMergeTree('/a', '{replica}')\nPARTITION BY day ORDER BY id",
    "ENGINE = ReplicatedReplacingMergeTree('/a', '{replica}', ver) TTL day SETTINGS x = 1",
    "ENGINE = ReplicatedMergeTree('/b', '{replica}', day, (id, day), 8192)",
    "ENGINE = ReplicatedSumming_2MergeTree('/b', '{replica}')",
    "ENGINE\n=\tReplicatedMergeTree",
    "ENGINE  = ReplicatedMergeTree('', 'r')",
]


def make_edge_case_fleet(seed: int, n_servers: int = 100) -> dict[str, list[dict]]:
    """Generate a fleet from small pools of edge-case values so that edge cases occur in combination."""
    builder = _EdgeCaseFleetBuilder(random.Random(seed))
    for server_id in range(n_servers):
        builder.add_server(server_id)
    return builder.rows


class _EdgeCaseFleetBuilder:
    def __init__(self, rng: random.Random) -> None:
        self.dice, self.rows = rng, defaultdict(list)

    def chance(self, probability: float) -> bool:
        return self.dice.random() < probability

    def pick(self, *options):
        return self.dice.choice(options)

    def usually(self, default, *alternatives, probability: float = 0.1):
        return self.pick(*alternatives) if self.chance(probability) else default

    def some(self, population: list, max_size: int, least: int = 0) -> list:
        return self.dice.sample(
            population, min(len(population), self.dice.randint(least, max_size))
        )

    def add(self, table: str, may_duplicate: bool = False, **row) -> None:
        self.rows[table] += [row] * (2 if may_duplicate and self.chance(0.1) else 1)

    def add_server(self, server_id: int) -> None:
        tables = {}
        for db in self.some(DATABASES, 2, least=1):
            for table in self.some(TABLES, 2, least=1):
                tables[db, table] = self.add_live_table(server_id, db, table)
        snapshots = self.add_repository(server_id, tables)
        self.add_log(server_id, snapshots)
        self.add_json_manifests(server_id, snapshots)
        for origin in self.pick(
            ["source", "target"],
            ["target"],
            ["target"],
            ["target", "config"],
            ["source"],
        ):
            for disk in self.some(DISKS[1:], 4, least=2):
                root = (
                    self.pick("/data/", "/mnt/x y", "/", "/srv//")
                    + disk
                    + self.pick("", "/", "//")
                )
                free_bytes = self.pick(None, 0, 3000, 10**12)
                self.add(
                    "server_disks",
                    server_id=server_id,
                    origin=origin,
                    disk_name=disk,
                    root_path=root,
                    free_bytes=free_bytes,
                )
        if self.chance(0.93):
            self.add_config(server_id, list(tables), snapshots)

    def add_config(self, server_id: int, tables: list, snapshots: list[str]) -> None:
        def make_filter_entry():
            db, table = self.pick(*tables)
            names = self.usually(
                self.pick(None, [], [table], [table, table]), [table, "nope"], [None]
            )
            return self.usually(
                {
                    "db_name": self.usually(db, "nope", None, probability=0.05),
                    "table_names": names,
                },
                None,
                probability=0.03,
            )

        def make_table_filter():
            return self.pick(
                None,
                None,
                None,
                None,
                [],
                [make_filter_entry()],
                [make_filter_entry()],
                [make_filter_entry(), make_filter_entry()],
            )

        headers = [
            row for row in self.rows["manifest_heads"] if row["server_id"] == server_id
        ]
        unreadable_snapshots = [
            row["snapshot_name"] for row in headers if "read_error" in row
        ]
        restore_candidates = [
            "20250101_000000F",
            *snapshots,
            *unreadable_snapshots * 10,
        ]
        backup_type = self.pick(
            "full", "diff", "incr", "incr", "part", "part", "part", "INCR", None
        )
        single_table_filter = [{"db_name": tables[0][0], "table_names": [tables[0][1]]}]
        self.add(
            "server_configs",
            server_id=server_id,
            host_name=f"db{server_id}.invalid",
            backend=self.pick("local", "sftp", None),
            num_workers=self.pick(None, 0, 4),
            keep_fulls=self.pick(None, 0, 1, 1, 1, 2, 2),
            backup_filter=(
                single_table_filter
                if backup_type == "part" and self.chance(0.7)
                else make_table_filter()
            ),
            restore_filter=make_table_filter(),
            cut_replicated=self.pick(None, True, False),
            disk_fallback=self.pick(None, True, True, False),
            disk_strict=self.pick(None, True, False),
            job_modes=self.usually(
                self.pick(
                    ["backup"], ["backup", "backup"], ["restore"], ["restore"], ["info"]
                ),
                *(None, [], ["backup", "info"], ["Backup"], [None], ["info", None]),
            ),
            backup_type=backup_type,
            partition_arg=self.pick(*PATTERNS),
            restore_name=self.usually(
                self.pick(None, ""), *restore_candidates, probability=0.4
            ),
        )

    def definition(self, table: str) -> str:
        ddl_prefix = self.pick(
            *(
                f"CREATE TABLE {table}",
                f"CREATE TABLE IF NOT EXISTS {table}",
                f"CREATE VIEW {table}",
            ),
            *(
                f"ATTACH TABLE {table}",
                f"ATTACH TABLE `{table}`",
                f"ATTACH TABLE {table}_2",
            ),
        )
        columns = ",\n".join(
            f"  `{name}` Date TTL `x`"
            for name in self.some(["id", "Id", "é😀", "day"], 4)
        )
        ddl_body = self.pick("\n(", " (", "(") + f"\n{columns}\n) {self.pick(*ENGINES)}"
        return ddl_prefix + self.usually(ddl_body, "")

    def add_live_table(self, server_id: int, db: str, table: str) -> dict[str, bytes]:
        key = {"server_id": server_id, "db_name": db, "table_name": table}
        if self.chance(0.95):
            engine = self.pick("Atomic", "Ordinary", "atomic", None)
            uuid = self.pick(None, "ab", "abc-1")
            self.add(
                "live_tables",
                **key,
                db_engine=engine,
                table_uuid=uuid,
                ddl=self.usually(self.definition(table), None),
            )
        files = {"loose.bin": b"1"} if self.chance(0.1) else {}
        for directory in self.some(DIRECTORIES, 3, least=1):
            for label in self.some(LABELS, 2, least=self.usually(1, 0)):
                self.add(
                    "live_dirs",
                    True,
                    **key,
                    dir_name=directory,
                    partition_label=label,
                    is_active=self.chance(0.85),
                )
            files |= {
                f"{directory}/{name}": self.pick(*CONTENTS)
                for name in self.some(FILES, 3)
            }
        for name, content in files.items():
            for disk in self.some(
                DISKS[1:], self.usually(1, 2, probability=0.04), least=1
            ):
                valid_path = f"/data/{disk}/shadow/7/{self.pick('data', 'store')}/{escape(db)}/{escape(table)}/{name}"
                path = self.usually(
                    valid_path, valid_path.replace("/7/", "/x7/"), probability=0.03
                )
                payload = self.usually(content, None, probability=0.02)
                self.add(
                    "frozen_files",
                    True,
                    **key,
                    disk_name=disk,
                    file_path=path,
                    payload=payload,
                )
        return files

    def add_repository(self, server_id: int, tables: dict) -> list[str]:
        days = [
            *(f"202503{day:02d}" for day in (1, 2, 9, 15, 21, 22, 24, 25, 31)),
            "20250229",
        ]
        snapshots = {
            f"{self.pick(*days)}_{self.pick('000000', '023000', '235959')}{self.pick(*'FFDIIIIP')}"
            for _ in range(self.pick(0, 3, 8, 12, 16))
        }
        snapshots = sorted(
            snapshots
            | set(self.some(["20250310_000000f", "20250310_000000F\n", "nightly"], 1))
        )
        objects = {}
        snapshot_by_file = {}
        ddl_by_table = {key: self.definition(key[1]) for key in tables}
        if self.chance(0.3):
            self.add_stopped_backup(
                server_id, "20250331_235959F", tables, objects, snapshots
            )
        for name in snapshots:
            if self.chance(0.95):
                modified_at = self.pick(
                    None,
                    NOW,
                    NOW - timedelta(hours=24),
                    NOW - timedelta(hours=24, seconds=1),
                )
                self.add(
                    "repo_entries",
                    True,
                    server_id=server_id,
                    entry_name=name,
                    is_dir=self.chance(0.95),
                    modified_at=modified_at,
                )
            if self.chance(0.07):
                (
                    objects[f"{name}/left.gz"],
                    objects[name],
                    objects[f"{name}.old/x.gz"],
                ) = (None, b"x", gz(b"x"))
                continue
            ref_names = set()
            for key, files in tables.items():
                if self.chance(0.3):
                    ddl_by_table[key] = self.definition(key[1])
                if self.chance(0.9):
                    ref_names |= self.add_copy(
                        server_id,
                        name,
                        key,
                        ddl_by_table[key],
                        files,
                        objects,
                        snapshot_by_file,
                        snapshots,
                    )
            self.add_head(server_id, name, ref_names, snapshots)
        for path, payload in objects.items():
            self.add(
                "repo_objects", server_id=server_id, object_path=path, payload=payload
            )
        return snapshots

    def add_stopped_backup(
        self,
        server_id: int,
        name: str,
        tables: dict,
        objects: dict,
        snapshots: list[str],
    ) -> None:
        if name not in snapshots:
            self.add(
                "repo_entries",
                server_id=server_id,
                entry_name=name,
                is_dir=True,
                modified_at=NOW,
            )
            objects[f"{name}/half.gz.tmp"] = b"\x1f"
            for (db, table), files in tables.items():
                for file in self.some(list(files), 4):
                    path = f"{name}/{escape(db)}/{escape(table)}/{file}.gz"
                    objects[path] = self.archive(files[file], damage=0.3)

    def add_head(
        self, server_id: int, name: str, ref_names: set[str], snapshots: list[str]
    ) -> None:
        if self.chance(0.06):
            self.add(
                "manifest_heads",
                server_id=server_id,
                snapshot_name=name,
                read_error="cut short",
                ref_names=self.pick(None, snapshots[:1]),
            )
            return
        extra_refs = [
            self.pick(*snapshots, *snapshots, None, "nightly", "20240101_000000F")
            for _ in range(self.usually(0, 1, 2, probability=0.2))
        ]
        start = datetime(2025, 3, int(name[6:8]) if name[0] == "2" else 1) + timedelta(
            minutes=self.pick(0, 0, 150, 1439)
        )
        stop = start + timedelta(
            seconds=self.pick(-5, 0, 1, 60, 9000, 86_400, 3_000_000)
        )
        self.add(
            "manifest_heads",
            server_id=server_id,
            snapshot_name=name,
            backup_type=self.usually(
                {"F": "full", "D": "diff", "I": "incr"}.get(name[-1], "part"),
                "part",
                "incr",
                None,
            ),
            format_version=self.usually(1, 2, None),
            start_date=self.usually(
                f"{start:%Y%m%d_%H%M%S}",
                "20250230_000000",
                "20250301_000060",
                "2025031_000000",
                None,
            ),
            stop_date=self.usually(
                f"{stop:%Y%m%d_%H%M%S}", "", "20250301_240000", "99991231_235959", None
            ),
            ref_names=[ref for ref in sorted(ref_names) if self.chance(0.85)]
            + extra_refs
            or self.pick(None, []),
        )

    def add_copy(
        self, server_id, name, key, ddl, files, objects, snapshot_by_file, snapshots
    ) -> set[str]:
        manifest_key = {
            "server_id": server_id,
            "snapshot_name": name,
            "db_name": key[0],
            "table_name": key[1],
        }
        folders = [
            self.usually(escape(identifier), None, "", probability=0.04)
            for identifier in key
        ]
        folder = "/".join([name, folders[0] or key[0], folders[1] or key[1]])
        if self.chance(0.97):
            self.add(
                "manifest_tables",
                **manifest_key,
                db_dir=folders[0],
                table_dir=folders[1],
                backup_status=self.usually("OK", "bad", "ok"),
                partition_labels=self.pick(
                    None,
                    ["tuple()"],
                    ["tuple()"],
                    *(self.some([*LABELS, None] * 2, 4) for _ in range(3)),
                ),
                dir_names=self.usually(self.some([*DIRECTORIES, None] * 2, 9), None),
                ddl_size=self.usually(len(ddl), None),
                ddl_sha1=self.usually(sha1(ddl.encode()), "", None, probability=0.05),
            )
        if self.chance(0.97):
            objects[f"{folder}.sql.gz"] = self.archive(ddl.encode())
        ref_names = set()
        later_full_backups = [
            other for other in snapshots if other > name and other[-1] == "F"
        ]
        for file in (file for file in files if self.chance(0.85)):
            content = self.usually(files[file], *CONTENTS, probability=0.2)
            ref_name = (
                snapshot_by_file.get((key, file, content))
                if name[-1] in "DI" and self.chance(0.9)
                else None
            )
            ref_name = self.usually(
                ref_name,
                "20240101_000000F",
                *snapshots,
                *later_full_backups * 5,
                probability=0.03,
            )
            if ref_name:
                ref_names.add(ref_name)
            elif self.chance(0.99):
                snapshot_by_file[key, file, content], objects[f"{folder}/{file}.gz"] = (
                    name,
                    self.archive(content),
                )
            self.add(
                "manifest_files",
                True,
                **manifest_key,
                file_name=file,
                raw_size=self.usually(len(content), 0, 1280, 2**41, probability=0.04),
                gz_size=self.usually(len(gz(content)), 0, 1048575, probability=0.03),
                sha1=self.usually(
                    sha1(content), "", sha1(content).upper(), probability=0.01
                ),
                ref_name=ref_name or self.pick(None, ""),
                disk_name=self.usually(
                    self.pick(None, ""), *DISKS, "retired disk", probability=0.3
                ),
            )
        return ref_names

    def archive(self, content: bytes, damage: float = 0.03) -> bytes | None:
        valid_gz = self.usually(gz(content), gz(content[:1]) + gz(content[1:]))
        bad_crc_gz = valid_gz[:-5] + bytes([valid_gz[-5] ^ 1]) + valid_gz[-4:]
        corrupt_payloads = (
            None,
            b"",
            valid_gz[:-1],
            valid_gz + b"\0",
            valid_gz + valid_gz[:5],
            bad_crc_gz,
            b"plain",
            gz(b"other"),
        )
        return self.usually(valid_gz, *corrupt_payloads, probability=damage)

    def add_log(self, server_id: int, snapshots: list[str]) -> None:
        for run_id in self.some(list(range(12)), 9):
            started_at = datetime(
                2025,
                3,
                self.pick(9, 9, 21, 22, 31),
                self.pick(0, 2, 23),
                self.pick(0, 30),
            )
            mode = self.usually("backup", "restore", "info", probability=0.2)
            kinds = [
                "start",
                "start",
                "copy",
                "copy",
                "retry",
                "retry",
                "retry",
                "retry",
                "finish",
                "finish",
            ]
            for kind in self.some(kinds, 10, least=4) + ["failure"] * self.usually(
                0, 1, 3, probability=0.3
            ):
                offset = (
                    self.pick(0, 0, 1)
                    if kind == "start"
                    else self.pick(0, 59, 60, 120, 120.5, 181, 1800, 1801)
                )
                logged_at = started_at + timedelta(seconds=offset)
                self.add(
                    "run_log",
                    True,
                    log_id=len(self.rows["run_log"]),
                    run_id=run_id,
                    server_id=server_id,
                    job_mode=mode,
                    snapshot_name=(
                        snapshots[run_id] if run_id < len(snapshots) else None
                    ),
                    logged_at=logged_at,
                    received_at=logged_at
                    + timedelta(seconds=self.pick(0, 5, 3600, 3600.001, 200_000)),
                    event_kind=kind,
                    fail_kind=self.pick(
                        None,
                        "config",
                        "database",
                        "table",
                        "partition",
                        "file",
                        "File",
                        "metadata",
                        "disks",
                    ),
                    n_bytes=self.pick(None, 5, 2**40),
                )

    def add_json_manifests(self, server_id: int, snapshots: list[str]) -> None:
        for name in self.some(
            ["20240501_000000F", "20240502_000000I", "notes", *snapshots[:1]], 3
        ):
            for file in self.some(
                ["backup.json.gz", "backup.json", "backup.json.copy.gz", "moved.txt"],
                3,
                least=1,
            ):
                json_bytes = json.dumps(
                    self.document(), ensure_ascii=self.chance(0.5)
                ).encode()
                malformed_payloads = (
                    json_bytes[:-1],
                    json_bytes + b" {}",
                    b"[" + json_bytes + b"]",
                    b"null",
                    b"",
                    json_bytes.replace(b'"', b"'"),
                    b"\xff" + json_bytes,
                )
                json_bytes = self.usually(
                    json_bytes + self.pick(b"", b"\n"),
                    *malformed_payloads,
                    probability=0.15,
                )
                payload = (
                    self.archive(json_bytes, damage=0.1)
                    if file.endswith(".gz")
                    else self.usually(json_bytes, None)
                )
                self.add(
                    "legacy_manifests",
                    True,
                    server_id=server_id,
                    snapshot_name=name,
                    file_name=file,
                    payload=payload,
                )

    def document(self) -> dict:
        def make_record(**fields):
            counters = {
                name: self.pick(0, 0, 7, 2**40, None)
                for name in ("size", "bsize", "repo_size", "repo_bsize")
            }
            return {
                name: value
                for name, value in (counters | fields).items()
                if self.chance(0.93)
            }

        def make_map(names: list[str], make_value):
            return self.usually(
                {
                    name: self.usually(make_value(), None, probability=0.03)
                    for name in self.some(names, 3)
                },
                None,
            )

        def make_file_record():
            return make_record(
                sha1=self.pick("ab", "", None),
                reference=self.pick("", None, "x"),
                storage=self.pick("", "fast"),
            )

        def make_table_record():
            return make_record(
                files=make_map(FILES, make_file_record),
                backup_status="OK",
                partitions=["1", None],
                unknown={"size": "big"},
            )

        mistyped_fields = self.usually(
            {},
            {"type": 5},
            {"size": "7"},
            {"size": 1.5},
            {"dbs": []},
            {"reference": [1]},
            {"version": True},
        )
        databases = make_map(
            DATABASES, lambda: make_record(tables=make_map(TABLES, make_table_record))
        )
        return (
            make_record(
                name="other",
                type="incr",
                version=self.usually(1, 2),
                start_date="x",
                stop_date="",
                dbs=databases,
            )
            | mistyped_fields
        )
