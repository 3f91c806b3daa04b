"""DuckDB SQL for the table and file counts that `manifest_write` returns."""

from snapfleet.operators.snapshots_sql import ENTRIES, READABLE_SNAPSHOTS, SNAPSHOT

WRITTEN_MANIFESTS_SQL = f"""
SELECT {SNAPSHOT}, coalesce(t.n, 0) AS n_tables, coalesce(f.n, 0) AS n_files
FROM {READABLE_SNAPSHOTS}
LEFT JOIN (SELECT {SNAPSHOT}, count(*) AS n FROM manifest_tables GROUP BY ALL) AS t USING ({SNAPSHOT})
LEFT JOIN (SELECT {SNAPSHOT}, count(*) AS n FROM {ENTRIES} GROUP BY ALL) AS f USING ({SNAPSHOT})
"""
