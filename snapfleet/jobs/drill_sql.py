"""DuckDB SQL for the contents that the recovery drills in `drill` are expected to restore."""

from snapfleet.operators.inventory_sql import NAMED_FILES
from snapfleet.operators.selection_sql import BACKUP_SELECTION_SQL
from snapfleet.operators.snapshots_sql import TABLE

BACKED_UP_TABLES = f"""(
    SELECT {TABLE}, ddl FROM ({BACKUP_SELECTION_SQL})
    ANTI JOIN (SELECT {TABLE} FROM {NAMED_FILES} WHERE clash OR raw_size IS NULL) USING ({TABLE})
    LEFT JOIN live_tables USING ({TABLE}))"""

RECOVERED_CONTENTS_SQL = f"""
WITH recovered AS (FROM {BACKED_UP_TABLES} WHERE length(ddl) IS NOT NULL)
SELECT {TABLE}, file_name, raw_size, sha1(payload) AS sha1 FROM {NAMED_FILES} SEMI JOIN recovered USING ({TABLE})
UNION ALL
SELECT {TABLE}, NULL, strlen(ddl), sha1(ddl) FROM recovered
"""
