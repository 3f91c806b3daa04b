"""DuckDB SQL equivalents of the `contents` queries, excluding the approximate ones."""

from snapfleet.operators.inventory_sql import NAMED_FILES
from snapfleet.operators.snapshots_sql import ENTRIES, READABLE_ENTRIES, TABLE


def _has_earlier(partition_keys: str) -> str:
    return f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY snapshot_name, {TABLE}, file_name) > 1"


DUPLICATE_CONTENT_SQL = f"""
SELECT server_id, kind, count(*) AS n_files, sum(gz_size)::BIGINT AS gz_size
FROM (
    SELECT server_id, gz_size, CASE
        WHEN {_has_earlier(f"sha1, {TABLE}, file_name")} THEN 'same_name'
        WHEN {_has_earlier(f"sha1, {TABLE}")} THEN 'same_table'
        WHEN {_has_earlier("sha1, server_id")} THEN 'same_server'
        WHEN {_has_earlier("sha1")} THEN 'other_server' ELSE 'first' END AS kind
    FROM {READABLE_ENTRIES} WHERE is_stored AND sha1 <> ''
) GROUP BY ALL
"""

FREQUENT_CONTENTS_SQL = f"""
SELECT sha1, count(*) AS n_stored FROM {ENTRIES} WHERE is_stored AND sha1 <> ''
GROUP BY sha1 QUALIFY count(*) >= 0.0015 * sum(count(*)) OVER ()
"""

SIMILAR_TABLES_SQL = f"""
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY {TABLE}) AS size
    FROM (SELECT DISTINCT {TABLE}, payload FROM {NAMED_FILES}
          WHERE ends_with(file_name, '.bin') AND raw_size > 0)
)
SELECT a.server_id, a.db_name, a.table_name, b.server_id AS other_server_id,
       b.db_name AS other_db_name, b.table_name AS other_table_name,
       count(*) / (max(a.size) + max(b.size) - count(*)) AS similarity
FROM contents a JOIN contents b USING (payload)
WHERE (a.server_id, a.db_name, a.table_name) < (b.server_id, b.db_name, b.table_name)
GROUP BY ALL HAVING similarity >= 0.5
"""
