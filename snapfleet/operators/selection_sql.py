"""DuckDB SQL equivalents of the queries in `selection`."""

from snapfleet.operators.catalog_sql import CATALOG_TABLES_SQL

_FILTER_ELEMENTS = """(
    SELECT server_id, element.db_name AS db_name, element.table_names AS table_names
    FROM (SELECT server_id, unnest(backup_filter) AS element FROM server_configs))"""

BACKUP_FILTER_ERRORS_SQL = f"""
WITH known AS ({CATALOG_TABLES_SQL})
SELECT server_id, db_name, NULL::VARCHAR AS table_name, 'unknown_database' AS problem
FROM {_FILTER_ELEMENTS} ANTI JOIN known USING (server_id, db_name)
UNION
SELECT server_id, db_name, table_name, 'unknown_table'
FROM (SELECT server_id, db_name, unnest(table_names) AS table_name
      FROM {_FILTER_ELEMENTS} SEMI JOIN known USING (server_id, db_name))
ANTI JOIN known USING (server_id, db_name, table_name)
"""

BACKUP_SELECTION_SQL = f"""
SELECT server_id, db_name, table_name
FROM ({CATALOG_TABLES_SQL}) AS t JOIN server_configs USING (server_id)
WHERE server_id NOT IN (SELECT server_id FROM ({BACKUP_FILTER_ERRORS_SQL}))
  AND (backup_filter IS NULL OR EXISTS (
      SELECT 1 FROM {_FILTER_ELEMENTS} AS e
      WHERE e.server_id = t.server_id AND e.db_name = t.db_name
        AND (e.table_names IS NULL OR list_contains(e.table_names, t.table_name))))
"""
