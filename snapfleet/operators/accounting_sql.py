"""DuckDB SQL equivalents of the `accounting` queries."""

from snapfleet.operators.snapshots_sql import (
    COPY,
    READABLE_SNAPSHOTS,
    READABLE_ENTRIES,
    SNAPSHOT,
    TABLE,
)


def _levels(relation: str, aggregates: str) -> str:
    return f"""
    SELECT {COPY}, 'table' AS rollup_level, {aggregates}
    FROM {relation} WHERE table_name IS NOT NULL GROUP BY {COPY}
    UNION ALL
    SELECT {SNAPSHOT}, db_name, NULL, 'database', {aggregates}
    FROM {relation} WHERE db_name IS NOT NULL GROUP BY {SNAPSHOT}, db_name
    UNION ALL
    SELECT {SNAPSHOT}, NULL, NULL, 'snapshot', {aggregates} FROM {relation} GROUP BY {SNAPSHOT}"""


def _format_size(size_expr: str) -> str:
    when_clauses = " ".join(
        f"WHEN {size_expr} >= {1024**power} THEN printf('%.1f {prefix}iB', {size_expr} / {1024**power})"
        for power, prefix in reversed(list(enumerate("KMGTPE", start=1)))
    )
    return f"CASE {when_clauses} ELSE {size_expr} || ' B' END"


_COUNTERS = """
    count(file_name) AS n_files,
    coalesce(sum(raw_size), 0)::BIGINT AS raw_size, coalesce(sum(gz_size), 0)::BIGINT AS gz_size,
    coalesce(sum(raw_size) FILTER (is_stored), 0)::BIGINT AS repo_raw_size,
    coalesce(sum(gz_size) FILTER (is_stored), 0)::BIGINT AS repo_gz_size"""

SIZE_ROLLUP_SQL = f"""
WITH contents AS (
    SELECT * FROM {READABLE_ENTRIES}
    UNION ALL BY NAME SELECT {COPY} FROM manifest_tables SEMI JOIN {READABLE_SNAPSHOTS} USING ({SNAPSHOT})
    UNION ALL BY NAME SELECT {SNAPSHOT} FROM {READABLE_SNAPSHOTS}
) {_levels("contents", _COUNTERS)}
"""

REFERENCE_ROLLUP_SQL = _levels(
    READABLE_ENTRIES,
    """count(DISTINCT ref_name) FILTER (NOT is_stored) AS n_refs,
    coalesce(string_agg(DISTINCT ref_name, ',' ORDER BY ref_name) FILTER (NOT is_stored), '') AS ref_names,
    coalesce(string_agg(DISTINCT disk_name, ',' ORDER BY disk_name)
             FILTER (disk_name NOT IN ('', 'default')), '') AS disk_names""",
)

BYTES_BY_HOLDER_SQL = f"""
SELECT {SNAPSHOT}, CASE WHEN is_stored THEN snapshot_name ELSE ref_name END AS holder_name,
       count(*) AS n_files, sum(raw_size)::BIGINT AS raw_size
FROM {READABLE_ENTRIES} GROUP BY ALL
"""

LARGEST_TABLES_SQL = f"""
SELECT {TABLE},
       (row_number() OVER (PARTITION BY server_id ORDER BY gz DESC, db_name, table_name))::INT AS size_rank,
       gz AS repo_gz_size, raw AS repo_raw_size,
       gz / nullif(sum(gz) OVER (PARTITION BY server_id), 0) AS server_share,
       gz / nullif(raw, 0) AS gz_ratio
FROM (SELECT {TABLE}, sum(gz_size)::BIGINT AS gz, sum(raw_size)::BIGINT AS raw
      FROM {READABLE_ENTRIES} WHERE is_stored GROUP BY ALL)
QUALIFY size_rank <= 3
"""

SNAPSHOT_REPORT_SQL = f"""
SELECT {SNAPSHOT}, backup_type, start_date, stop_date,
       {_format_size("raw_size")} AS raw_text, {_format_size("gz_size")} AS gz_text,
       {_format_size("repo_raw_size")} AS repo_raw_text,
       {_format_size("repo_gz_size")} AS repo_gz_text,
       CASE WHEN backup_type IN ('diff', 'incr')
            THEN coalesce(array_to_string(list_sort(ref_names), ' '), '') END AS refs_text,
       CASE WHEN backup_type = 'part' THEN coalesce(labels, '') END AS partitions_text
FROM {READABLE_SNAPSHOTS}
JOIN (SELECT * FROM ({SIZE_ROLLUP_SQL}) WHERE rollup_level = 'snapshot') USING ({SNAPSHOT})
LEFT JOIN (
    SELECT {SNAPSHOT}, string_agg(DISTINCT label, ' ' ORDER BY label) AS labels
    FROM (SELECT {SNAPSHOT}, db_name || '.' || table_name || ':' || unnest(partition_labels) AS label
          FROM manifest_tables)
    GROUP BY ALL
) USING ({SNAPSHOT})
"""
