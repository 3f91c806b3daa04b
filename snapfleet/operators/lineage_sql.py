"""DuckDB SQL equivalents of the `lineage` queries."""

from snapfleet.operators.snapshots_sql import (
    ENTRIES,
    READABLE_SNAPSHOTS,
    SNAPSHOT,
    is_valid_snapshot_name,
)

EDGES = f"""(
    SELECT DISTINCT * FROM (SELECT {SNAPSHOT}, unnest(ref_names) AS ref_name FROM {READABLE_SNAPSHOTS})
    WHERE {is_valid_snapshot_name("ref_name")})"""
STORED_BYTES = f"(SELECT {SNAPSHOT}, sum(gz_size) AS gz FROM {ENTRIES} WHERE is_stored GROUP BY ALL)"


def shortest_paths(edges: str) -> str:
    """Build a subquery for the minimum `hops` from each `snapshot_name` to every reachable `target`."""
    return f"""(
    WITH RECURSIVE step AS (SELECT *, count(*) OVER (PARTITION BY server_id) AS most FROM {edges}),
    walk(server_id, snapshot_name, target, hops) AS (
        SELECT {SNAPSHOT}, ref_name, 1 FROM step
        UNION
        SELECT w.server_id, w.snapshot_name, s.ref_name, w.hops + 1
        FROM walk w JOIN step s ON s.server_id = w.server_id AND s.snapshot_name = w.target
        WHERE w.hops < s.most
    )
    SELECT {SNAPSHOT}, target, min(hops) AS hops FROM walk GROUP BY ALL)"""


DEPENDENCY_GRAPH_SQL = f"""
SELECT {SNAPSHOT},
       CASE WHEN has_head IS NULL THEN 'absent' WHEN read_error IS NULL THEN 'ok'
            ELSE 'unreadable' END AS state,
       coalesce(targets, '') AS depends_on, coalesce(sources, '') AS needed_by,
       coalesce(n_targets, 0) AS n_depends_on, coalesce(n_sources, 0) AS n_needed_by
FROM (SELECT {SNAPSHOT} FROM {READABLE_SNAPSHOTS} UNION SELECT server_id, ref_name FROM {EDGES})
LEFT JOIN (SELECT *, true AS has_head FROM manifest_heads) USING ({SNAPSHOT})
LEFT JOIN (SELECT {SNAPSHOT}, string_agg(ref_name, ',' ORDER BY ref_name) AS targets, count(*) AS n_targets
           FROM {EDGES} GROUP BY ALL) USING ({SNAPSHOT})
LEFT JOIN (SELECT server_id, e.ref_name AS snapshot_name, count(*) AS n_sources,
                  string_agg(e.snapshot_name, ',' ORDER BY e.snapshot_name) AS sources
           FROM {EDGES} AS e GROUP BY 1, 2) USING ({SNAPSHOT})
"""

DEPENDENCY_CLOSURE_SQL = f"""
SELECT {SNAPSHOT}, target AS ancestor_name, hops FROM {shortest_paths(EDGES)} WHERE target <> snapshot_name
"""

BROKEN_SNAPSHOTS_SQL = f"""
SELECT p.server_id, p.snapshot_name, hops, target AS gone_name
FROM {shortest_paths(EDGES)} AS p
ANTI JOIN manifest_heads h ON h.server_id = p.server_id AND h.snapshot_name = p.target
QUALIFY row_number() OVER (PARTITION BY p.server_id, p.snapshot_name ORDER BY hops, target) = 1
"""

_LINKS = f"""(
    WITH inner_edges AS (
        SELECT e.* FROM {EDGES} AS e
        SEMI JOIN {READABLE_SNAPSHOTS} AS r ON r.server_id = e.server_id AND r.snapshot_name = e.ref_name)
    SELECT * FROM inner_edges
    UNION SELECT server_id, ref_name, snapshot_name FROM inner_edges)"""

SNAPSHOT_FAMILIES_SQL = f"""
WITH RECURSIVE links AS {_LINKS},
kin(server_id, snapshot_name, relative) AS (
    SELECT {SNAPSHOT}, snapshot_name FROM {READABLE_SNAPSHOTS}
    UNION
    SELECT k.server_id, k.snapshot_name, l.ref_name
    FROM kin k JOIN links l ON l.server_id = k.server_id AND l.snapshot_name = k.relative
)
SELECT {SNAPSHOT}, family_name, count(*) OVER kindred AS n_members,
       coalesce(sum(gz) OVER kindred, 0)::BIGINT AS family_gz_size
FROM (SELECT {SNAPSHOT}, min(relative) AS family_name FROM kin GROUP BY ALL)
LEFT JOIN {STORED_BYTES} USING ({SNAPSHOT})
WINDOW kindred AS (PARTITION BY server_id, family_name)
"""
