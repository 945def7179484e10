WITH locks AS (SELECT DISTINCT catalog_id, name, seq, ts, rev FROM change_log WHERE action IN ('add', 'update') AND name IS NOT NULL),
runs AS (
    SELECT * FROM build_runs
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY finished_at IS NULL, finished_at DESC, exit_code DESC NULLS LAST, length(log) DESC) = 1
),
builds AS (
    SELECT r.host_id, h.catalog_id, r.name, r.started_at
    FROM runs r JOIN hosts h ON h.host_id = r.host_id
    WHERE r.exit_code = 0 AND r.finished_at IS NOT NULL AND h.catalog_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.host_id, r.name ORDER BY r.started_at DESC, r.run_id DESC) = 1
),
ends AS (
    SELECT catalog_id, name, arg_max({'action': action, 'rev': rev}, seq) AS last
    FROM change_log WHERE action IN ('add', 'update', 'remove') AND name IS NOT NULL GROUP BY ALL
),
origin AS (
    SELECT b.*, (SELECT arg_max({'rev': l.rev}, l.seq).rev FROM locks l WHERE l.catalog_id = b.catalog_id AND l.name = b.name AND l.ts <= b.started_at) AS built_rev
    FROM builds b
),
stale AS (
    SELECT o.host_id, o.catalog_id, o.name, o.built_rev, e.last.rev AS locked_rev,
           coalesce((SELECT max(l.seq) FROM locks l WHERE l.catalog_id = o.catalog_id AND l.name = o.name AND l.rev IS NOT DISTINCT FROM o.built_rev), -1) AS left_at
    FROM origin o JOIN ends e ON e.catalog_id = o.catalog_id AND e.name = o.name
    WHERE e.last.action <> 'remove' AND o.built_rev IS DISTINCT FROM e.last.rev
)
SELECT host_id, catalog_id, name, built_rev, locked_rev, stale_since, epoch_us(TIMESTAMP '2027-01-01' - stale_since) / 86400e6 AS stale_days
FROM (SELECT s.*, (SELECT arg_min(l.ts, l.seq) FROM locks l WHERE l.catalog_id = s.catalog_id AND l.name = s.name AND l.seq > s.left_at) AS stale_since FROM stale s)
