WITH runs AS (
    SELECT h.catalog_id, r.name, r.host_id, r.started_at, r.failed
    FROM (SELECT run_id, unnest(arg_max({'host_id': host_id, 'name': name, 'started_at': started_at, 'failed': exit_code IS DISTINCT FROM 0},
                                        (epoch_us(finished_at)::HUGEINT, coalesce(exit_code, -2147483648), length(log))))
          FROM build_runs WHERE finished_at IS NOT NULL GROUP BY run_id) r
    JOIN hosts h ON h.host_id = r.host_id WHERE h.catalog_id IS NOT NULL
),
changes AS (SELECT DISTINCT catalog_id, name, seq, ts, action, rev FROM change_log WHERE action IN ('add', 'update', 'remove')),
met AS (
    SELECT r.*, (SELECT max(c.seq) FROM changes c WHERE c.catalog_id = r.catalog_id AND c.name = r.name AND c.ts <= r.started_at) AS seq FROM runs r
),
known AS (SELECT m.*, c.rev FROM met m JOIN changes c ON c.catalog_id = m.catalog_id AND c.name = m.name AND c.seq = m.seq WHERE c.action <> 'remove'),
used AS (SELECT DISTINCT catalog_id, name, seq, rev FROM known),
marked AS (SELECT *, row_number() OVER w > 1 AND rev IS NOT DISTINCT FROM lag(rev) OVER w AS same FROM used WINDOW w AS (PARTITION BY catalog_id, name ORDER BY seq)),
numbered AS (SELECT *, count(*) FILTER (NOT same) OVER (PARTITION BY catalog_id, name ORDER BY seq) AS period FROM marked),
periods AS (
    SELECT k.catalog_id, k.name, n.period, min(k.seq) AS seq, any_value(k.rev) AS rev, count(*) AS n_runs, count(*) FILTER (k.failed) AS n_failed,
           count(DISTINCT k.host_id) FILTER (k.failed) AS n_failed_hosts
    FROM known k JOIN numbered n ON n.catalog_id = k.catalog_id AND n.name = k.name AND n.seq = k.seq GROUP BY ALL
)
SELECT p.catalog_id, p.name, p.seq, p.rev, p.n_runs, p.n_failed, p.n_failed_hosts, q.rev AS prev_rev, q.n_runs AS prev_runs, q.n_failed AS prev_failed
FROM periods p JOIN periods q ON q.catalog_id = p.catalog_id AND q.name = p.name AND q.period = p.period - 1
WHERE p.n_failed * q.n_runs > q.n_failed * p.n_runs
