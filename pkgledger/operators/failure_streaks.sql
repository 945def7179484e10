WITH chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY (finished_at IS NOT NULL) DESC,
                                     finished_at DESC NULLS LAST, exit_code DESC NULLS LAST, length(log) DESC) AS rk,
               count(*) OVER (PARTITION BY run_id) AS n_reports
        FROM build_runs) WHERE rk = 1
),
fin AS (SELECT *, exit_code IS DISTINCT FROM 0 AS failed FROM chosen WHERE finished_at IS NOT NULL),
lastok AS (SELECT host_id, name, max({'f': finished_at, 'r': run_id}) FILTER (WHERE NOT failed) AS ok FROM fin GROUP BY ALL),
lastrun AS (SELECT host_id, name, arg_max(failed, {'f': finished_at, 'r': run_id}) AS last_failed FROM fin GROUP BY ALL),
after AS (
    SELECT f.host_id, f.name, f.started_at, f.finished_at, f.run_id, o.ok FROM fin f
    JOIN lastrun l ON l.host_id = f.host_id AND l.name = f.name AND l.last_failed
    LEFT JOIN lastok o ON o.host_id = f.host_id AND o.name = f.name
    WHERE o.ok IS NULL OR {'f': f.finished_at, 'r': f.run_id} > o.ok
)
SELECT host_id, name, count(*) AS streak, arg_min(started_at, {'f': finished_at, 'r': run_id}) AS failing_since,
       any_value(ok).f AS last_success_at
FROM after GROUP BY ALL
