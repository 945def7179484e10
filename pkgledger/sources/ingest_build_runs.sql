WITH chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY (finished_at IS NOT NULL) DESC,
                                     finished_at DESC NULLS LAST, exit_code DESC NULLS LAST, length(log) DESC) AS rk,
               count(*) OVER (PARTITION BY run_id) AS n_reports
        FROM build_runs) WHERE rk = 1
),
fin AS (SELECT *, exit_code IS DISTINCT FROM 0 AS failed FROM chosen WHERE finished_at IS NOT NULL)
SELECT run_id, host_id, name, started_at, finished_at, exit_code,
       CASE WHEN finished_at IS NOT NULL THEN 'finished' ELSE 'running' END AS status, n_reports FROM chosen
