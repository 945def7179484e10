WITH chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY (finished_at IS NOT NULL) DESC,
                                     finished_at DESC NULLS LAST, exit_code DESC NULLS LAST, length(log) DESC) AS rk,
               count(*) OVER (PARTITION BY run_id) AS n_reports
        FROM build_runs) WHERE rk = 1
),
fin AS (SELECT *, exit_code IS DISTINCT FROM 0 AS failed FROM chosen WHERE finished_at IS NOT NULL),
seqd AS (SELECT host_id, name, failed,
                lag(failed) OVER (PARTITION BY host_id, name ORDER BY started_at, run_id) AS prev FROM fin)
SELECT host_id, name, count(*) AS n_runs, count(*) FILTER (WHERE failed) AS n_failed,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> failed) AS n_flips
FROM seqd GROUP BY ALL HAVING count(*) FILTER (WHERE prev IS NOT NULL AND prev <> failed) >= 2
