WITH chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY (finished_at IS NOT NULL) DESC,
                                     finished_at DESC NULLS LAST, exit_code DESC NULLS LAST, length(log) DESC) AS rk,
               count(*) OVER (PARTITION BY run_id) AS n_reports
        FROM build_runs) WHERE rk = 1
),
fin AS (SELECT *, exit_code IS DISTINCT FROM 0 AS failed FROM chosen WHERE finished_at IS NOT NULL)
SELECT name, count(*) AS n_runs, count(*) FILTER (WHERE failed) AS n_failed,
       count(*) FILTER (WHERE contains(log, 'One or more PGP signatures could not be verified')) AS n_pgp, count(DISTINCT host_id) AS n_hosts,
       (count(*) FILTER (WHERE failed))::DOUBLE / count(*) AS failure_rate
FROM fin GROUP BY ALL
