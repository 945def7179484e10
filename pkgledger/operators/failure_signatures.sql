WITH chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY (finished_at IS NOT NULL) DESC,
                                     finished_at DESC NULLS LAST, exit_code DESC NULLS LAST, length(log) DESC) AS rk,
               count(*) OVER (PARTITION BY run_id) AS n_reports
        FROM build_runs) WHERE rk = 1
),
fin AS (SELECT *, exit_code IS DISTINCT FROM 0 AS failed FROM chosen WHERE finished_at IS NOT NULL)
SELECT signature, count(*) AS n_runs, count(DISTINCT host_id) AS n_hosts, count(DISTINCT name) AS n_names
FROM (SELECT *, coalesce(regexp_replace(regexp_replace(list_filter((CASE WHEN log = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(log, '\n$', ''), chr(10)) END), lambda l: contains(l, 'ERROR') OR contains(l, 'error:'))[1], '^\s+|\s+$', '', 'g'), '[0-9]+', '#', 'g'), '(none)') AS signature FROM fin WHERE failed) GROUP BY ALL
