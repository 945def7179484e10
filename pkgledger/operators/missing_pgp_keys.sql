WITH chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY (finished_at IS NOT NULL) DESC,
                                     finished_at DESC NULLS LAST, exit_code DESC NULLS LAST, length(log) DESC) AS rk,
               count(*) OVER (PARTITION BY run_id) AS n_reports
        FROM build_runs) WHERE rk = 1
),
fin AS (SELECT *, exit_code IS DISTINCT FROM 0 AS failed FROM chosen WHERE finished_at IS NOT NULL),
ops AS (
    SELECT DISTINCT catalog_id, seq, action, fingerprint FROM change_log
    WHERE action IN ('key_import', 'key_delete') AND fingerprint IS NOT NULL
),
keys AS (
    SELECT catalog_id, fingerprint FROM (
        SELECT *, row_number() OVER (PARTITION BY catalog_id, fingerprint ORDER BY seq DESC) AS rk FROM ops)
    WHERE rk = 1 AND action = 'key_import'
),
cited AS (
    SELECT DISTINCT h.catalog_id, f.run_id, f.name, upper(k) AS key_id
    FROM (SELECT *, unnest(regexp_extract_all(log, 'unknown public key ([0-9A-Fa-f]{16})', 1)) AS k FROM fin WHERE failed) f
    JOIN hosts h ON h.host_id = f.host_id WHERE h.catalog_id IS NOT NULL
)
SELECT catalog_id, key_id, count(DISTINCT run_id) AS n_runs, count(DISTINCT name) AS n_names FROM cited c
WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.catalog_id = c.catalog_id AND ends_with(upper(k.fingerprint), c.key_id))
GROUP BY ALL
