WITH ops AS (
    SELECT DISTINCT catalog_id, seq, action, fingerprint, armored FROM change_log
    WHERE action IN ('key_import', 'key_delete') AND fingerprint IS NOT NULL
)
SELECT catalog_id, fingerprint, armored, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY catalog_id, fingerprint ORDER BY seq DESC) AS rk FROM ops)
WHERE rk = 1 AND action = 'key_import'
