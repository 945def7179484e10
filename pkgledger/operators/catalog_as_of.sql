WITH changes AS (
    SELECT DISTINCT catalog_id, seq, ts, action, name, git_url, pkgbuild_path, rev
    FROM change_log WHERE action IN ('add', 'update', 'remove') AND name IS NOT NULL
)
SELECT * FROM (SELECT catalog_id, name, git_url, pkgbuild_path, rev AS locked_rev, seq FROM (
        SELECT *, row_number() OVER (PARTITION BY catalog_id, name ORDER BY seq DESC) AS rk
        FROM changes WHERE ts <= TIMESTAMP '2026-07-01 00:00:00') WHERE rk = 1 AND action <> 'remove')
