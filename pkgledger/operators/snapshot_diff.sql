WITH changes AS (
    SELECT DISTINCT catalog_id, seq, ts, action, name, git_url, pkgbuild_path, rev
    FROM change_log WHERE action IN ('add', 'update', 'remove') AND name IS NOT NULL
),
a AS (SELECT catalog_id, name, git_url, pkgbuild_path, rev AS locked_rev, seq FROM (
        SELECT *, row_number() OVER (PARTITION BY catalog_id, name ORDER BY seq DESC) AS rk
        FROM changes WHERE ts <= TIMESTAMP '2026-04-01 00:00:00') WHERE rk = 1 AND action <> 'remove'),
b AS (SELECT catalog_id, name, git_url, pkgbuild_path, rev AS locked_rev, seq FROM (
        SELECT *, row_number() OVER (PARTITION BY catalog_id, name ORDER BY seq DESC) AS rk
        FROM changes WHERE ts <= TIMESTAMP '2026-10-01 00:00:00') WHERE rk = 1 AND action <> 'remove')
SELECT coalesce(a.catalog_id, b.catalog_id) AS catalog_id, coalesce(a.name, b.name) AS name,
       CASE WHEN a.name IS NULL THEN 'added' WHEN b.name IS NULL THEN 'removed'
            WHEN a.git_url IS DISTINCT FROM b.git_url OR a.pkgbuild_path IS DISTINCT FROM b.pkgbuild_path THEN 'moved'
            ELSE 'relocked' END AS change,
       a.locked_rev AS old_rev, b.locked_rev AS new_rev
FROM a FULL OUTER JOIN b ON a.catalog_id = b.catalog_id AND a.name = b.name
WHERE a.name IS NULL OR b.name IS NULL OR a.git_url IS DISTINCT FROM b.git_url
   OR a.pkgbuild_path IS DISTINCT FROM b.pkgbuild_path OR a.locked_rev IS DISTINCT FROM b.locked_rev
