WITH entries AS (
    SELECT catalog_id, name, min(git_url) AS git_url, min(pkgbuild_path) AS pkgbuild_path,
           min(locked_rev) AS locked_rev
    FROM (SELECT DISTINCT catalog_id, name, git_url, pkgbuild_path, locked_rev FROM packages)
    GROUP BY catalog_id, name
    HAVING count(*) = 1
), changes AS (
    SELECT DISTINCT catalog_id, seq, ts, action, name, git_url, pkgbuild_path, rev
    FROM change_log WHERE action IN ('add', 'update', 'remove') AND name IS NOT NULL
),
last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY catalog_id, name ORDER BY seq DESC) AS rk
                   FROM changes WHERE ts >= TIMESTAMP '2026-10-01 00:00:00') WHERE rk = 1
)
SELECT catalog_id, name, git_url, pkgbuild_path, locked_rev FROM entries e
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.catalog_id = e.catalog_id AND l.name = e.name)
UNION ALL
SELECT catalog_id, name, git_url, pkgbuild_path, rev FROM last WHERE action <> 'remove'
