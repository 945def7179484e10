WITH entries AS (
    SELECT catalog_id, name, min(git_url) AS git_url, min(pkgbuild_path) AS pkgbuild_path,
           min(locked_rev) AS locked_rev
    FROM (SELECT DISTINCT catalog_id, name, git_url, pkgbuild_path, locked_rev FROM packages)
    GROUP BY catalog_id, name
    HAVING count(*) = 1
)
SELECT e.catalog_id, e.name, e.locked_rev,
       (SELECT max(c.ts) FROM change_log c WHERE c.catalog_id = e.catalog_id AND c.name = e.name
          AND c.action IN ('add', 'update') AND c.rev = e.locked_rev) AS locked_since,
       CASE WHEN h.head_rev IS NULL OR e.locked_rev IS NULL THEN NULL ELSE h.head_rev <> e.locked_rev END AS head_moved
FROM entries e LEFT JOIN repo_heads h ON h.git_url = e.git_url
