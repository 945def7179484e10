WITH entries AS (
    SELECT catalog_id, name, min(git_url) AS git_url, min(pkgbuild_path) AS pkgbuild_path,
           min(locked_rev) AS locked_rev
    FROM (SELECT DISTINCT catalog_id, name, git_url, pkgbuild_path, locked_rev FROM packages)
    GROUP BY catalog_id, name
    HAVING count(*) = 1
), followed AS (SELECT host_id, catalog_id FROM hosts WHERE catalog_id IS NOT NULL)
SELECT f.host_id, e.catalog_id, row_number() OVER (PARTITION BY f.host_id ORDER BY e.name) AS seq, e.name, true AS known
FROM followed f JOIN entries e ON e.catalog_id = f.catalog_id
