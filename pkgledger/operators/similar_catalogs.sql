WITH entries AS (
    SELECT catalog_id, name, min(git_url) AS git_url, min(pkgbuild_path) AS pkgbuild_path,
           min(locked_rev) AS locked_rev
    FROM (SELECT DISTINCT catalog_id, name, git_url, pkgbuild_path, locked_rev FROM packages)
    GROUP BY catalog_id, name
    HAVING count(*) = 1
),
sz AS (SELECT catalog_id, count(*) AS n FROM entries GROUP BY ALL),
inter AS (SELECT a.catalog_id AS catalog_a, b.catalog_id AS catalog_b, count(*) AS i
          FROM entries a JOIN entries b ON a.name = b.name AND a.catalog_id < b.catalog_id GROUP BY ALL)
SELECT catalog_a, catalog_b, i::DOUBLE / (sa.n + sb.n - i) AS jaccard FROM inter
JOIN sz sa ON sa.catalog_id = catalog_a JOIN sz sb ON sb.catalog_id = catalog_b
WHERE i::DOUBLE / (sa.n + sb.n - i) >= 0.3
