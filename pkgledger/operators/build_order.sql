WITH RECURSIVE entries AS (
    SELECT catalog_id, name, min(git_url) AS git_url, min(pkgbuild_path) AS pkgbuild_path,
           min(locked_rev) AS locked_rev
    FROM (SELECT DISTINCT catalog_id, name, git_url, pkgbuild_path, locked_rev FROM packages)
    GROUP BY catalog_id, name
    HAVING count(*) = 1
), e AS (SELECT DISTINCT name, depends_on FROM depends),
ce AS (SELECT a.catalog_id, e.name, e.depends_on FROM e
       JOIN entries a ON a.name = e.name JOIN entries b ON b.catalog_id = a.catalog_id AND b.name = e.depends_on
       WHERE e.name <> e.depends_on),
nn AS (SELECT count(*) + 1 AS c FROM entries),
p(catalog_id, name, dep, d) AS (
    SELECT catalog_id, name, depends_on, 1 FROM ce
    UNION
    SELECT p.catalog_id, p.name, ce.depends_on, p.d + 1 FROM p JOIN ce ON ce.catalog_id = p.catalog_id AND ce.name = p.dep
    WHERE p.d < (SELECT c FROM nn)
),
cyc AS (SELECT DISTINCT catalog_id, name FROM p WHERE name = dep),
bad AS (SELECT DISTINCT p.catalog_id, p.name FROM p JOIN cyc ON cyc.catalog_id = p.catalog_id AND cyc.name = p.dep
        UNION SELECT catalog_id, name FROM cyc),
lv AS (SELECT catalog_id, name, max(d) AS level FROM p GROUP BY ALL)
SELECT en.catalog_id, en.name,
       CASE WHEN b.name IS NOT NULL THEN NULL ELSE coalesce(lv.level, 0) END::INTEGER AS level
FROM entries en LEFT JOIN bad b ON b.catalog_id = en.catalog_id AND b.name = en.name
LEFT JOIN lv ON lv.catalog_id = en.catalog_id AND lv.name = en.name
