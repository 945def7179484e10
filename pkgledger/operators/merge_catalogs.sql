WITH entries AS (
    SELECT catalog_id, name, min(git_url) AS git_url, min(pkgbuild_path) AS pkgbuild_path, min(locked_rev) AS locked_rev
    FROM (SELECT DISTINCT catalog_id, name, git_url, pkgbuild_path, locked_rev FROM packages) GROUP BY catalog_id, name HAVING count(*) = 1
),
dated AS (
    SELECT e.name, CASE WHEN git_url LIKE '%.git' THEN git_url ELSE git_url || '.git' END AS git_url, pkgbuild_path, locked_rev,
           (SELECT max(c.ts) FROM change_log c WHERE c.catalog_id = e.catalog_id AND c.name = e.name
              AND c.action IN ('add', 'update') AND c.rev = e.locked_rev) AS since
    FROM entries e
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY since DESC NULLS LAST, locked_rev DESC NULLS LAST) AS nth,
           count(*) OVER (PARTITION BY name) AS n_catalogs FROM dated
),
variety AS (
    SELECT name, count(DISTINCT {'u': git_url, 'p': pkgbuild_path}) AS n_sources, count(DISTINCT {'r': locked_rev}) AS n_revs FROM dated GROUP BY name
)
SELECT r.name, CASE WHEN n_sources > 1 THEN 'conflict' WHEN n_revs > 1 THEN 'relocked' ELSE 'same' END AS outcome, n_catalogs,
       CASE WHEN n_sources = 1 THEN git_url END AS git_url, CASE WHEN n_sources = 1 THEN pkgbuild_path END AS pkgbuild_path,
       CASE WHEN n_sources = 1 THEN locked_rev END AS locked_rev
FROM ranked r JOIN variety v ON v.name = r.name WHERE nth = 1
