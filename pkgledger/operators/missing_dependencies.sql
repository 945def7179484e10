WITH RECURSIVE entries AS (
    SELECT catalog_id, name, min(git_url) AS git_url, min(pkgbuild_path) AS pkgbuild_path,
           min(locked_rev) AS locked_rev
    FROM (SELECT DISTINCT catalog_id, name, git_url, pkgbuild_path, locked_rev FROM packages)
    GROUP BY catalog_id, name
    HAVING count(*) = 1
), installed AS (
    SELECT host_id, f[1] AS name, max(f[2]) AS version
    FROM (SELECT host_id, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
          FROM host_dumps WHERE source = 'local')
    WHERE len(f) >= 2
    GROUP BY host_id, f[1]
), followed AS (SELECT host_id, catalog_id FROM hosts WHERE catalog_id IS NOT NULL), e AS (SELECT DISTINCT name, depends_on FROM depends), nn AS (SELECT count(*) AS c FROM (SELECT name FROM e UNION SELECT depends_on FROM e)),
targets AS (SELECT f.host_id, e2.name FROM followed f JOIN entries e2 ON e2.catalog_id = f.catalog_id),
r(host_id, name, d) AS (
    SELECT t.host_id, e.depends_on, 1 FROM targets t JOIN e ON e.name = t.name
    WHERE NOT EXISTS (SELECT 1 FROM installed i WHERE i.host_id = t.host_id AND i.name = e.depends_on)
    UNION
    SELECT r.host_id, e.depends_on, r.d + 1 FROM r JOIN e ON e.name = r.name
    WHERE r.d < (SELECT c FROM nn)
      AND NOT EXISTS (SELECT 1 FROM installed i WHERE i.host_id = r.host_id AND i.name = e.depends_on)
)
SELECT host_id, name, min(d)::INTEGER AS depth FROM r GROUP BY ALL
