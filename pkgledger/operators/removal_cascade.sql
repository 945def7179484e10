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
pkgchanges AS (
    SELECT DISTINCT catalog_id, seq, action, name FROM change_log
    WHERE action IN ('add', 'update', 'remove') AND name IS NOT NULL
),
targets AS (
    SELECT catalog_id, name FROM (
        SELECT *, row_number() OVER (PARTITION BY catalog_id, name ORDER BY seq DESC) AS rk FROM pkgchanges)
    WHERE rk = 1 AND action = 'remove'
),
start AS (SELECT f.host_id, t.name FROM followed f JOIN targets t ON t.catalog_id = f.catalog_id
          JOIN installed i ON i.host_id = f.host_id AND i.name = t.name),
r(host_id, name, d) AS (
    SELECT host_id, name, 0 FROM start
    UNION
    SELECT r.host_id, e.name, r.d + 1 FROM r JOIN e ON e.depends_on = r.name
    JOIN installed i ON i.host_id = r.host_id AND i.name = e.name
    WHERE r.d < (SELECT c FROM nn)
)
SELECT host_id, name, min(d)::INTEGER AS depth FROM r GROUP BY ALL
