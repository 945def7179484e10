WITH entries AS (
    SELECT catalog_id, name, min(git_url) AS git_url, min(pkgbuild_path) AS pkgbuild_path,
           min(locked_rev) AS locked_rev
    FROM (SELECT DISTINCT catalog_id, name, git_url, pkgbuild_path, locked_rev FROM packages)
    GROUP BY catalog_id, name
    HAVING count(*) = 1
), built AS (
    SELECT d.host_id, d.f[2] AS name, max(d.f[3]) AS version
    FROM (SELECT host_id, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
          FROM host_dumps WHERE source = 'sync') d
    JOIN hosts h ON h.host_id = d.host_id
    WHERE len(d.f) >= 3 AND d.f[1] = h.repo_name
    GROUP BY d.host_id, d.f[2]
), installed AS (
    SELECT host_id, f[1] AS name, max(f[2]) AS version
    FROM (SELECT host_id, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
          FROM host_dumps WHERE source = 'local')
    WHERE len(f) >= 2
    GROUP BY host_id, f[1]
), followed AS (SELECT host_id, catalog_id FROM hosts WHERE catalog_id IS NOT NULL),
install_plan AS (
    SELECT f.host_id, e.name,
           CASE WHEN b.version IS NULL THEN 'unavailable' WHEN i.version IS NULL THEN 'install'
                WHEN b.version <> i.version THEN 'replace' ELSE 'skip' END AS action,
           i.version AS from_version, b.version AS to_version
    FROM followed f JOIN entries e ON e.catalog_id = f.catalog_id
    LEFT JOIN built b ON b.host_id = f.host_id AND b.name = e.name
    LEFT JOIN installed i ON i.host_id = f.host_id AND i.name = e.name
) SELECT * FROM install_plan
