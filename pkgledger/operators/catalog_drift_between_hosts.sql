WITH entries AS (
    SELECT catalog_id, name FROM (SELECT DISTINCT catalog_id, name, git_url, pkgbuild_path, locked_rev FROM packages) GROUP BY catalog_id, name HAVING count(*) = 1
),
built AS (
    SELECT h.catalog_id, d.f[2] AS name, h.host_id, max(d.f[3]) AS built_version
    FROM (SELECT host_id, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f FROM host_dumps WHERE source = 'sync') d
    JOIN hosts h ON h.host_id = d.host_id
    WHERE len(d.f) >= 3 AND d.f[1] = h.repo_name GROUP BY ALL
)
SELECT b.catalog_id, b.name, b.host_id, b.built_version, count(DISTINCT o.built_version) AS n_versions, count(*) AS n_hosts,
       count(*) FILTER (o.built_version = b.built_version) AS n_same
FROM built b JOIN entries e ON e.catalog_id = b.catalog_id AND e.name = b.name
JOIN built o ON o.catalog_id = b.catalog_id AND o.name = b.name
GROUP BY ALL HAVING count(DISTINCT o.built_version) > 1
