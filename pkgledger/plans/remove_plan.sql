WITH entries AS (
    SELECT catalog_id, name, min(git_url) AS git_url, min(pkgbuild_path) AS pkgbuild_path,
           min(locked_rev) AS locked_rev
    FROM (SELECT DISTINCT catalog_id, name, git_url, pkgbuild_path, locked_rev FROM packages)
    GROUP BY catalog_id, name
    HAVING count(*) = 1
), followed AS (SELECT host_id, catalog_id FROM hosts WHERE catalog_id IS NOT NULL),
outs AS (
    SELECT DISTINCT host_id, name, regexp_extract(o, '^(.*)-([^-]+-[^-]+)-([^-]*)$', 1) AS s, regexp_extract(o, '^(.*)-([^-]+-[^-]+)-([^-]*)$', 3) AS x
    FROM (SELECT b.host_id, b.name, unnest(b.package_files) AS o
          FROM build_runs b JOIN followed f ON f.host_id = b.host_id
          JOIN entries e ON e.catalog_id = f.catalog_id AND e.name = b.name)
    WHERE regexp_matches(o, '^(.*)-([^-]+-[^-]+)-([^-]*)$')
),
files AS (
    SELECT DISTINCT host_id, regexp_replace(line, '^\s+|\s+$', '', 'g') AS file_name FROM host_dumps WHERE source = 'files' AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
),
matches AS (
    SELECT o.host_id, o.name, f.file_name,
           CASE WHEN bool_or(regexp_matches(f.file_name, '^(.*)-([^-]+-[^-]+)-([^-]*)$')
                             AND regexp_extract(f.file_name, '^(.*)-([^-]+-[^-]+)-([^-]*)$', 1) = o.s
                             AND regexp_extract(f.file_name, '^(.*)-([^-]+-[^-]+)-([^-]*)$', 3) = o.x) THEN 'exact' ELSE 'glob_only' END AS match
    FROM outs o JOIN files f ON f.host_id = o.host_id
    WHERE (regexp_matches(f.file_name, '^(.*)-([^-]+-[^-]+)-([^-]*)$') AND regexp_extract(f.file_name, '^(.*)-([^-]+-[^-]+)-([^-]*)$', 1) = o.s
           AND regexp_extract(f.file_name, '^(.*)-([^-]+-[^-]+)-([^-]*)$', 3) = o.x)
       OR (starts_with(f.file_name, o.s || '-') AND ends_with(f.file_name, '-' || o.x)
           AND length(f.file_name) >= length(o.s) + length(o.x) + 3)
    GROUP BY ALL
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
),
pkgchanges AS (
    SELECT DISTINCT catalog_id, seq, action, name FROM change_log
    WHERE action IN ('add', 'update', 'remove') AND name IS NOT NULL
),
targets AS (
    SELECT catalog_id, name FROM (
        SELECT *, row_number() OVER (PARTITION BY catalog_id, name ORDER BY seq DESC) AS rk FROM pkgchanges)
    WHERE rk = 1 AND action = 'remove'
),
rp AS (
    SELECT f.host_id, t.name, b.name IS NOT NULL AS drop_built, e.name IS NOT NULL AS drop_catalog,
           i.name IS NOT NULL AS uninstall
    FROM followed f JOIN targets t ON t.catalog_id = f.catalog_id
    LEFT JOIN built b ON b.host_id = f.host_id AND b.name = t.name
    LEFT JOIN entries e ON e.catalog_id = t.catalog_id AND e.name = t.name
    LEFT JOIN installed i ON i.host_id = f.host_id AND i.name = t.name
),
remove_plan AS (
    SELECT rp.host_id, rp.name, drop_built, drop_catalog, uninstall,
           CASE WHEN drop_built THEN coalesce((SELECT list(DISTINCT m.file_name ORDER BY m.file_name) FROM matches m
                     WHERE m.host_id = rp.host_id AND m.name = rp.name AND m.match = 'exact'), []::VARCHAR[])
                ELSE []::VARCHAR[] END AS files,
           CASE WHEN drop_built OR drop_catalog THEN 'removed' ELSE 'not_present' END AS outcome
    FROM rp
) SELECT * FROM remove_plan
