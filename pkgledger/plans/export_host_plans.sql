WITH entries AS (
    SELECT catalog_id, name, min(git_url) AS git_url, min(pkgbuild_path) AS pkgbuild_path,
           min(locked_rev) AS locked_rev
    FROM (SELECT DISTINCT catalog_id, name, git_url, pkgbuild_path, locked_rev FROM packages)
    GROUP BY catalog_id, name
    HAVING count(*) = 1
),
vals AS (
    SELECT git_url, rev, path, (CASE WHEN length(regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'pkgver='))[-1], 8), '#', 1), '^\s+|\s+$', '', 'g')) >= 2 AND ((starts_with(regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'pkgver='))[-1], 8), '#', 1), '^\s+|\s+$', '', 'g'), '"') AND ends_with(regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'pkgver='))[-1], 8), '#', 1), '^\s+|\s+$', '', 'g'), '"')) OR (starts_with(regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'pkgver='))[-1], 8), '#', 1), '^\s+|\s+$', '', 'g'), '''') AND ends_with(regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'pkgver='))[-1], 8), '#', 1), '^\s+|\s+$', '', 'g'), ''''))) THEN substr(regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'pkgver='))[-1], 8), '#', 1), '^\s+|\s+$', '', 'g'), 2, length(regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'pkgver='))[-1], 8), '#', 1), '^\s+|\s+$', '', 'g')) - 2) ELSE regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'pkgver='))[-1], 8), '#', 1), '^\s+|\s+$', '', 'g') END) AS pv, (CASE WHEN length(regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'pkgrel='))[-1], 8), '#', 1), '^\s+|\s+$', '', 'g')) >= 2 AND ((starts_with(regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'pkgrel='))[-1], 8), '#', 1), '^\s+|\s+$', '', 'g'), '"') AND ends_with(regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'pkgrel='))[-1], 8), '#', 1), '^\s+|\s+$', '', 'g'), '"')) OR (starts_with(regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'pkgrel='))[-1], 8), '#', 1), '^\s+|\s+$', '', 'g'), '''') AND ends_with(regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'pkgrel='))[-1], 8), '#', 1), '^\s+|\s+$', '', 'g'), ''''))) THEN substr(regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'pkgrel='))[-1], 8), '#', 1), '^\s+|\s+$', '', 'g'), 2, length(regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'pkgrel='))[-1], 8), '#', 1), '^\s+|\s+$', '', 'g')) - 2) ELSE regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'pkgrel='))[-1], 8), '#', 1), '^\s+|\s+$', '', 'g') END) AS pr, (CASE WHEN length(regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'epoch='))[-1], 7), '#', 1), '^\s+|\s+$', '', 'g')) >= 2 AND ((starts_with(regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'epoch='))[-1], 7), '#', 1), '^\s+|\s+$', '', 'g'), '"') AND ends_with(regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'epoch='))[-1], 7), '#', 1), '^\s+|\s+$', '', 'g'), '"')) OR (starts_with(regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'epoch='))[-1], 7), '#', 1), '^\s+|\s+$', '', 'g'), '''') AND ends_with(regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'epoch='))[-1], 7), '#', 1), '^\s+|\s+$', '', 'g'), ''''))) THEN substr(regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'epoch='))[-1], 7), '#', 1), '^\s+|\s+$', '', 'g'), 2, length(regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'epoch='))[-1], 7), '#', 1), '^\s+|\s+$', '', 'g')) - 2) ELSE regexp_replace(split_part(substr(list_filter((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: starts_with(l, 'epoch='))[-1], 7), '#', 1), '^\s+|\s+$', '', 'g') END) AS ep,
           content
    FROM tree_files
),
rv AS (
    SELECT e.catalog_id, e.name, e.git_url, e.locked_rev, e.pkgbuild_path, v.pv, v.pr, v.ep, v.content,
           v.git_url IS NOT NULL AS found, p.version AS probe,
           regexp_matches(e.name, '-(bzr|git|hg|svn)$') OR coalesce(regexp_matches(v.pv, '[$`]'), false)
             OR coalesce(regexp_matches(v.pr, '[$`]'), false) OR coalesce(regexp_matches(v.ep, '[$`]'), false) AS use_probe,
           coalesce(v.pv, '') <> '' AND coalesce(v.pr, '') <> '' AS has_static
    FROM entries e
    LEFT JOIN vals v ON v.git_url = e.git_url AND v.rev = e.locked_rev AND v.path = e.pkgbuild_path
    LEFT JOIN (SELECT catalog_id, name, max(version) AS version FROM version_probes GROUP BY ALL) p
           ON p.catalog_id = e.catalog_id AND p.name = e.name
),
versions AS (
    SELECT catalog_id, name,
           CASE WHEN use_probe THEN probe
                WHEN has_static THEN (CASE WHEN coalesce(ep, '') <> '' THEN ep || ':' ELSE '' END) || pv || '-' || pr
                END AS target_version,
           CASE WHEN use_probe THEN (CASE WHEN probe IS NOT NULL THEN 'probe' ELSE 'unknown' END)
                WHEN has_static THEN 'static' ELSE 'unknown' END AS version_source
    FROM rv
), built AS (
    SELECT d.host_id, d.f[2] AS name, max(d.f[3]) AS version
    FROM (SELECT host_id, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
          FROM host_dumps WHERE source = 'sync') d
    JOIN hosts h ON h.host_id = d.host_id
    WHERE len(d.f) >= 3 AND d.f[1] = h.repo_name
    GROUP BY d.host_id, d.f[2]
), followed AS (SELECT host_id, catalog_id FROM hosts WHERE catalog_id IS NOT NULL),
stale AS (
    SELECT f.host_id, v.catalog_id, v.name, b.version AS built_version, v.target_version,
           CASE WHEN b.version IS NULL THEN 'not_built' WHEN v.target_version IS NULL THEN 'unknown'
                WHEN b.version = v.target_version THEN 'current' ELSE 'stale' END AS state
    FROM followed f JOIN versions v ON v.catalog_id = f.catalog_id
    LEFT JOIN built b ON b.host_id = f.host_id AND b.name = v.name
), 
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
),

install_plan AS (
    SELECT f.host_id, e.name,
           CASE WHEN b.version IS NULL THEN 'unavailable' WHEN i.version IS NULL THEN 'install'
                WHEN b.version <> i.version THEN 'replace' ELSE 'skip' END AS action,
           i.version AS from_version, b.version AS to_version
    FROM followed f JOIN entries e ON e.catalog_id = f.catalog_id
    LEFT JOIN built b ON b.host_id = f.host_id AND b.name = e.name
    LEFT JOIN installed i ON i.host_id = f.host_id AND i.name = e.name
)
SELECT host_id, name, 'build' AS plan, 'build' AS action FROM stale WHERE state <> 'current'
UNION ALL SELECT host_id, name, 'install', action FROM install_plan WHERE action IN ('install', 'replace')
UNION ALL SELECT host_id, name, 'remove', CASE WHEN uninstall THEN 'uninstall' ELSE 'drop' END
          FROM remove_plan WHERE uninstall OR drop_built
