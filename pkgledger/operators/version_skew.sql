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
), installed AS (
    SELECT host_id, f[1] AS name, max(f[2]) AS version
    FROM (SELECT host_id, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
          FROM host_dumps WHERE source = 'local')
    WHERE len(f) >= 2
    GROUP BY host_id, f[1]
), followed AS (SELECT host_id, catalog_id FROM hosts WHERE catalog_id IS NOT NULL),
nh AS (SELECT catalog_id, count(*) AS n_hosts FROM followed GROUP BY ALL),
iv AS (
    SELECT f.catalog_id, i.host_id, i.name, i.version FROM installed i JOIN followed f ON f.host_id = i.host_id
    JOIN entries e ON e.catalog_id = f.catalog_id AND e.name = i.name
),
pv AS (SELECT catalog_id, name, version, count(*) AS cnt FROM iv GROUP BY ALL),
st AS (
    SELECT p.catalog_id, p.name, sum(cnt) AS n_installed, count(*) AS n_versions,
           sum(CASE WHEN p.version = v.target_version THEN cnt ELSE 0 END) AS n_at_target,
           first(p.version ORDER BY cnt DESC, p.version) AS top_version
    FROM pv p LEFT JOIN versions v ON v.catalog_id = p.catalog_id AND v.name = p.name GROUP BY ALL
)
SELECT e.catalog_id, e.name, nh.n_hosts, coalesce(st.n_installed, 0) AS n_installed,
       coalesce(st.n_versions, 0) AS n_versions, coalesce(st.n_at_target, 0) AS n_at_target, st.top_version
FROM entries e JOIN nh ON nh.catalog_id = e.catalog_id
LEFT JOIN st ON st.catalog_id = e.catalog_id AND st.name = e.name
