WITH versions AS (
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
    ) SELECT catalog_id, name, target_version, version_source FROM versions
),
built AS (
    WITH built AS (
        SELECT d.host_id, d.f[2] AS name, max(d.f[3]) AS version
        FROM (SELECT host_id, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
              FROM host_dumps WHERE source = 'sync') d
        JOIN hosts h ON h.host_id = d.host_id
        WHERE len(d.f) >= 3 AND d.f[1] = h.repo_name
        GROUP BY d.host_id, d.f[2]
    ) SELECT host_id, name, version FROM built
),
installed AS (
    WITH installed AS (
        SELECT host_id, f[1] AS name, max(f[2]) AS version
        FROM (SELECT host_id, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
              FROM host_dumps WHERE source = 'local')
        WHERE len(f) >= 2
        GROUP BY host_id, f[1]
    ) SELECT host_id, name, version FROM installed
),
entries AS (
    SELECT catalog_id, name, min(git_url) AS git_url, min(pkgbuild_path) AS pkgbuild_path, min(locked_rev) AS locked_rev
    FROM (SELECT DISTINCT catalog_id, name, git_url, pkgbuild_path, locked_rev FROM packages) GROUP BY catalog_id, name HAVING count(*) = 1
),
fields AS (
    SELECT host_id, source, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f FROM host_dumps
),
listed AS (SELECT DISTINCT host_id, f[2] AS name FROM fields WHERE source = 'sync' AND len(f) >= 3 AND regexp_matches(f[1], '^[A-Za-z0-9._-]+$')),
recipes AS (
    SELECT git_url, rev, path,
           list_sort(list_distinct(list_transform(regexp_extract_all(
               coalesce(regexp_extract_all(chr(10) || regexp_replace(content, '#[^\n]*', '', 'g'), '\nlicense=\(([^)]*)\)', 1)[-1], ''),
               '("[^"]*"|''[^'']*''|\S)+'), lambda w: regexp_replace(w, '^"(.*)"$|^''(.*)''$', '\1\2')))) AS licenses
    FROM tree_files
),
known AS (
    SELECT e.catalog_id, e.name, e.git_url, e.locked_rev, v.target_version, r.licenses
    FROM entries e JOIN versions v ON v.catalog_id = e.catalog_id AND v.name = e.name
    LEFT JOIN recipes r ON r.git_url = e.git_url AND r.rev = e.locked_rev AND r.path = e.pkgbuild_path
)
SELECT i.host_id, i.name, i.version,
       CASE WHEN k.name IS NOT NULL THEN 'catalog' WHEN b.name IS NOT NULL THEN 'leftover' WHEN l.name IS NOT NULL THEN 'distribution' ELSE 'foreign' END AS origin,
       CASE WHEN i.version = k.target_version THEN k.git_url END AS git_url, CASE WHEN i.version = k.target_version THEN k.locked_rev END AS rev,
       CASE WHEN i.version = k.target_version THEN k.licenses END AS licenses
FROM installed i LEFT JOIN hosts h ON h.host_id = i.host_id
LEFT JOIN known k ON k.catalog_id = h.catalog_id AND k.name = i.name
LEFT JOIN built b ON b.host_id = i.host_id AND b.name = i.name LEFT JOIN listed l ON l.host_id = i.host_id AND l.name = i.name
