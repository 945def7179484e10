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
),
lint AS (
    SELECT catalog_id, name, found,
           found AND (coalesce(regexp_matches(pv, '[$`]'), false) OR coalesce(regexp_matches(pr, '[$`]'), false)
                      OR coalesce(regexp_matches(ep, '[$`]'), false)) AS computed_version,
           found AND coalesce(pv, '') = '' AS no_pkgver,
           found AND coalesce(pr, '') = '' AS no_pkgrel,
           found AND instr(content, chr(13)) > 0 AS crlf,
           found AND NOT list_contains(list_transform(list_filter(string_split_regex(regexp_replace(regexp_replace(array_to_string(list_filter(list_transform(list_filter(list_transform((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: split_part(l, '#', 1)), lambda l: regexp_matches(l, '(^|[^A-Za-z0-9_])' || 'pkgname=')), lambda l: substr(l, instr(l, 'pkgname=') + 8)), lambda v: v <> ''), chr(10)), '^\s+|\s+$', '', 'g'), '^\((.*)\)$', '\1', 's'), '\s+'), lambda w: w <> ''), lambda w: (CASE WHEN length(w) >= 2 AND ((starts_with(w, '"') AND ends_with(w, '"')) OR (starts_with(w, '''') AND ends_with(w, ''''))) THEN substr(w, 2, length(w) - 2) ELSE w END)), name) AS name_mismatch
    FROM rv
)
SELECT catalog_id, name, 'recipe_missing' AS issue FROM lint WHERE NOT found
UNION ALL SELECT catalog_id, name, 'computed_version' FROM lint WHERE computed_version
UNION ALL SELECT catalog_id, name, 'no_pkgver' FROM lint WHERE no_pkgver
UNION ALL SELECT catalog_id, name, 'no_pkgrel' FROM lint WHERE no_pkgrel
UNION ALL SELECT catalog_id, name, 'crlf' FROM lint WHERE crlf
UNION ALL SELECT catalog_id, name, 'name_mismatch' FROM lint WHERE name_mismatch
