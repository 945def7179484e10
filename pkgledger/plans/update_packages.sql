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
lh AS (
    SELECT e.catalog_id, e.name, e.git_url, e.locked_rev, h.head_rev, e.pkgbuild_path,
           CASE WHEN e.pkgbuild_path IS NULL THEN NULL WHEN instr(e.pkgbuild_path, '/') = 0 THEN '.'
              ELSE regexp_extract(e.pkgbuild_path, '^(.*)/[^/]*$', 1) END AS dir,
           EXISTS (SELECT 1 FROM tree_files t WHERE t.git_url = e.git_url AND t.rev = e.locked_rev) AS has_lock,
           EXISTS (SELECT 1 FROM tree_files t WHERE t.git_url = e.git_url AND t.rev = h.head_rev) AS has_head
    FROM entries e LEFT JOIN repo_heads h ON h.git_url = e.git_url
),
known AS (
    SELECT * FROM lh WHERE locked_rev IS NOT NULL AND head_rev IS NOT NULL AND pkgbuild_path IS NOT NULL
                          AND has_lock AND has_head
),
cand AS (
    SELECT DISTINCT k.catalog_id, k.name, k.git_url, k.locked_rev, k.head_rev, k.dir, t.path
    FROM known k JOIN tree_files t ON t.git_url = k.git_url AND t.rev IN (k.locked_rev, k.head_rev)
    WHERE k.locked_rev <> k.head_rev
),
cmp AS (
    SELECT c.*, a.content AS lc, b.content AS hc FROM cand c
    LEFT JOIN tree_files a ON a.git_url = c.git_url AND a.rev = c.locked_rev AND a.path = c.path
    LEFT JOIN tree_files b ON b.git_url = c.git_url AND b.rev = c.head_rev AND b.path = c.path
),
file_changes AS (
    SELECT catalog_id, name, git_url, locked_rev, head_rev, path,
           CASE WHEN lc IS NULL THEN 'added' WHEN hc IS NULL THEN 'deleted' ELSE 'modified' END AS change
    FROM cmp WHERE (dir = '.' OR starts_with(path, dir || '/')) AND (lc IS NULL OR hc IS NULL OR lc <> hc)
),
upstream AS (
    SELECT catalog_id, name, path, change FROM file_changes
    UNION ALL
    SELECT catalog_id, name, NULL, 'unknown' FROM lh
    WHERE locked_rev IS NULL OR head_rev IS NULL OR pkgbuild_path IS NULL OR NOT has_lock OR NOT has_head
),
nfiles AS (SELECT catalog_id, name, count(*) AS n_files FROM upstream WHERE change <> 'unknown' GROUP BY ALL), decs AS (
    SELECT catalog_id, name,
           max(answer) FILTER (WHERE stage = 'review') AS ra, count(*) FILTER (WHERE stage = 'review') AS rn,
           max(answer) FILTER (WHERE stage = 'merge') AS ma, count(*) FILTER (WHERE stage = 'merge') AS mn,
           max(answer) FILTER (WHERE stage = 'vcs') AS va, count(*) FILTER (WHERE stage = 'vcs') AS vn
    FROM decisions GROUP BY ALL
),
cat AS (
    SELECT e.catalog_id, e.name, e.locked_rev, h.head_rev,
           coalesce(n.n_files, 0) > 0 AND coalesce((CASE WHEN d.ra IS NULL THEN 'pending'
      WHEN regexp_matches(regexp_replace(d.ra, '^\s+', ''), '^[nN]') THEN 'declined'
      ELSE 'approved' END) = 'approved', false)
               AND coalesce((CASE WHEN d.ma IS NULL THEN 'pending'
      WHEN regexp_matches(regexp_replace(d.ma, '^\s+', ''), '^[nN]') THEN 'declined'
      ELSE 'approved' END) = 'approved', false) AS recipe_ok,
           regexp_matches(e.name, '-(bzr|git|hg|svn)$') AND coalesce((CASE WHEN d.va IS NULL THEN 'pending'
      WHEN regexp_matches(regexp_replace(d.va, '^\s+', ''), '^[nN]') THEN 'declined'
      ELSE 'approved' END) = 'approved', false) AS vcs_ok
    FROM entries e LEFT JOIN nfiles n ON n.catalog_id = e.catalog_id AND n.name = e.name
    LEFT JOIN decs d ON d.catalog_id = e.catalog_id AND d.name = e.name
    LEFT JOIN repo_heads h ON h.git_url = e.git_url
),
upd AS (
    SELECT s.host_id, s.catalog_id, s.name,
           CASE WHEN c.recipe_ok THEN 'recipe_updated' WHEN c.vcs_ok AND s.state <> 'current' THEN 'vcs_updated'
                ELSE 'no_change' END AS outcome,
           CASE WHEN c.recipe_ok THEN c.head_rev WHEN c.vcs_ok AND s.state <> 'current' THEN c.locked_rev END AS new_rev
    FROM stale s JOIN cat c ON c.catalog_id = s.catalog_id AND c.name = s.name
) SELECT * FROM upd
