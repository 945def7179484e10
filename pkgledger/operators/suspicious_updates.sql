WITH changes AS (
    WITH entries AS (
        SELECT catalog_id, name, min(git_url) AS git_url, min(pkgbuild_path) AS pkgbuild_path,
               min(locked_rev) AS locked_rev
        FROM (SELECT DISTINCT catalog_id, name, git_url, pkgbuild_path, locked_rev FROM packages)
        GROUP BY catalog_id, name
        HAVING count(*) = 1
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
    nfiles AS (SELECT catalog_id, name, count(*) AS n_files FROM upstream WHERE change <> 'unknown' GROUP BY ALL) SELECT * FROM upstream
),
entries AS (
    SELECT catalog_id, name, min(git_url) AS git_url, min(pkgbuild_path) AS pkgbuild_path, min(locked_rev) AS locked_rev
    FROM (SELECT DISTINCT catalog_id, name, git_url, pkgbuild_path, locked_rev FROM packages) GROUP BY catalog_id, name HAVING count(*) = 1
),
recipe_keys AS (
    SELECT DISTINCT git_url, rev, path, upper(word) AS fingerprint
    FROM (SELECT git_url, rev, path, unnest(string_split_regex(listed, '[^0-9A-Fa-f]+')) AS word FROM (
              SELECT git_url, rev, path, unnest(regexp_extract_all(chr(10) || regexp_replace(content, '#[^\n]*', '', 'g'), '\nvalidpgpkeys=\(([^)]*)\)', 1)) AS listed
              FROM tree_files))
    WHERE length(word) = 40
),
pairs AS (
    SELECT e.catalog_id, e.name, e.git_url, e.pkgbuild_path AS path, e.locked_rev AS old_rev, h.head_rev AS new_rev,
           regexp_replace(o.content, '#[^\n]*', '', 'g') AS old, regexp_replace(n.content, '#[^\n]*', '', 'g') AS new
    FROM entries e JOIN changes c ON c.catalog_id = e.catalog_id AND c.name = e.name AND c.path = e.pkgbuild_path AND c.change = 'modified'
    JOIN repo_heads h ON h.git_url = e.git_url
    JOIN tree_files o ON o.git_url = e.git_url AND o.rev = e.locked_rev AND o.path = e.pkgbuild_path
    JOIN tree_files n ON n.git_url = e.git_url AND n.rev = h.head_rev AND n.path = e.pkgbuild_path
),
found AS (
    SELECT *, list_filter(list_transform(regexp_extract_all(old, '://([^/?)"''\s]*)', 1), lambda a: lower(regexp_replace(regexp_replace(a, '^.*@', ''), ':.*$', ''))), lambda h: h <> '') AS old_hosts,
           list_filter(list_transform(regexp_extract_all(new, '://([^/?)"''\s]*)', 1), lambda a: lower(regexp_replace(regexp_replace(a, '^.*@', ''), ':.*$', ''))), lambda h: h <> '') AS new_hosts,
           list_filter(regexp_extract_all(lower(old), '[0-9a-f]+'), lambda d: length(d) IN (32, 64, 128)) AS old_sums,
           list_filter(regexp_extract_all(lower(new), '[0-9a-f]+'), lambda d: length(d) IN (32, 64, 128)) AS new_sums,
           trim(regexp_extract_all(chr(10) || old, '\npkgver=([^\n]*)', 1)[-1], chr(13) || ' "''' || chr(9)) AS old_version,
           trim(regexp_extract_all(chr(10) || new, '\npkgver=([^\n]*)', 1)[-1], chr(13) || ' "''' || chr(9)) AS new_version
    FROM pairs
)
SELECT DISTINCT catalog_id, name, sign, detail FROM (
    SELECT catalog_id, name, 'new_host' AS sign, unnest(list_filter(new_hosts, lambda h: NOT list_contains(old_hosts, h))) AS detail FROM found
    UNION ALL
    SELECT catalog_id, name, 'checksum_replaced', unnest(list_filter(old_sums, lambda d: NOT list_contains(new_sums, d))) FROM found
    WHERE old_version = new_version AND old_version <> '' AND NOT regexp_matches(old_version, '[$`]')
    UNION ALL
    SELECT catalog_id, name, 'key_dropped', k.fingerprint FROM pairs p JOIN recipe_keys k ON k.git_url = p.git_url AND k.rev = p.old_rev AND k.path = p.path
    WHERE NOT EXISTS (SELECT 1 FROM recipe_keys n WHERE n.git_url = p.git_url AND n.rev = p.new_rev AND n.path = p.path AND n.fingerprint = k.fingerprint)
)
