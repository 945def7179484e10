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
nfiles AS (SELECT catalog_id, name, count(*) AS n_files FROM upstream WHERE change <> 'unknown' GROUP BY ALL), followed AS (SELECT host_id, catalog_id FROM hosts WHERE catalog_id IS NOT NULL),
nh AS (SELECT catalog_id, count(*) AS n_hosts FROM followed GROUP BY ALL),
st AS (SELECT unnest(['review', 'merge']) AS stage)
SELECT n.catalog_id, n.name, st.stage, n.n_files, coalesce(nh.n_hosts, 0) AS n_hosts
FROM nfiles n CROSS JOIN st
LEFT JOIN decisions d ON d.catalog_id = n.catalog_id AND d.name = n.name AND d.stage = st.stage
LEFT JOIN nh ON nh.catalog_id = n.catalog_id
WHERE (CASE WHEN d.answer IS NULL THEN 'pending'
      WHEN regexp_matches(regexp_replace(d.answer, '^\s+', ''), '^[nN]') THEN 'declined'
      ELSE 'approved' END) = 'pending'
