WITH entries AS (
    SELECT catalog_id, name, min(git_url) AS git_url, min(pkgbuild_path) AS pkgbuild_path, min(locked_rev) AS locked_rev
    FROM (SELECT DISTINCT catalog_id, name, git_url, pkgbuild_path, locked_rev FROM packages) GROUP BY catalog_id, name HAVING count(*) = 1
),
lists AS (
    SELECT git_url, rev, path, unnest(regexp_extract_all(chr(10) || regexp_replace(content, '#[^\n]*', '', 'g'), '\nvalidpgpkeys=\(([^)]*)\)', 1)) AS listed
    FROM tree_files WHERE contains(content, 'validpgpkeys')
),
keys AS (
    SELECT DISTINCT git_url, rev, path, upper(word) AS fingerprint
    FROM (SELECT git_url, rev, path, unnest(string_split_regex(listed, '[^0-9A-Fa-f]+')) AS word FROM lists) WHERE length(word) = 40
),
needed AS (
    SELECT e.catalog_id, k.fingerprint, count(*) AS n
    FROM entries e JOIN keys k ON k.git_url = e.git_url AND k.rev = e.locked_rev AND k.path = e.pkgbuild_path GROUP BY ALL
),
trusted AS (
    SELECT DISTINCT catalog_id, upper(fingerprint) AS fingerprint
    FROM (SELECT catalog_id, fingerprint, arg_max(action, seq) AS last FROM change_log
          WHERE action IN ('key_import', 'key_delete') AND fingerprint IS NOT NULL GROUP BY ALL) WHERE last = 'key_import'
)
SELECT coalesce(n.catalog_id, t.catalog_id) AS catalog_id, coalesce(n.fingerprint, t.fingerprint) AS fingerprint,
       CASE WHEN t.fingerprint IS NULL THEN 'missing' WHEN n.fingerprint IS NULL THEN 'unused' ELSE 'used' END AS status,
       coalesce(n.n, 0) AS n_packages
FROM needed n FULL JOIN trusted t ON t.catalog_id = n.catalog_id AND t.fingerprint = n.fingerprint
