WITH entries AS (
    SELECT catalog_id, name, min(git_url) AS git_url, min(pkgbuild_path) AS pkgbuild_path,
           min(locked_rev) AS locked_rev
    FROM (SELECT DISTINCT catalog_id, name, git_url, pkgbuild_path, locked_rev FROM packages)
    GROUP BY catalog_id, name
    HAVING count(*) = 1
),
ops AS (
    SELECT DISTINCT catalog_id, seq, action, fingerprint FROM change_log
    WHERE action IN ('key_import', 'key_delete') AND fingerprint IS NOT NULL
),
keys AS (
    SELECT catalog_id, fingerprint FROM (
        SELECT *, row_number() OVER (PARTITION BY catalog_id, fingerprint ORDER BY seq DESC) AS rk FROM ops)
    WHERE rk = 1 AND action = 'key_import'
),
np AS (SELECT catalog_id, count(*) AS n FROM entries GROUP BY ALL),
nk AS (SELECT catalog_id, count(*) AS n FROM keys GROUP BY ALL)
SELECT coalesce(np.catalog_id, nk.catalog_id) AS catalog_id, coalesce(np.n, 0) AS n_packages, coalesce(nk.n, 0) AS n_keys
FROM np FULL OUTER JOIN nk ON np.catalog_id = nk.catalog_id
