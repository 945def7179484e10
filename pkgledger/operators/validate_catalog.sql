WITH k AS (
    SELECT catalog_id, name, count(*) AS n_rows,
           count(*) FILTER (WHERE git_url IS NULL) AS g,
           count(*) FILTER (WHERE pkgbuild_path IS NULL) AS p,
           count(*) FILTER (WHERE locked_rev IS NULL) AS l
    FROM packages GROUP BY ALL
)
SELECT catalog_id, name, 'duplicate_key' AS rule, n_rows AS n FROM k WHERE n_rows > 1
UNION ALL SELECT catalog_id, name, 'null_git_url', g FROM k WHERE g > 0
UNION ALL SELECT catalog_id, name, 'null_pkgbuild_path', p FROM k WHERE p > 0
UNION ALL SELECT catalog_id, name, 'null_locked_rev', l FROM k WHERE l > 0
