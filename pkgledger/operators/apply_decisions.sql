WITH entries AS (
    SELECT catalog_id, name, min(git_url) AS git_url, min(pkgbuild_path) AS pkgbuild_path,
           min(locked_rev) AS locked_rev
    FROM (SELECT DISTINCT catalog_id, name, git_url, pkgbuild_path, locked_rev FROM packages)
    GROUP BY catalog_id, name
    HAVING count(*) = 1
)
SELECT e.catalog_id, e.name, d.answer, (CASE WHEN d.answer IS NULL THEN 'pending'
      WHEN regexp_matches(regexp_replace(d.answer, '^\s+', ''), '^[nN]') THEN 'declined'
      ELSE 'approved' END) AS decision
FROM entries e LEFT JOIN decisions d ON d.catalog_id = e.catalog_id AND d.name = e.name AND d.stage = 'review'
