WITH entries AS (
    SELECT catalog_id, name, min(git_url) AS git_url, min(pkgbuild_path) AS pkgbuild_path,
           min(locked_rev) AS locked_rev
    FROM (SELECT DISTINCT catalog_id, name, git_url, pkgbuild_path, locked_rev FROM packages)
    GROUP BY catalog_id, name
    HAVING count(*) = 1
)
SELECT catalog_id, name, CASE WHEN git_url IS NULL THEN NULL
         WHEN lower(git_url) LIKE '%aur.archlinux.org%' THEN 'AUR'
         WHEN lower(git_url) LIKE '%github.com%' THEN
             'Github (' || substr(substr(git_url, 1, length(git_url) - 4), instr(git_url, 'github.com') + 11) || ')'
         ELSE 'Git (' || git_url || ')' END AS origin,
       regexp_matches(name, '-(bzr|git|hg|svn)$') AS is_vcs,
       CASE WHEN pkgbuild_path IS NULL THEN NULL
            WHEN instr(pkgbuild_path, '/') = 0 THEN '.'
            ELSE regexp_extract(pkgbuild_path, '^(.*)/[^/]*$', 1) END AS recipe_dir,
       CASE WHEN regexp_matches(git_url, 'aur\.archlinux\.org/.+\.git')
                THEN 'https://aur.archlinux.org/cgit/aur.git/plain/PKGBUILD?h='
                     || regexp_extract(git_url, '^.*?aur\.archlinux\.org/(.*)\.git', 1)
            WHEN regexp_matches(git_url, 'github\.com/.+\.git')
                THEN 'https://raw.githubusercontent.com/'
                     || regexp_extract(git_url, '^.*?github\.com/(.*)\.git', 1) || '/master/' || pkgbuild_path
            END AS recipe_url
FROM entries
