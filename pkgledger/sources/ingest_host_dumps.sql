WITH l AS (
    SELECT host_id, source, regexp_replace(line, '^\s+|\s+$', '', 'g') AS line, count(*) AS n FROM host_dumps
    WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> '' GROUP BY ALL
),
k AS (SELECT l.*, string_split_regex(l.line, '\s+') AS f, h.repo_name, h.host_id IS NOT NULL AS known
      FROM l LEFT JOIN hosts h ON h.host_id = l.host_id)
SELECT host_id, source, line,
  CASE WHEN source = 'sync' THEN
         CASE WHEN NOT known OR len(f) < 3 THEN 'bad' WHEN f[1] = repo_name THEN 'built'
              WHEN regexp_matches(f[1], '^[A-Za-z0-9._-]+$') THEN 'other_repo' ELSE 'bad' END
       WHEN source = 'local' THEN CASE WHEN len(f) = 2 THEN 'installed' ELSE 'bad' END
       WHEN source = 'files' THEN
         CASE WHEN ends_with(line, '.sig') THEN 'signature'
              WHEN (ends_with(line, '.pkg.tar.zst') OR ends_with(line, '.pkg.tar.xz'))
                   AND regexp_matches(line, '^(.*)-([^-]+-[^-]+)-([^-]*)$') THEN 'package' ELSE 'other' END
       ELSE 'bad' END AS kind, n
FROM k
