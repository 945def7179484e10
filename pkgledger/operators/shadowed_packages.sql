WITH l AS (
    SELECT host_id, f[1] AS repo, f[2] AS name, max(f[3]) AS version FROM (
        SELECT host_id, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f FROM host_dumps WHERE source = 'sync')
    WHERE len(f) >= 3 AND regexp_matches(f[1], '^[A-Za-z0-9._-]+$') GROUP BY ALL
)
SELECT o.host_id, o.name, o.version AS own_version, x.repo AS other_repo, x.version AS other_version
FROM l o JOIN hosts h ON h.host_id = o.host_id AND h.repo_name = o.repo
JOIN l x ON x.host_id = o.host_id AND x.name = o.name AND x.repo <> o.repo
