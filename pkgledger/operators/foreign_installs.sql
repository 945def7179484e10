WITH installed AS (
    SELECT host_id, f[1] AS name, max(f[2]) AS version
    FROM (SELECT host_id, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
          FROM host_dumps WHERE source = 'local')
    WHERE len(f) >= 2
    GROUP BY host_id, f[1]
),
listed AS (
    SELECT DISTINCT host_id, f[2] AS name FROM (
        SELECT host_id, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f FROM host_dumps WHERE source = 'sync')
    WHERE len(f) >= 3 AND regexp_matches(f[1], '^[A-Za-z0-9._-]+$')
)
SELECT i.host_id, i.name, i.version FROM installed i
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.host_id = i.host_id AND l.name = i.name)
