WITH built AS (
    SELECT d.host_id, d.f[2] AS name, max(d.f[3]) AS version
    FROM (SELECT host_id, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
          FROM host_dumps WHERE source = 'sync') d
    JOIN hosts h ON h.host_id = d.host_id
    WHERE len(d.f) >= 3 AND d.f[1] = h.repo_name
    GROUP BY d.host_id, d.f[2]
) SELECT host_id, name, version FROM built
