WITH installed AS (
    SELECT host_id, f[1] AS name, max(f[2]) AS version
    FROM (SELECT host_id, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
          FROM host_dumps WHERE source = 'local')
    WHERE len(f) >= 2
    GROUP BY host_id, f[1]
) SELECT host_id, name, version FROM installed
