WITH built AS (
    SELECT d.host_id, d.f[2] AS name, max(d.f[3]) AS version
    FROM (SELECT host_id, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
          FROM host_dumps WHERE source = 'sync') d
    JOIN hosts h ON h.host_id = d.host_id
    WHERE len(d.f) >= 3 AND d.f[1] = h.repo_name
    GROUP BY d.host_id, d.f[2]
),
files AS (SELECT DISTINCT host_id, regexp_replace(line, '^\s+|\s+$', '', 'g') AS file_name FROM host_dumps WHERE source = 'files'),
pk AS (SELECT host_id, file_name, regexp_extract(file_name, '^(.*)-([^-]+-[^-]+)-([^-]*)$', 1) AS stem,
              regexp_extract(file_name, '^(.*)-([^-]+-[^-]+)-([^-]*)$', 2) AS version FROM files WHERE ((ends_with(file_name, '.pkg.tar.zst') OR ends_with(file_name, '.pkg.tar.xz')) AND regexp_matches(file_name, '^(.*)-([^-]+-[^-]+)-([^-]*)$')))
SELECT pk.host_id, pk.file_name, pk.stem, pk.version,
       CASE WHEN b.version IS NULL THEN 'unlisted' ELSE 'superseded' END AS reason
FROM pk LEFT JOIN built b ON b.host_id = pk.host_id AND b.name = pk.stem
WHERE b.version IS NULL OR b.version <> pk.version
