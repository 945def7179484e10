WITH built AS (
    SELECT d.host_id, d.f[2] AS name, max(d.f[3]) AS version
    FROM (SELECT host_id, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
          FROM host_dumps WHERE source = 'sync') d
    JOIN hosts h ON h.host_id = d.host_id
    WHERE len(d.f) >= 3 AND d.f[1] = h.repo_name
    GROUP BY d.host_id, d.f[2]
), lr AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY host_id, name ORDER BY finished_at DESC, run_id DESC, exit_code DESC) AS rk
        FROM build_runs WHERE finished_at IS NOT NULL) WHERE rk = 1
),
pub_files AS (
    SELECT host_id, finished_at, run_id, unnest(package_files) AS f FROM lr WHERE exit_code = 0
),
pub AS (
    SELECT host_id, regexp_extract(f, '^(.*)-([^-]+-[^-]+)-([^-]*)$', 1) AS name,
           first(regexp_extract(f, '^(.*)-([^-]+-[^-]+)-([^-]*)$', 2) ORDER BY finished_at DESC, run_id DESC,
                 regexp_extract(f, '^(.*)-([^-]+-[^-]+)-([^-]*)$', 2) DESC) AS version
    FROM pub_files WHERE regexp_matches(f, '^(.*)-([^-]+-[^-]+)-([^-]*)$') GROUP BY ALL
)
SELECT coalesce(p.host_id, b.host_id) AS host_id, coalesce(p.name, b.name) AS name,
       coalesce(p.version, b.version) AS version,
       CASE WHEN p.version IS NOT NULL AND b.version IS NOT NULL AND p.version <> b.version THEN b.version END AS superseded_version
FROM pub p FULL OUTER JOIN built b ON b.host_id = p.host_id AND b.name = p.name
