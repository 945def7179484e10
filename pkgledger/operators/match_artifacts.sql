WITH entries AS (
    SELECT catalog_id, name, min(git_url) AS git_url, min(pkgbuild_path) AS pkgbuild_path,
           min(locked_rev) AS locked_rev
    FROM (SELECT DISTINCT catalog_id, name, git_url, pkgbuild_path, locked_rev FROM packages)
    GROUP BY catalog_id, name
    HAVING count(*) = 1
), followed AS (SELECT host_id, catalog_id FROM hosts WHERE catalog_id IS NOT NULL),
outs AS (
    SELECT DISTINCT host_id, name, regexp_extract(o, '^(.*)-([^-]+-[^-]+)-([^-]*)$', 1) AS s, regexp_extract(o, '^(.*)-([^-]+-[^-]+)-([^-]*)$', 3) AS x
    FROM (SELECT b.host_id, b.name, unnest(b.package_files) AS o
          FROM build_runs b JOIN followed f ON f.host_id = b.host_id
          JOIN entries e ON e.catalog_id = f.catalog_id AND e.name = b.name)
    WHERE regexp_matches(o, '^(.*)-([^-]+-[^-]+)-([^-]*)$')
),
files AS (
    SELECT DISTINCT host_id, regexp_replace(line, '^\s+|\s+$', '', 'g') AS file_name FROM host_dumps WHERE source = 'files' AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
),
matches AS (
    SELECT o.host_id, o.name, f.file_name,
           CASE WHEN bool_or(regexp_matches(f.file_name, '^(.*)-([^-]+-[^-]+)-([^-]*)$')
                             AND regexp_extract(f.file_name, '^(.*)-([^-]+-[^-]+)-([^-]*)$', 1) = o.s
                             AND regexp_extract(f.file_name, '^(.*)-([^-]+-[^-]+)-([^-]*)$', 3) = o.x) THEN 'exact' ELSE 'glob_only' END AS match
    FROM outs o JOIN files f ON f.host_id = o.host_id
    WHERE (regexp_matches(f.file_name, '^(.*)-([^-]+-[^-]+)-([^-]*)$') AND regexp_extract(f.file_name, '^(.*)-([^-]+-[^-]+)-([^-]*)$', 1) = o.s
           AND regexp_extract(f.file_name, '^(.*)-([^-]+-[^-]+)-([^-]*)$', 3) = o.x)
       OR (starts_with(f.file_name, o.s || '-') AND ends_with(f.file_name, '-' || o.x)
           AND length(f.file_name) >= length(o.s) + length(o.x) + 3)
    GROUP BY ALL
) SELECT * FROM matches
