WITH norm AS (
    SELECT catalog_id, seq, spec, answer,
           NOT regexp_matches(spec, '^(ssh|git|https)://') AS is_aur,
           regexp_extract(spec, '^([^#!]*)', 1) AS base,
           CASE WHEN instr(spec, '!') > 0 THEN substr(spec, instr(spec, '!') + 1) ELSE '' END AS name_hint,
           CASE WHEN instr(spec, '!') > 0 THEN regexp_extract(spec, '^(.*)!', 1) ELSE spec END AS cut
    FROM requests
),
normalized AS (
    SELECT *, CASE WHEN instr(cut, '#') = 0 THEN 'PKGBUILD'
                   WHEN p3 = '' THEN 'PKGBUILD' ELSE p3 || '/PKGBUILD' END AS pkgbuild_path
    FROM (SELECT *, regexp_replace(regexp_replace(regexp_replace(substr(cut, instr(cut, '#') + 1),
                      'PKGBUILD$', ''), '^/', ''), '/$', '') AS p3 FROM norm)
),
registry AS (
    SELECT name, json_extract_string(response, '$.results[0].PackageBase') AS pkgbase, fetched_at
    FROM registry_responses
    WHERE json_valid(response) AND json_type(response, '$.results') = 'ARRAY'
      AND json_type(response, '$.results[0].PackageBase') = 'VARCHAR'
      AND json_extract_string(response, '$.results[0].PackageBase') <> ''
),
resolved AS (
    SELECT n.*,
           CASE WHEN n.is_aur THEN 'https://aur.archlinux.org/' || r.pkgbase || '.git'
                WHEN ends_with(n.base, '.git') THEN n.base ELSE n.base || '.git' END AS git_url,
           CASE WHEN n.is_aur AND r.pkgbase IS NULL THEN 'not_found' END AS error
    FROM normalized n LEFT JOIN registry r ON r.name = n.base
) SELECT catalog_id, seq, git_url, error FROM resolved
