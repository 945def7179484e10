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
),
recipes AS (
    SELECT git_url, rev, path, array_to_string(list_filter(list_transform(list_filter(list_transform((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: split_part(l, '#', 1)), lambda l: regexp_matches(l, '(^|[^A-Za-z0-9_])' || 'pkgbase=')), lambda l: substr(l, instr(l, 'pkgbase=') + 8)), lambda v: v <> ''), chr(10)) AS pkgbase_value, array_to_string(list_filter(list_transform(list_filter(list_transform((CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(content, '\n$', ''), chr(10)) END), lambda l: split_part(l, '#', 1)), lambda l: regexp_matches(l, '(^|[^A-Za-z0-9_])' || 'pkgname=')), lambda l: substr(l, instr(l, 'pkgname=') + 8)), lambda v: v <> ''), chr(10)) AS pkgname_value
    FROM tree_files
),
named AS (
    SELECT s.*, h.head_rev, r.git_url IS NOT NULL AS recipe_found, r.pkgbase_value,
           (CASE WHEN length(regexp_replace(r.pkgname_value, '^\s+|\s+$', '', 'g')) >= 2 AND ((starts_with(regexp_replace(r.pkgname_value, '^\s+|\s+$', '', 'g'), '"') AND ends_with(regexp_replace(r.pkgname_value, '^\s+|\s+$', '', 'g'), '"')) OR (starts_with(regexp_replace(r.pkgname_value, '^\s+|\s+$', '', 'g'), '''') AND ends_with(regexp_replace(r.pkgname_value, '^\s+|\s+$', '', 'g'), ''''))) THEN substr(regexp_replace(r.pkgname_value, '^\s+|\s+$', '', 'g'), 2, length(regexp_replace(r.pkgname_value, '^\s+|\s+$', '', 'g')) - 2) ELSE regexp_replace(r.pkgname_value, '^\s+|\s+$', '', 'g') END) AS pkgname
    FROM resolved s
    LEFT JOIN repo_heads h ON h.git_url = s.git_url
    LEFT JOIN recipes r ON r.git_url = s.git_url AND r.rev = h.head_rev AND r.path = s.pkgbuild_path
),
names AS (
    SELECT *,
        CASE WHEN error IS NOT NULL THEN NULL
             WHEN is_aur THEN lower(base)
             WHEN NOT recipe_found THEN NULL
             WHEN name_hint <> '' THEN lower(name_hint)
             WHEN pkgbase_value <> '' THEN NULL
             WHEN regexp_matches(pkgname, '^[A-Za-z0-9@._+-]+$') THEN lower(pkgname) END AS rname,
        CASE WHEN error IS NOT NULL THEN error
             WHEN is_aur THEN NULL
             WHEN NOT recipe_found THEN 'recipe_missing'
             WHEN name_hint <> '' THEN NULL
             WHEN pkgbase_value <> '' THEN 'split_needs_hint'
             WHEN regexp_matches(pkgname, '^[A-Za-z0-9@._+-]+$') THEN NULL
             ELSE 'name_unknown' END AS rerror
    FROM named
) SELECT catalog_id, seq, rname AS name, rerror AS error FROM names
