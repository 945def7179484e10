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
)
SELECT catalog_id, seq, spec, is_aur, base, pkgbuild_path, name_hint FROM normalized
