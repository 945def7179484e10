WITH v AS (SELECT unnest(['pkgname', 'pkgbase', 'pkgver', 'pkgrel', 'epoch']) AS var)
SELECT t.git_url, t.rev, t.path, v.var,
       array_to_string(list_filter(
           list_transform(list_filter(list_transform((CASE WHEN t.content = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(t.content, '\n$', ''), chr(10)) END), lambda l: split_part(l, '#', 1)),
                                      lambda l: regexp_matches(l, '(^|[^A-Za-z0-9_])' || v.var || '=')),
                          lambda l: substr(l, instr(l, v.var || '=') + length(v.var) + 1)),
           lambda x: x <> ''), chr(10)) AS value
FROM tree_files t, v
WHERE t.path = 'PKGBUILD' OR ends_with(t.path, '/PKGBUILD')
