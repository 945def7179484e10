WITH registry AS (
    SELECT name, json_extract_string(response, '$.results[0].PackageBase') AS pkgbase, fetched_at
    FROM registry_responses
    WHERE json_valid(response) AND json_type(response, '$.results') = 'ARRAY'
      AND json_type(response, '$.results[0].PackageBase') = 'VARCHAR'
      AND json_extract_string(response, '$.results[0].PackageBase') <> ''
) SELECT name, pkgbase, fetched_at FROM registry
