SELECT catalog_id, CAST(ts AS DATE) AS day, action, count(*) AS n
FROM (SELECT DISTINCT catalog_id, seq, ts, action FROM change_log) GROUP BY ALL
