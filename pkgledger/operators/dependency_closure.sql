WITH RECURSIVE e AS (SELECT DISTINCT name, depends_on FROM depends), nn AS (SELECT count(*) AS c FROM (SELECT name FROM e UNION SELECT depends_on FROM e)),
r(name, dep, d) AS (
    SELECT name, depends_on, 1 FROM e
    UNION
    SELECT r.name, e.depends_on, r.d + 1 FROM r JOIN e ON e.name = r.dep WHERE r.d < (SELECT c FROM nn)
),
closure AS (SELECT name, dep AS depends_on, min(d) AS depth FROM r GROUP BY ALL) SELECT name, depends_on, depth FROM closure
