-- uses: case_points
WITH RECURSIVE spots AS (
    SELECT x, y, min(row_id) AS id, count(DISTINCT row_id) AS n FROM case_points GROUP BY ALL),
close AS (
    SELECT a.id, b.id AS other, b.n
    FROM spots AS a
    JOIN spots AS b ON b.x BETWEEN a.x - 201 AND a.x + 201 AND b.y BETWEEN a.y - 201 AND a.y + 201
    WHERE (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 40000),
cores AS (SELECT id FROM close GROUP BY id HAVING sum(n) >= 30),
links AS (SELECT id, other FROM close WHERE id IN (FROM cores) AND other IN (FROM cores)),
reached(id, origin) AS (
    SELECT id, id FROM links GROUP BY id HAVING id = min(other)
    UNION SELECT other, origin FROM reached JOIN links USING (id) WHERE other > origin),
labels AS (
    SELECT close.id, min(origin) AS cluster_id
    FROM close JOIN reached ON reached.id = other GROUP BY ALL)
SELECT DISTINCT row_id,
       CASE WHEN id IN (FROM cores) THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border'
       END AS role,
       cluster_id
FROM case_points JOIN spots USING (x, y) LEFT JOIN labels USING (id)
