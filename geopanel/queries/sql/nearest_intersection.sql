-- uses: case_points, street_intersections
WITH best AS (
    SELECT c.x, c.y, min([(c.x - n.x) ** 2 + (c.y - n.y) ** 2, nodeid]) AS first
    FROM (SELECT DISTINCT x, y FROM case_points) AS c
    JOIN street_intersections AS n ON n.x IS NOT NULL AND n.y IS NOT NULL
    GROUP BY ALL)
SELECT DISTINCT row_id, nodeid, sqrt(first[1]) AS distance_ft, streets
FROM case_points LEFT JOIN best USING (x, y) LEFT JOIN street_intersections ON nodeid = first[2]
