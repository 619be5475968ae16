-- uses: located_segments, case_points
SELECT s.row_id AS permit_row_id, start_time, end_time,
       c.row_id AS case_row_id, created_time, complaint_type,
       sqrt(min((c.x - s.x) ** 2 + (c.y - s.y) ** 2)) AS distance_ft
FROM located_segments AS s
JOIN case_points AS c ON c.x BETWEEN s.x - 201 AND s.x + 201 AND c.y BETWEEN s.y - 201 AND s.y + 201
GROUP BY ALL
HAVING distance_ft <= 200
