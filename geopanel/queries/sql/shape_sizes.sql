-- uses: shape_sides
SELECT shape, count(DISTINCT part)::int AS polygon_count,
       count(DISTINCT (part, ring_no))::int AS ring_count,
       (count(*) + ring_count)::int AS position_count,
       min(x1) AS min_x, min(y1) AS min_y, max(x1) AS max_x, max(y1) AS max_y
FROM shape_sides
GROUP BY shape
