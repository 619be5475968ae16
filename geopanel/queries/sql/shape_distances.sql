-- uses: timed_cases, placed_segments, named_nodes, shape_sides, shape_sizes
-- The distance from every point of interest to every shape whose box is within 800 feet of it.
WITH places AS (
    SELECT x, y FROM timed_cases WHERE lost IS NULL
    UNION SELECT x, y FROM placed_segments
    UNION SELECT x, y FROM named_nodes
    UNION SELECT x1, y1 FROM shape_sides),
feet AS (
    SELECT x, y, sides.*,
           least(greatest(coalesce(
               ((x - x1) * dx + (y - y1) * dy) / nullif(dx * dx + dy * dy, 0), 0), 0), 1) AS t
    FROM places
    JOIN shape_sizes
      ON x BETWEEN min_x - 801 AND max_x + 801 AND y BETWEEN min_y - 801 AND max_y + 801
    JOIN shape_sides AS sides USING (shape)),
parts AS (
    SELECT x, y, shape,
           if(count_if((y1 > y) <> (y2 > y) AND x < x1 + dx * (y - y1) / dy) % 2 = 1, 0,
              sqrt(min((x - x1 - t * dx) ** 2 + (y - y1 - t * dy) ** 2))) AS distance
    FROM feet GROUP BY x, y, shape, part)
SELECT x, y, shape, min(distance) AS distance FROM parts GROUP BY ALL
