-- uses: shape_sides, map_features, located_segments, shape_sizes
-- The distance from every block side and held line to the outlines of the blocks around it.
WITH lines AS (
    SELECT x1, y1, x2, y2 FROM shape_sides SEMI JOIN map_features USING (shape)
    UNION SELECT from_x, from_y, to_x, to_y FROM located_segments),
pairs AS (
    SELECT a.*, boro, block,
           ((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
         * ((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0
       AND (b.dx * (a.y1 - b.y1) - b.dy * (a.x1 - b.x1))
         * (b.dx * (a.y2 - b.y1) - b.dy * (a.x2 - b.x1)) < 0 AS crossing,
           unnest([a.x1 - b.x1, a.x2 - b.x1, b.x1 - a.x1, b.x2 - a.x1]) AS px,
           unnest([a.y1 - b.y1, a.y2 - b.y1, b.y1 - a.y1, b.y2 - a.y1]) AS py,
           unnest([b.dx, b.dx, a.x2 - a.x1, a.x2 - a.x1]) AS ux,
           unnest([b.dy, b.dy, a.y2 - a.y1, a.y2 - a.y1]) AS uy
    FROM lines AS a
    JOIN shape_sizes
      ON greatest(a.x1, a.x2) >= min_x - 201 AND least(a.x1, a.x2) <= max_x + 201
     AND greatest(a.y1, a.y2) >= min_y - 201 AND least(a.y1, a.y2) <= max_y + 201
    JOIN map_features USING (shape)
    JOIN shape_sides AS b USING (shape)
    WHERE boro IS NOT NULL AND block IS NOT NULL)
SELECT x1, y1, x2, y2, boro, block,
       min(if(crossing, 0, sqrt((px - t * ux) ** 2 + (py - t * uy) ** 2))) AS gap
FROM (SELECT *, least(greatest(coalesce(
                 (px * ux + py * uy) / nullif(ux * ux + uy * uy, 0), 0), 0), 1) AS t
      FROM pairs)
GROUP BY ALL
