-- uses: shape_sides, map_features, line_gaps, shape_distances
WITH sides AS (
    SELECT * FROM shape_sides JOIN map_features USING (shape)
    WHERE boro IS NOT NULL AND block IS NOT NULL),
gaps(a, b, gap) AS (
    SELECT [s.boro, s.block], [g.boro, g.block], gap
    FROM sides AS s JOIN line_gaps AS g USING (x1, y1, x2, y2)
    UNION ALL
    SELECT [s.boro, s.block], [f.boro, f.block], 0
    FROM sides AS s
    JOIN shape_distances AS near ON x = x1 AND y = y1 AND distance < 1e-9
    JOIN map_features AS f ON f.shape = near.shape AND f.boro IS NOT NULL AND f.block IS NOT NULL)
SELECT a[1]::int AS boro, a[2] AS block, b[1]::int AS neighbour_boro, b[2] AS neighbour_block,
       min(gap) AS gap_ft
FROM (SELECT a, b, gap FROM gaps UNION ALL SELECT b, a, gap FROM gaps)
WHERE a <> b AND gap <= 100
GROUP BY ALL
