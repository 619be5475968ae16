-- uses: shape_sides, shape_distances, outline_features, map_features
WITH votes AS (
    SELECT sides.shape, boro_cd AS assigned_cd, count(DISTINCT (x, y))::int AS held
    FROM shape_sides AS sides
    JOIN shape_distances AS near ON x = x1 AND y = y1 AND distance < 1e-9
    JOIN outline_features AS district ON district.shape = near.shape AND boro_cd IS NOT NULL
    GROUP BY sides.shape, boro_cd
    QUALIFY row_number() OVER (PARTITION BY sides.shape ORDER BY held DESC, boro_cd) = 1)
SELECT ord, boro_cd AS stated_cd, assigned_cd, coalesce(held, 0) AS corners_held,
       CASE WHEN assigned_cd IS NULL THEN 'unassigned' WHEN boro_cd IS NULL THEN 'filled'
            WHEN boro_cd = assigned_cd THEN 'agrees' ELSE 'differs' END AS verdict
FROM map_features LEFT JOIN votes USING (shape)
