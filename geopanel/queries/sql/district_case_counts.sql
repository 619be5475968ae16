-- uses: case_points, shape_distances, outline_features
SELECT boro_cd, date, count(*) AS cases
FROM case_points
LEFT JOIN (SELECT x, y, min(boro_cd) AS boro_cd
           FROM shape_distances JOIN outline_features USING (shape)
           WHERE distance < 1e-9 GROUP BY ALL) USING (x, y)
GROUP BY ALL
