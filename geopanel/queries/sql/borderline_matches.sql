-- uses: shooting_day_locations, case_points, shape_distances, map_features, block_calendar
SELECT calendar.boro_cd, measure, count(*) AS pairs,
       count(*) FILTER (distance > 200 * cos(pi() / 64)) AS borderline
FROM (SELECT x, y, date, 'permits' AS measure FROM shooting_day_locations
      UNION ALL SELECT x, y, date, 'cases_311' FROM case_points)
JOIN shape_distances USING (x, y)
JOIN map_features USING (shape)
JOIN block_calendar AS calendar USING (boro, block, date)
WHERE distance <= 200 AND calendar.boro_cd IS NOT NULL
GROUP BY ALL
