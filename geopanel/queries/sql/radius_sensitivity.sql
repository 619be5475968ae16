-- uses: shooting_day_locations, case_points, shape_distances, map_features, block_calendar
WITH events AS (
    SELECT x, y, date, 1 AS p, 0 AS c FROM shooting_day_locations
    UNION ALL SELECT x, y, date, 0, 1 FROM case_points),
counts AS (
    SELECT radius_ft, boro, block, date, sum(p) AS p, sum(c) AS c
    FROM events JOIN shape_distances USING (x, y) JOIN map_features USING (shape)
    JOIN (VALUES (100), (200), (400), (800)) AS radii(radius_ft) ON distance <= radius_ft
    GROUP BY ALL)
SELECT radius_ft, boro_cd, count(*) AS block_days,
       coalesce(sum(p), 0)::bigint AS permits, coalesce(sum(c), 0)::bigint AS cases_311,
       count(*) FILTER (p > 0) AS filming_days,
       coalesce(sum(c) FILTER (p > 0), 0)::bigint AS filming_cases
FROM (SELECT *, unnest([100, 200, 400, 800]) AS radius_ft FROM block_calendar)
LEFT JOIN counts USING (radius_ft, boro, block, date)
WHERE boro_cd IS NOT NULL
GROUP BY ALL
