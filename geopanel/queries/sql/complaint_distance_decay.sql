-- uses: shooting_day_locations, case_points
WITH pairs AS (
    SELECT s.date - c.date AS back, sqrt((c.x - s.x) ** 2 + (c.y - s.y) ** 2) AS distance
    FROM (SELECT DISTINCT date, x, y, unnest([date, date - 7]) AS wanted
          FROM shooting_day_locations WHERE date >= '2023-08-08') AS s
    JOIN (SELECT DISTINCT * FROM case_points) AS c ON c.date = wanted)
SELECT band::int AS band_from_ft, count(*) FILTER (back = 0) AS same_day,
       count(*) FILTER (back = 7) AS week_before, same_day / nullif(week_before, 0) AS ratio
FROM range(0, 1000, 100) AS bands(band)
LEFT JOIN pairs ON distance >= band AND distance < band + 100
GROUP BY band
