-- uses: block_calendar, shooting_day_locations, near_features, case_points
SELECT boro, block, date, boro_cd, coalesce(p.n, 0) AS permits, coalesce(c.n, 0) AS cases_311
FROM block_calendar
LEFT JOIN (SELECT boro, block, date, count(*) AS n
           FROM shooting_day_locations JOIN near_features USING (x, y) GROUP BY ALL) AS p
    USING (boro, block, date)
LEFT JOIN (SELECT boro, block, date, count(*) AS n
           FROM case_points JOIN near_features USING (x, y) GROUP BY ALL) AS c
    USING (boro, block, date)
WHERE boro_cd IS NOT NULL
