-- uses: placed_segments, near_blocks, study_days, case_points, block_calendar
WITH p AS (
    SELECT boro, block, date, count(DISTINCT eventid) AS n
    FROM placed_segments
    JOIN near_blocks USING (x, y)
    JOIN study_days ON date BETWEEN start_time::date AND end_time::date
    WHERE row_id IN (SELECT max(row_id) FROM film_permits GROUP BY eventid)
    GROUP BY ALL),
c AS (
    SELECT boro, block, date, count(DISTINCT unique_key) AS n
    FROM case_points JOIN near_blocks USING (x, y)
    WHERE row_id IN (SELECT max(row_id) FROM service_requests GROUP BY unique_key)
    GROUP BY ALL)
SELECT boro, block, date, boro_cd, coalesce(p.n, 0) AS permits, coalesce(c.n, 0) AS cases_311
FROM block_calendar LEFT JOIN p USING (boro, block, date) LEFT JOIN c USING (boro, block, date)
WHERE boro_cd IS NOT NULL
