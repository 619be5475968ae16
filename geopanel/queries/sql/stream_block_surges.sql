-- uses: case_points, near_blocks
SELECT boro, block, window_start, count(DISTINCT row_id) AS cases
FROM (SELECT *, date_trunc('hour', created_time) - to_hours(unnest(range(6))) AS window_start
      FROM case_points JOIN near_blocks USING (x, y))
WHERE hour(window_start) % 2 = 0
GROUP BY ALL
HAVING cases >= 5
