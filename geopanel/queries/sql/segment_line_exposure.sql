-- uses: located_segments, near_blocks, line_gaps, study_days
WITH lines AS (
    SELECT *, row_number() OVER () AS line FROM located_segments
    WHERE sqrt((to_x - from_x) ** 2 + (to_y - from_y) ** 2) <= 2000),
reached AS (
    SELECT line, boro, block, true AS mid FROM lines JOIN near_blocks USING (x, y)
    UNION ALL
    SELECT line, boro, block, false
    FROM lines JOIN line_gaps ON (x1, y1, x2, y2) = (from_x, from_y, to_x, to_y) AND gap <= 200)
SELECT boro, block, date, count(DISTINCT line) AS segments, count(*) FILTER (mid) AS by_midpoint
FROM reached JOIN lines USING (line)
JOIN study_days ON date BETWEEN start_time::date AND end_time::date
GROUP BY ALL
