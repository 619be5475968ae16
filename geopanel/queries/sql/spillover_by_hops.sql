-- uses: activity_panel, block_neighbours, block_filming_lift
WITH RECURSIVE reached(date, boro, block, steps) AS (
    SELECT date, boro, block, 0 FROM activity_panel WHERE permits > 0
    UNION
    SELECT date, neighbour_boro, neighbour_block, steps + 1
    FROM reached JOIN block_neighbours USING (boro, block) WHERE steps < 5)
SELECT boro, coalesce(steps, 6) AS hops, count(*) AS block_days, sum(cases_311)::bigint AS cases,
       sum(baseline) AS expected, sum(cases_311) / nullif(sum(baseline), 0) AS lift
FROM activity_panel
JOIN block_filming_lift USING (boro, block)
LEFT JOIN (SELECT date, boro, block, min(steps) AS steps FROM reached GROUP BY ALL)
    USING (date, boro, block)
WHERE baseline IS NOT NULL
GROUP BY ALL
