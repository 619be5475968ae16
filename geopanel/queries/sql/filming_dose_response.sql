-- uses: activity_panel, block_filming_lift
SELECT boro, least(permits, 5)::int AS dose, count(*) AS block_days,
       sum(cases_311)::bigint AS cases, sum(baseline) AS expected,
       sum(cases_311) / nullif(sum(baseline), 0) AS lift
FROM activity_panel JOIN block_filming_lift USING (boro, block)
WHERE baseline IS NOT NULL
GROUP BY ALL
