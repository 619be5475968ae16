-- uses: activity_panel, block_filming_lift
SELECT boro, shift_days, count(*) AS block_days, sum(cases_311)::bigint AS cases,
       sum(baseline) AS expected, sum(cases_311) / nullif(sum(baseline), 0) AS lift
FROM (SELECT boro, block, shift_days, date + shift_days AS date
      FROM (SELECT *, unnest([-14, -7, 0, 7, 14]) AS shift_days FROM activity_panel)
      WHERE permits > 0)
JOIN activity_panel USING (boro, block, date)
JOIN block_filming_lift USING (boro, block)
WHERE baseline IS NOT NULL AND (shift_days = 0 OR permits = 0)
GROUP BY ALL
