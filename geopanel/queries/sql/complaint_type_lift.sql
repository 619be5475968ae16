-- uses: case_points, near_features, activity_panel, comparable_blocks
SELECT agency, complaint_type, sum(filmed)::bigint AS filming_cases,
       sum(quiet)::bigint AS quiet_cases, sum(quiet * share) AS expected,
       sum(filmed) / nullif(sum(quiet * share), 0) AS lift
FROM (SELECT agency, complaint_type, boro, block, filming_days / (92 - filming_days) AS share,
             count(*) FILTER (permits > 0) AS filmed, count(*) FILTER (permits = 0) AS quiet
      FROM case_points JOIN near_features USING (x, y)
      JOIN activity_panel USING (boro, block, date) JOIN comparable_blocks USING (boro, block)
      GROUP BY ALL)
GROUP BY ALL
