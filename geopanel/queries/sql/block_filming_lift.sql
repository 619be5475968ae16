-- uses: activity_panel
SELECT boro, block, boro_cd, count(*) FILTER (permits > 0) AS filming_days,
       coalesce(sum(cases_311) FILTER (permits > 0), 0)::bigint AS filming_cases,
       coalesce(sum(cases_311) FILTER (permits = 0), 0)::bigint AS quiet_cases,
       avg(cases_311) FILTER (permits = 0) AS baseline, baseline * filming_days AS expected,
       filming_cases / nullif(expected, 0) AS lift
FROM activity_panel
GROUP BY boro, block, boro_cd
