-- uses: activity_panel
SELECT boro_cd, date, count(*) FILTER (permits > 0) AS filmed_blocks,
       count(*) FILTER (permits = 0) AS unfilmed_blocks,
       avg(cases_311) FILTER (permits > 0) AS filmed_mean,
       avg(cases_311) FILTER (permits = 0) AS unfilmed_mean,
       filmed_mean / nullif(unfilmed_mean, 0) AS ratio
FROM activity_panel
GROUP BY boro_cd, date
HAVING filmed_blocks > 0
