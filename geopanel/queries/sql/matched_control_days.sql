-- uses: activity_panel
SELECT f.boro, f.block, f.date, f.permits, f.cases_311, count(q.date) AS control_days,
       avg(q.cases_311) AS control_mean, f.cases_311 - control_mean AS deviation
FROM (SELECT *, date + unnest([-14, -7, 7, 14]) AS wanted
      FROM activity_panel WHERE permits > 0) AS f
LEFT JOIN activity_panel AS q
    ON q.boro = f.boro AND q.block = f.block AND q.date = wanted AND q.permits = 0
GROUP BY f.boro, f.block, f.date, f.permits, f.cases_311
