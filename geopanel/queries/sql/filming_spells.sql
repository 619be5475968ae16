-- uses: activity_panel
SELECT *, first_date - lag(last_date) OVER (PARTITION BY boro, block ORDER BY first_date) - 1
           AS rest_days
FROM (SELECT boro, block, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
             sum(cases_311)::bigint AS cases
      FROM (SELECT *, count(*) FILTER (permits = 0) OVER (PARTITION BY boro, block ORDER BY date)
                       AS quiet_so_far
            FROM activity_panel)
      WHERE permits > 0
      GROUP BY boro, block, quiet_so_far)
