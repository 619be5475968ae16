-- uses: activity_panel
SELECT boro, block, date, cases_311, avg(cases_311) OVER history AS history_mean,
       stddev_pop(cases_311) OVER history AS history_sd, permits > 0 AS filming
FROM activity_panel
WINDOW history AS (PARTITION BY boro, block ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY date >= '2023-08-29' AND cases_311 >= 3 AND cases_311 > history_mean + 3 * history_sd + 1e-9
