-- uses: block_calendar, case_points, near_features
SELECT *
FROM block_calendar
LEFT JOIN (SELECT boro, block, date,
                  nullif(count(*) FILTER (agency = 'NYPD'), 0) AS cases_nypd,
                  nullif(count(*) FILTER (agency = 'DOT'), 0) AS cases_dot,
                  nullif(count(*) FILTER (agency = 'DSNY'), 0) AS cases_dsny
           FROM case_points JOIN near_features USING (x, y) GROUP BY ALL) USING (boro, block, date)
