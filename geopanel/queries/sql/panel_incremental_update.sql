-- uses: case_versions, near_features, block_calendar
SELECT boro, block, date,
       count(*) FILTER (was_current) AS cases_before, count(*) FILTER (is_current) AS cases_after
FROM case_versions JOIN near_features USING (x, y) JOIN block_calendar USING (boro, block, date)
WHERE lost IS NULL AND boro_cd IS NOT NULL
GROUP BY ALL
HAVING cases_before <> cases_after
