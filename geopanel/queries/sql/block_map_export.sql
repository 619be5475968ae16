-- uses: block_shapes, activity_panel
SELECT ord, totals.*, ring_count, position_count
FROM block_shapes
JOIN (SELECT boro, block, boro_cd, count(*) FILTER (permits > 0) AS filming_days,
             sum(permits)::bigint AS permits, sum(cases_311)::bigint AS cases_311
      FROM activity_panel GROUP BY ALL) AS totals USING (boro, block)
WHERE has_shape
