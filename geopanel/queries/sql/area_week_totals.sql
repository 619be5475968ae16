-- uses: activity_panel
SELECT *, cases_311 - lag(cases_311) OVER (PARTITION BY boro, boro_cd ORDER BY week_start)
           AS case_change
FROM (SELECT ['district', 'borough', NULL, 'city'][grouping(boro, boro_cd) + 1] AS level,
             boro, boro_cd, week_start, count(*) AS block_days,
             count(*) FILTER (p.permits > 0) AS filming_days,
             count(DISTINCT (boro, block)) FILTER (p.permits > 0) AS filmed_blocks,
             sum(p.permits)::bigint AS permits, sum(p.cases_311)::bigint AS cases_311
      FROM (SELECT *, date - (isodow(date) - 1)::int AS week_start FROM activity_panel) AS p
      GROUP BY week_start, ROLLUP (boro, boro_cd))
