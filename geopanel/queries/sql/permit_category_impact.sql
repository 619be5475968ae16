-- uses: cases_during_shoots
SELECT ['subcategory', 'category', NULL, 'all'][grouping(category, subcategoryname) + 1] AS level,
       category, subcategoryname, count(*) AS permits,
       count(*) FILTER (s.cases > 0) AS permits_with_cases,
       coalesce(sum(s.cases), 0)::bigint AS cases,
       coalesce(sum(s.week_before), 0)::bigint AS week_before,
       sum(s.cases) / nullif(sum(s.week_before), 0) AS lift
FROM cases_during_shoots AS s
JOIN (SELECT DISTINCT row_id, subcategoryname FROM film_permits) USING (row_id)
WHERE s.week_before IS NOT NULL
GROUP BY ROLLUP (category, subcategoryname)
