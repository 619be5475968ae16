-- uses: comparable_blocks
SELECT ['district', 'borough', NULL, 'city'][grouping(boro, boro_cd) + 1] AS level, boro, boro_cd,
       count(*) AS blocks, sum(b.filming_days)::bigint AS filming_days,
       sum(b.filming_cases)::bigint AS filming_cases, sum(b.expected) AS expected,
       sum(b.filming_cases) / nullif(sum(b.expected), 0) AS lift
FROM comparable_blocks AS b
GROUP BY ROLLUP (boro, boro_cd)
HAVING count(*) > 0
