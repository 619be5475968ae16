-- uses: block_neighbours, comparable_blocks
WITH members AS (
    SELECT boro, block, neighbour_boro, neighbour_block
    FROM block_neighbours SEMI JOIN comparable_blocks USING (boro, block)
    UNION ALL SELECT boro, block, boro, block FROM comparable_blocks),
valued AS (
    SELECT boro AS neighbour_boro, block AS neighbour_block, extra_per_day AS value,
           count(*) OVER () AS n, avg(value) OVER () AS m, stddev_pop(value) OVER () AS s
    FROM comparable_blocks)
SELECT boro, block, k AS members,
       if(s < 1e-12 OR k = n, NULL, (t - k * m) / (s * sqrt(k * (n - k) / (n - 1)))) AS z_score,
       CASE WHEN z_score > 1.96 THEN 'hot' WHEN z_score < -1.96 THEN 'cold' ELSE 'none' END AS spot
FROM (SELECT boro, block, n, m, s, count(*) AS k, sum(value) AS t
      FROM members JOIN valued USING (neighbour_boro, neighbour_block) GROUP BY ALL)
