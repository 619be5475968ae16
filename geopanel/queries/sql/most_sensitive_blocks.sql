-- uses: comparable_blocks
SELECT boro, (row_number() OVER (PARTITION BY boro
                  ORDER BY extra_per_day::decimal(18, 9) DESC, filming_days DESC, block))::int
           AS rank,
       block, boro_cd, filming_days, filming_cases, baseline, extra_per_day
FROM comparable_blocks
WHERE filming_days >= 3 AND extra_per_day > 1e-9
QUALIFY rank <= 20
