-- uses: block_filming_lift
SELECT *, filming_cases / filming_days - baseline AS extra_per_day
FROM block_filming_lift
WHERE filming_days > 0 AND baseline IS NOT NULL
