-- uses: study_days
SELECT boro, block, unnest((SELECT list(date) FROM study_days)) AS date, boro_cd
FROM (SELECT boro, block, first(boro_cd ORDER BY boro_cd IS NULL, ord) AS boro_cd
      FROM tax_blocks WHERE boro IS NOT NULL AND block IS NOT NULL GROUP BY ALL)
