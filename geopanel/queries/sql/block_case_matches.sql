-- uses: case_points, near_features
SELECT ord, boro, block, row_id, date
FROM tax_blocks
LEFT JOIN (SELECT ord, row_id, date FROM case_points JOIN near_features USING (x, y)) USING (ord)
