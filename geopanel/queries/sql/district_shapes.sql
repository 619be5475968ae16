-- uses: outline_features, shape_sizes
SELECT file_id, feature_no, boro_cd, borough, min_x IS NOT NULL AS has_shape,
       position_count, min_x, min_y, max_x, max_y
FROM outline_features LEFT JOIN shape_sizes USING (shape)
