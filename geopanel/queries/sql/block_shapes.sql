-- uses: map_features, shape_sizes
SELECT ord, boro, block, sizes.shape IS NOT NULL AS has_shape, sizes.* EXCLUDE (shape)
FROM map_features AS f LEFT JOIN shape_sizes AS sizes ON f.shape = sizes.shape
