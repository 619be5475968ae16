-- uses: shape_distances, map_features
SELECT x, y, ord, boro, block
FROM shape_distances JOIN map_features USING (shape)
WHERE distance <= 200
