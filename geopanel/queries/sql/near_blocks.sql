-- uses: near_features
SELECT DISTINCT x, y, boro, block FROM near_features WHERE boro IS NOT NULL AND block IS NOT NULL
