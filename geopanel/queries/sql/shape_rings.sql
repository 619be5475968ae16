-- uses: map_features, outline_features
WITH texts AS (
    SELECT shape, if(json_valid(geometry), geometry, NULL)::json AS g
    FROM (SELECT shape, geometry FROM map_features
          UNION ALL SELECT shape, geometry FROM outline_features)),
nested AS (
    SELECT shape, CASE g ->> 'type'
        WHEN 'Polygon' THEN [try_cast(g -> 'coordinates' AS double[][][])]
        WHEN 'MultiPolygon' THEN try_cast(g -> 'coordinates' AS double[][][][]) END AS polygons
    FROM texts),
parts AS (
    SELECT shape, generate_subscripts(polygons, 1) AS part, unnest(polygons) AS rings
    FROM nested
    WHERE list_min(list_transform(polygons, lambda p: coalesce(len(p), 0))) > 0)
SELECT *
FROM (SELECT shape, part, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring
      FROM parts)
QUALIFY bool_and(coalesce(
    len(ring) >= 4 AND ring[1][1:2] = ring[-1][1:2]
    AND len(list_filter(ring, lambda p: isfinite(p[1]) AND isfinite(p[2]))) = len(ring), false))
    OVER (PARTITION BY shape)
