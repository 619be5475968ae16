WITH files AS (SELECT file_id, if(json_valid(body), body, NULL)::json AS file FROM district_files),
accepted AS (
    SELECT file_id, json_extract(file, '$.features[*]') AS features
    FROM files
    WHERE (file ->> 'type') = 'FeatureCollection'
      AND coalesce(ends_with(file ->> '$.crs.properties.name', ':2263'), true)),
listed AS (
    SELECT file_id, generate_subscripts(features, 1)::int AS feature_no, unnest(features) AS feature
    FROM accepted)
SELECT file_id, feature_no, 'district ' || file_id || ' ' || feature_no AS shape,
       try_cast(feature ->> '$.properties.boro_cd' AS double) AS code,
       if(code = floor(code), try_cast(code AS bigint), NULL) AS boro_cd,
       feature ->> '$.properties.borough' AS borough, feature ->> 'geometry' AS geometry
FROM listed
