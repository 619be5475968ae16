-- uses: keyed_labels, street_name_map
SELECT nodeid, list(full_stname) AS names,
       any_value(if(isfinite(shape.x), shape.x, NULL)) AS x,
       any_value(if(isfinite(shape.y), shape.y, NULL)) AS y
FROM keyed_labels
JOIN street_name_map USING (shortstreet)
JOIN street_nodes ON nodeid = node_number
GROUP BY nodeid
