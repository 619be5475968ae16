-- uses: keyed_labels, street_name_map, named_nodes
SELECT issue, value, count(*) AS row_count
FROM (SELECT 'unknown_node' AS issue, node_text AS value
      FROM keyed_labels ANTI JOIN street_nodes ON nodeid = node_number
      UNION ALL SELECT 'unknown_name', shortstreet
      FROM keyed_labels ANTI JOIN street_name_map USING (shortstreet)
      UNION ALL SELECT 'unnamed_node', nodeid::varchar
      FROM street_nodes ANTI JOIN named_nodes USING (nodeid)
      UNION ALL SELECT 'no_position', nodeid::varchar
      FROM street_nodes WHERE NOT coalesce(isfinite(shape.x) AND isfinite(shape.y), false))
GROUP BY ALL
