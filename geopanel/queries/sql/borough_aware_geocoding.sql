-- uses: intersection_lookup, shape_distances, outline_features, located_segments
WITH locals AS (
    SELECT street_a, street_b, upper(trim(borough, ' ')) AS label, min(nodeid) AS nodeid,
           arg_min(x, nodeid) AS x, arg_min(y, nodeid) AS y
    FROM intersection_lookup JOIN shape_distances USING (x, y) JOIN outline_features USING (shape)
    WHERE distance <= 200 GROUP BY ALL)
SELECT row_id, segment_no,
       coalesce(f.nodeid, s.from_node) AS from_node, coalesce(t.nodeid, s.to_node) AS to_node,
       (coalesce(f.x, from_x) + coalesce(t.x, to_x)) / 2 AS x,
       (coalesce(f.y, from_y) + coalesce(t.y, to_y)) / 2 AS y,
       coalesce(f.nodeid <> s.from_node OR t.nodeid <> s.to_node, false) AS moved
FROM (SELECT *, upper(trim(borough, ' ')) AS label FROM located_segments) AS s
LEFT JOIN locals AS f ON f.label = s.label AND f.street_a = main_street AND f.street_b = from_street
LEFT JOIN locals AS t ON t.label = s.label AND t.street_a = main_street AND t.street_b = to_street
