-- uses: named_nodes, street_intersections
WITH slots AS (
    SELECT nodeid, x, y, unnest(names) AS name, generate_subscripts(names, 1) AS slot
    FROM named_nodes SEMI JOIN street_intersections USING (nodeid)
    WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT a.name AS street_a, b.name AS street_b, a.nodeid, a.x, a.y
FROM slots AS a JOIN slots AS b ON a.nodeid = b.nodeid AND a.slot <> b.slot
