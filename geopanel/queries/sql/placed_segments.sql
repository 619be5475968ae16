-- uses: intersection_lookup, listed_segments
WITH firsts AS (
    SELECT * FROM intersection_lookup
    QUALIFY row_number() OVER (PARTITION BY street_a, street_b ORDER BY nodeid) = 1)
SELECT s.*, a.nodeid AS from_node, b.nodeid AS to_node, (a.x + b.x) / 2 AS x, (a.y + b.y) / 2 AS y,
       a.x AS from_x, a.y AS from_y, b.x AS to_x, b.y AS to_y,
       inside AND segment_count >= 2 AS eligible
FROM listed_segments AS s
LEFT JOIN firsts AS a ON a.street_a = main_street AND a.street_b = from_street
LEFT JOIN firsts AS b ON b.street_a = main_street AND b.street_b = to_street
WHERE parsed
