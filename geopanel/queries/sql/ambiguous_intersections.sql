-- uses: intersection_lookup
SELECT street_a, street_b, count(DISTINCT nodeid) AS node_count, min(nodeid) AS chosen_node,
       max(away) AS spread_ft
FROM (SELECT *, sqrt((x - first(x) OVER pair) ** 2 + (y - first(y) OVER pair) ** 2) AS away
      FROM intersection_lookup WHERE street_a < street_b
      WINDOW pair AS (PARTITION BY street_a, street_b ORDER BY nodeid))
GROUP BY ALL
HAVING node_count > 1
