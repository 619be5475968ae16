-- uses: node_street_names, named_nodes
SELECT listed.*
FROM node_street_names AS listed JOIN named_nodes USING (nodeid)
WHERE name_count > 1
  AND len(list_filter(names, lambda name:
          regexp_matches(name, '(BOUNDARY|BNDY|SHORELINE|FOOTBRIDGE)$'))) = 0
