-- uses: placed_segments, intersection_lookup
WITH misses AS (
    SELECT row_id, main_street, unnest([from_street, to_street]) AS cross_street,
           unnest([from_node, to_node]) AS node
    FROM placed_segments WHERE eligible),
known AS (SELECT street_a FROM intersection_lookup WHERE street_a IS NOT NULL)
SELECT main_street, cross_street, count(*) AS mentions, count(DISTINCT row_id) AS permits,
       if(main_street IN (FROM known),
          if(cross_street IN (FROM known), 'never_meet', 'cross_unknown'),
          if(cross_street IN (FROM known), 'main_unknown', 'both_unknown')) AS reason
FROM misses
WHERE node IS NULL
GROUP BY main_street, cross_street
