-- uses: timed_permits
SELECT * EXCLUDE (items),
       string_split(segment, 'between') AS halves,
       string_split(halves[2], 'and') AS ends,
       len(halves) = 2 AND len(ends) = 2 AS parsed,
       if(parsed, trim(halves[1], ' '), NULL) AS main_street,
       if(parsed, trim(ends[1], ' '), NULL) AS from_street,
       if(parsed, trim(ends[2], ' '), NULL) AS to_street
FROM (SELECT *, unnest(items) AS segment, generate_subscripts(items, 1)::int AS segment_no,
             len(items)::int AS segment_count
      FROM timed_permits)
