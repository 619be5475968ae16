-- uses: permit_segments, intersection_lookup, street_name_map
WITH spelled AS (
    SELECT row_id, segment_no, string_split(upper(segment), ' ') AS words,
           list_position(words, 'BETWEEN') AS i, words[i + 1:] AS rest,
           list_position(rest, 'AND') AS j,
           len(list_filter(words, lambda w: w = 'BETWEEN')) = 1
               AND len(list_filter(rest, lambda w: w = 'AND')) = 1 AS readable,
           if(readable, array_to_string(words[:i - 1], ' '), NULL) AS main,
           array_to_string(rest[:j - 1], ' ') AS one, array_to_string(rest[j + 1:], ' ') AS two
    FROM permit_segments),
meanings AS (
    SELECT upper(street_a) AS piece, upper(street_a) AS name FROM intersection_lookup
    UNION SELECT upper(shortstreet), upper(full_stname) FROM street_name_map),
firsts AS (
    SELECT a.piece AS a, b.piece AS b, min(nodeid) AS nodeid,
           arg_min(x, nodeid) AS x, arg_min(y, nodeid) AS y
    FROM intersection_lookup
    JOIN meanings AS a ON a.name = upper(street_a) AND a.piece <> ''
    JOIN meanings AS b ON b.name = upper(street_b) AND b.piece <> ''
    GROUP BY ALL)
SELECT row_id, segment_no, readable, f.nodeid AS from_node, t.nodeid AS to_node,
       (f.x + t.x) / 2 AS x, (f.y + t.y) / 2 AS y
FROM spelled
LEFT JOIN firsts AS f ON f.a = main AND f.b = one
LEFT JOIN firsts AS t ON t.a = main AND t.b = two
