-- uses: listed_segments
SELECT row_id, eventid, segment_no, segment_count, segment, parsed,
       main_street, from_street, to_street
FROM listed_segments
WHERE inside
