-- uses: timed_permits
SELECT row_id, eventid, borough, category, start_time, end_time,
       len(items)::int AS segment_count, array_to_string(items, '|') AS segments
FROM timed_permits
WHERE inside AND parkingheld IS NOT NULL
