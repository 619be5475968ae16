-- uses: feed_cases, timed_permits, extract_permits, permit_segments, segment_midpoints
SELECT 'cases' AS feed, row_id, NULL::int AS segment_no, lost AS reason
FROM feed_cases WHERE lost IN ('bad_time', 'bad_location')
UNION ALL SELECT 'permits', row_id, NULL, 'bad_time'
FROM timed_permits WHERE start_time IS NULL OR end_time IS NULL
UNION ALL SELECT 'permits', row_id, NULL, 'no_text' FROM extract_permits WHERE parkingheld IS NULL
UNION ALL SELECT 'permits', row_id, segment_no, 'bad_segment' FROM permit_segments WHERE NOT parsed
UNION ALL SELECT 'permits', row_id, segment_no, 'not_located' FROM segment_midpoints WHERE x IS NULL
