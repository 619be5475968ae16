-- uses: located_segments, nearby_shoots
SELECT row_id, eventid, category, count(DISTINCT segment_no) AS located_segments,
       count(DISTINCT case_row_id) FILTER (during) AS cases,
       min(created_time) FILTER (during) AS first_case_time,
       if(min(start_time) < '2023-08-08', NULL, count(DISTINCT case_row_id) FILTER (earlier))
           AS week_before
FROM located_segments
LEFT JOIN (SELECT permit_row_id, case_row_id, created_time,
                  created_time BETWEEN start_time AND end_time AS during,
                  created_time + INTERVAL 7 DAY BETWEEN start_time AND end_time AS earlier
           FROM nearby_shoots) ON permit_row_id = row_id
GROUP BY row_id, eventid, category
