-- uses: located_segments, study_days
SELECT row_id, eventid, segment_no, date, x, y
FROM located_segments JOIN study_days ON date BETWEEN start_time::date AND end_time::date
