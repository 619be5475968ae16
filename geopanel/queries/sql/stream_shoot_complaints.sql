-- uses: nearby_shoots
SELECT permit_row_id, case_row_id, created_time, complaint_type, distance_ft
FROM nearby_shoots
WHERE created_time BETWEEN start_time AND end_time
