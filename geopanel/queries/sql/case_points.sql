-- uses: feed_cases
SELECT row_id, unique_key, agency, complaint_type, created_time, date, x, y
FROM feed_cases
WHERE lost IS NULL
