-- uses: case_points
WITH gaps AS (
    SELECT *, created_time > lag(created_time) OVER (
        PARTITION BY x, y, complaint_type ORDER BY created_time) + INTERVAL 2 HOUR AS opens
    FROM (SELECT DISTINCT * FROM case_points))
SELECT min(row_id) AS lowest_row_id, x, y, complaint_type,
       min(created_time) AS first_time, max(created_time) AS last_time, count(*) AS cases
FROM (SELECT *, count(*) FILTER (opens) OVER (
          PARTITION BY x, y, complaint_type ORDER BY created_time) AS burst
      FROM gaps)
GROUP BY x, y, complaint_type, burst
HAVING cases >= 3
