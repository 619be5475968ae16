WITH openings AS (
    SELECT *, [startdatetime, enddatetime, parkingheld] AS tracked
    FROM (SELECT DISTINCT * FROM film_permits WHERE eventid IS NOT NULL)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY eventid ORDER BY row_id))
SELECT eventid, (row_number() OVER permit)::int AS version_no, row_id AS from_row_id,
       lead(row_id) OVER permit AS to_row_id, to_row_id IS NULL AS is_current,
       startdatetime, enddatetime, parkingheld
FROM openings
WINDOW permit AS (PARTITION BY eventid ORDER BY row_id)
