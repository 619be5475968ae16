-- uses: shooting_day_locations
SELECT DISTINCT eventid, segment_no, date, row_id, x, y
FROM shooting_day_locations
WHERE row_id IN (SELECT max(row_id) FROM film_permits WHERE eventid IS NOT NULL GROUP BY eventid)
