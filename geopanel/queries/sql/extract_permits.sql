-- uses: timed_permits
SELECT row_id, eventid, eventtype, startdatetime, enddatetime, enteredon, eventagency,
       parkingheld, borough, category, subcategoryname
FROM timed_permits
WHERE inside
