-- uses: good_fetches
SELECT pull_id, fetch_id, record_no,
       r ->> 'eventid' AS eventid, r ->> 'eventtype' AS eventtype,
       r ->> 'startdatetime' AS startdatetime, r ->> 'enddatetime' AS enddatetime,
       r ->> 'enteredon' AS enteredon, r ->> 'eventagency' AS eventagency,
       r ->> 'parkingheld' AS parkingheld, r ->> 'borough' AS borough,
       r ->> 'category' AS category, r ->> 'subcategoryname' AS subcategoryname
FROM (SELECT pull_id, fetch_id, generate_subscripts(items, 1)::int AS record_no, unnest(items) AS r,
             '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?' AS time_form
      FROM good_fetches WHERE resource = 'permits')
WHERE regexp_full_match(startdatetime, time_form) AND regexp_full_match(enddatetime, time_form)
  AND try_cast(startdatetime AS timestamp)::date >= '2023-08-01'
  AND try_cast(enddatetime AS timestamp)::date <= '2023-10-31'
