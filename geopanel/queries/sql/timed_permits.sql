SELECT *,
       if(regexp_full_match(startdatetime, time_form), try_cast(startdatetime AS timestamp), NULL)
           AS start_time,
       if(regexp_full_match(enddatetime, time_form), try_cast(enddatetime AS timestamp), NULL)
           AS end_time,
       coalesce(start_time::date >= '2023-08-01' AND end_time::date <= '2023-10-31', false)
           AS inside,
       list_transform(
           string_split(regexp_replace(parkingheld, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ','),
           lambda item: trim(item, ' ')) AS items
FROM (SELECT *, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?' AS time_form
      FROM film_permits)
