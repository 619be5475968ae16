-- uses: ingest_case_pages
SELECT *,
       if(regexp_full_match(created_date, time_form), try_cast(created_date AS timestamp), NULL)
           AS created_time,
       if(regexp_full_match(closed_date, time_form), try_cast(closed_date AS timestamp), NULL)
           AS closed_time,
       created_time::date AS date,
       if(regexp_full_match(x_coordinate_state_plane, number_form),
          try_cast(x_coordinate_state_plane AS double), NULL) AS x,
       if(regexp_full_match(y_coordinate_state_plane, number_form),
          try_cast(y_coordinate_state_plane AS double), NULL) AS y,
       CASE WHEN created_time IS NULL THEN 'bad_time'
            WHEN date NOT BETWEEN '2023-08-01' AND '2023-10-31' THEN 'outside_window'
            WHEN agency IS NULL OR agency NOT IN ('NYPD', 'DOT', 'DSNY') THEN 'other_agency'
            WHEN complaint_type IS NULL OR complaint_type IN (
                'Encampment', 'Panhandling', 'Bike/Roller/Skate Chronic', 'Snow or Ice',
                'Drug Activity') THEN 'excluded_type'
            WHEN NOT coalesce(isfinite(x) AND isfinite(y), false) THEN 'bad_location'
       END AS lost
FROM (SELECT *, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?' AS time_form,
             ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS number_form
      FROM (SELECT * FROM service_requests UNION ALL BY NAME SELECT * FROM ingest_case_pages))
