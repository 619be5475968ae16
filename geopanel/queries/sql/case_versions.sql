-- uses: timed_cases
SELECT *,
       row_number() OVER (PARTITION BY unique_key ORDER BY row_id DESC NULLS LAST) = 1
           AND row_id IS NOT NULL AS was_current,
       row_number() OVER (PARTITION BY unique_key
                          ORDER BY fetch_id DESC NULLS LAST, record_no DESC, row_id DESC) = 1
           AS is_current,
       struct_pack(unique_key, created_date, closed_date, agency, agency_name, complaint_type,
                   descriptor, location_type, x_coordinate_state_plane, y_coordinate_state_plane,
                   latitude, longitude) AS fields
FROM timed_cases
WHERE unique_key IS NOT NULL
