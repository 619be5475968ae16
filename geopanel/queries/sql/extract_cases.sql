-- uses: feed_cases
SELECT row_id, unique_key, created_date, closed_date, agency, agency_name, complaint_type,
       descriptor, location_type, x_coordinate_state_plane, y_coordinate_state_plane,
       latitude, longitude
FROM feed_cases
WHERE lost IS NULL OR lost = 'bad_location'
