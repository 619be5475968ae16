-- uses: followed_pages, pull_audit
SELECT pull_id, fetch_id, record_no,
       r ->> 'unique_key' AS unique_key, r ->> 'created_date' AS created_date,
       r ->> 'closed_date' AS closed_date, r ->> 'agency' AS agency,
       r ->> 'agency_name' AS agency_name, r ->> 'complaint_type' AS complaint_type,
       r ->> 'descriptor' AS descriptor, r ->> 'location_type' AS location_type,
       r ->> 'x_coordinate_state_plane' AS x_coordinate_state_plane,
       r ->> 'y_coordinate_state_plane' AS y_coordinate_state_plane,
       r ->> 'latitude' AS latitude, r ->> 'longitude' AS longitude
FROM (SELECT pull_id, fetch_id, generate_subscripts(items, 1)::int AS record_no, unnest(items) AS r
      FROM followed_pages JOIN pull_audit USING (pull_id, resource, page_size)
      WHERE complete AND resource = 'cases')
