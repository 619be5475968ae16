-- uses: case_points, nearby_shoots
SELECT DISTINCT row_id, permit_row_id,
       (epoch_us(c.created_time) - epoch_us(start_time)) // 1000000 AS seconds_since_start,
       c.created_time <= end_time AS active
FROM case_points AS c
LEFT JOIN (SELECT * FROM nearby_shoots WHERE start_time <= created_time
           QUALIFY row_number() OVER (PARTITION BY case_row_id
                                      ORDER BY start_time DESC, permit_row_id DESC) = 1)
    ON case_row_id = row_id
