-- uses: feed_cases
SELECT row_id, unique_key,
       translate(trim(agency, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
           AS agency,
       floor((epoch_us(closed_time) - epoch_us(created_time)) / 1e6)::bigint AS open_seconds
FROM feed_cases
WHERE created_time IS NOT NULL
