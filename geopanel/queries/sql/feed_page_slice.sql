SELECT feed_offset, 250 + (feed_offset - 250) // 100 * 100 AS page_start,
       row_id, unique_key, created_date
FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS feed_offset FROM service_requests)
WHERE feed_offset >= 250 AND page_start / 100 < 12
