-- uses: near_blocks, block_calendar, feed_cases, located_segments, timed_permits
WITH counted AS (
    SELECT DISTINCT x, y, true AS counts
    FROM near_blocks JOIN block_calendar USING (boro, block) WHERE boro_cd IS NOT NULL),
fates AS (
    SELECT 'cases' AS feed, coalesce(lost, if(counts, 'counted', 'no_block')) AS fate
    FROM feed_cases LEFT JOIN counted USING (x, y)
    UNION ALL
    SELECT 'permits', CASE
        WHEN start_time IS NULL OR end_time IS NULL THEN 'bad_time'
        WHEN NOT inside THEN 'outside_window'
        WHEN parkingheld IS NULL THEN 'no_text'
        WHEN len(items) = 1 THEN 'single_segment'
        WHEN row_id NOT IN (SELECT row_id FROM located_segments) THEN 'not_located'
        WHEN end_time::date < start_time::date THEN 'no_days'
        WHEN row_id NOT IN (SELECT row_id FROM located_segments JOIN counted USING (x, y))
            THEN 'no_block'
        ELSE 'counted' END
    FROM timed_permits)
SELECT feed, fate, count(*) AS row_count FROM fates GROUP BY ALL
