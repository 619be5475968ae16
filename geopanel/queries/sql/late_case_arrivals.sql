-- uses: feed_cases
WITH delays AS (
    SELECT date, (epoch_us(max(created_time) OVER (ORDER BY row_id)) - epoch_us(created_time)) / 1e6
               AS seconds
    FROM (SELECT DISTINCT row_id, date, created_time FROM feed_cases WHERE date IS NOT NULL))
SELECT date, count(*) AS cases, count(*) FILTER (seconds > 3600) AS late_1_hour,
       count(*) FILTER (seconds > 86400) AS late_1_day,
       count(*) FILTER (seconds > 604800) AS late_7_days,
       floor(max(seconds))::bigint AS max_delay_seconds
FROM delays
GROUP BY date
