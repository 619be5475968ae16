-- uses: located_segments
WITH held AS (
    SELECT DISTINCT least(from_node, to_node) AS node_low,
           greatest(from_node, to_node) AS node_high, row_id, start_time, end_time
    FROM located_segments WHERE start_time < end_time),
spans AS (
    SELECT *, epoch_us(lead(moment) OVER (PARTITION BY node_low, node_high ORDER BY moment))
              - epoch_us(moment) AS micros
    FROM (SELECT DISTINCT node_low, node_high, unnest([start_time, end_time]) AS moment FROM held)),
levels AS (
    SELECT node_low, node_high, moment, micros, count(*) AS total,
           count(*) FILTER (start_time <= moment AND moment < end_time) AS level
    FROM spans JOIN held USING (node_low, node_high) GROUP BY ALL)
SELECT node_low, node_high, max(total) AS holds, max(level) AS peak_holds,
       first(moment ORDER BY level DESC, moment) AS peak_time,
       (sum(micros) FILTER (level >= 1) // 1000000)::bigint AS held_seconds,
       coalesce(sum(micros) FILTER (level >= 2) // 1000000, 0)::bigint AS shared_seconds
FROM levels
GROUP BY ALL
