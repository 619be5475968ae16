-- uses: activity_panel, block_neighbours
WITH RECURSIVE filmed AS (SELECT * FROM activity_panel WHERE permits > 0),
reached(date, origin, boro, block) AS (
    SELECT date, [boro, block], boro, block FROM filmed
    UNION
    SELECT r.date, origin, f.boro, f.block
    FROM reached AS r JOIN block_neighbours USING (boro, block)
    JOIN filmed AS f ON f.date = r.date AND f.boro = neighbour_boro AND f.block = neighbour_block)
SELECT date, zone[1]::int AS boro, zone[2] AS block, count(*) AS blocks,
       count(DISTINCT boro_cd) AS districts,
       sum(permits)::bigint AS permits, sum(cases_311)::bigint AS cases_311
FROM filmed
JOIN (SELECT date, boro, block, min(origin) AS zone FROM reached GROUP BY ALL)
    USING (date, boro, block)
GROUP BY date, zone
