-- uses: activity_panel
WITH starts AS (
    SELECT boro, block, date AS onset FROM activity_panel
    QUALIFY permits > 0 AND date BETWEEN '2023-08-08' AND '2023-10-24' AND 0 = sum(permits) OVER (
        PARTITION BY boro, block ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT boro, (date - onset)::int AS day_offset, count(*) AS onsets, sum(cases_311)::bigint AS cases,
       avg(cases_311) AS mean_cases, count(*) FILTER (permits > 0) AS filming
FROM starts JOIN activity_panel USING (boro, block)
WHERE abs(date - onset) <= 7
GROUP BY ALL
