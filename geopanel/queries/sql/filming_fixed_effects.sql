-- uses: activity_panel
WITH centred AS (
    SELECT boro, block, f,
           f - avg(f) OVER one_block - avg(f) OVER one_date + avg(f) OVER one_boro AS d,
           c - avg(c) OVER one_block - avg(c) OVER one_date + avg(c) OVER one_boro AS y
    FROM (SELECT *, (permits > 0)::int AS f, cases_311 AS c FROM activity_panel)
    WINDOW one_block AS (PARTITION BY boro, block), one_date AS (PARTITION BY boro, date),
           one_boro AS (PARTITION BY boro)),
slopes AS (
    SELECT boro, if(max(abs(d)) < 1e-12, NULL, sum(d * y) / sum(d * d)) AS effect
    FROM centred GROUP BY boro)
SELECT boro, count(*) AS blocks, sum(days)::bigint AS filming_days, effect,
       sqrt(sum(score * score)) / sum(dd) AS std_error
FROM (SELECT boro, effect, sum(f) AS days, sum(d * (y - effect * d)) AS score, sum(d * d) AS dd
      FROM centred JOIN slopes USING (boro) GROUP BY boro, block, effect)
GROUP BY boro, effect
