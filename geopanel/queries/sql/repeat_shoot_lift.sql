-- uses: filming_spells, activity_panel, block_filming_lift
SELECT boro, coalesce(number, 0)::int AS spell_no, count(*) AS block_days,
       sum(cases_311)::bigint AS cases, sum(baseline) AS expected,
       sum(cases_311) / nullif(sum(baseline), 0) AS lift
FROM activity_panel
JOIN block_filming_lift USING (boro, block)
LEFT JOIN (SELECT boro, block, first_date + unnest(range(days))::int AS date,
                  least(row_number() OVER (PARTITION BY boro, block ORDER BY first_date), 5)
                      AS number
           FROM filming_spells) USING (boro, block, date)
WHERE baseline IS NOT NULL
GROUP BY ALL
