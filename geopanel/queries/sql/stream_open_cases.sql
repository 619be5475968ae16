-- uses: feed_cases
SELECT agency, date, count(*) AS cases, count(*) FILTER (closed_time IS NULL) AS open_cases
FROM (SELECT * FROM feed_cases WHERE unique_key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY row_id DESC) = 1)
WHERE date IS NOT NULL
GROUP BY ALL
