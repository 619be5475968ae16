-- uses: case_versions
SELECT unnest(now.fields),
       CASE WHEN now.fetch_id IS NULL THEN 'kept' WHEN was.unique_key IS NULL THEN 'inserted'
            WHEN was.fields IS DISTINCT FROM now.fields THEN 'updated' ELSE 'unchanged'
       END AS action
FROM case_versions AS now
LEFT JOIN (SELECT * FROM case_versions WHERE was_current) AS was ON was.unique_key = now.unique_key
WHERE now.is_current
