-- uses: good_fetches
WITH sent AS (SELECT resource, pull_id, page_offset, unnest(items) AS r FROM good_fetches),
fields AS (
    SELECT *, unnest(json_keys(r)) AS field, unnest(json_type(r, '$.*')) AS kind
    FROM (SELECT *, count(*) OVER (PARTITION BY resource) AS total FROM sent)),
known AS (
    SELECT 'cases' AS resource, column_name FROM (DESCRIBE service_requests)
    UNION SELECT 'permits', column_name FROM (DESCRIBE film_permits))
SELECT resource, field,
       field <> 'row_id' AND (resource, field) IN (SELECT * FROM known) AS declared,
       count(*) AS records, count(*) FILTER (kind = 'NULL') AS null_values,
       max(total) - count(*) AS absent,
       count(DISTINCT pull_id) - count(DISTINCT pull_id) FILTER (page_offset = 0) AS late_pulls
FROM fields
GROUP BY resource, field
