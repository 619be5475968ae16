-- uses: good_fetches
WITH pages AS (
    SELECT * FROM good_fetches
    WHERE page_size > 0 AND page_offset >= 0 AND page_offset % page_size = 0
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY pull_id, resource, page_size, page_offset))
SELECT * FROM pages
QUALIFY page_offset = page_size * count(*) FILTER (len(items) >= page_size) OVER (
    PARTITION BY pull_id, resource, page_size ORDER BY page_offset
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
