-- uses: good_fetches, followed_pages
SELECT f.pull_id, f.resource, f.page_size,
       coalesce(bool_or(len(p.items) < f.page_size), false) AS complete,
       count(p.fetch_id) AS pages, coalesce(sum(len(p.items)), 0)::bigint AS records,
       if(complete, NULL, pages * f.page_size) AS next_offset,
       count(*) AS fetches, count(*) - count(g.fetch_id) AS bad_fetches
FROM feed_pages AS f
LEFT JOIN good_fetches AS g ON g.fetch_id = f.fetch_id
LEFT JOIN followed_pages AS p ON p.fetch_id = f.fetch_id
GROUP BY f.pull_id, f.resource, f.page_size
