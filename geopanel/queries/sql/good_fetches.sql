SELECT * EXCLUDE (body, page), json_extract(page, '$[*]') AS items
FROM (SELECT *, if(json_valid(body), body, NULL)::json AS page FROM feed_pages)
WHERE http_status = 200 AND json_type(page) = 'ARRAY'
  AND len(list_filter(json_type(page, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
