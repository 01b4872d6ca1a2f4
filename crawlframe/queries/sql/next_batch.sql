SELECT item_id, (row_number() OVER (ORDER BY item_id))::INT AS batch_pos, url, depth
FROM frontier f
WHERE NOT EXISTS (SELECT 1 FROM crawl_log e WHERE e.url = f.url AND e.ts >= f.enqueued_at)
ORDER BY item_id
LIMIT 500
