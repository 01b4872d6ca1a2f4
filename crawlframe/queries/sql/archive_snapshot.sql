SELECT url, put_id, saved_at, sha256(body) AS body_sha256, body != latest_body AS changed_since
FROM (SELECT *, first(body) OVER (PARTITION BY url ORDER BY saved_at DESC, put_id DESC) AS latest_body FROM page_store)
WHERE saved_at <= (SELECT max(saved_at) - INTERVAL 168 HOUR FROM page_store)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY saved_at DESC, put_id DESC) = 1
