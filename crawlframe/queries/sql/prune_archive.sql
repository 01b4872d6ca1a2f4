WITH judged AS (
    SELECT *,
           coalesce(
               lead(saved_at) OVER (PARTITION BY url, store_key ORDER BY saved_at, put_id)
                   > max(saved_at) OVER () - INTERVAL 168 HOURS,
               true
           ) AS kept
    FROM page_store
)
SELECT put_id, url, store_key, saved_at, kept, octet_length(body) AS n_bytes,
       if(kept, sha256(body), NULL) AS body_sha256
FROM judged
