SELECT DISTINCT claim_id, c.url, store_key, depth,
       CASE WHEN o.url IS NULL THEN 'download_error' WHEN o.url = c.url THEN 'loaded' ELSE 'overwritten' END AS status,
       octet_length(body) AS n_bytes, sha256(body) AS body_sha256
FROM claim_checks c LEFT JOIN current_objects o USING (store_key)
