SELECT store_key, put_id, url, saved_at, sha256(body) AS body_sha256, n_writes FROM current_objects
