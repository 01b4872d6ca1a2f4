SELECT *, count(*) OVER (PARTITION BY store_key) AS n_writes
FROM page_store
QUALIFY row_number() OVER (PARTITION BY store_key ORDER BY saved_at DESC, put_id DESC) = 1
