SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY url, attempt ORDER BY response_id) = 1
