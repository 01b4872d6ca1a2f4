WITH marked AS (
    SELECT *, body IS DISTINCT FROM lag(body) OVER (PARTITION BY url ORDER BY saved_at, put_id) AS differs
    FROM page_store
), numbered AS (
    SELECT *, (sum(differs::INT) OVER (PARTITION BY url ORDER BY saved_at, put_id))::INT AS version FROM marked
)
SELECT url, version, min(saved_at) AS valid_from,
       lead(min(saved_at)) OVER (PARTITION BY url ORDER BY version) AS valid_to,
       count(*) AS n_captures, sha256(min(body)) AS body_sha256
FROM numbered
GROUP BY url, version
