WITH tried AS (
    SELECT *, coalesce(min(attempt) FILTER (status_code = 200) OVER w, max(attempt) OVER w) AS deciding
    FROM first_captures
    WHERE attempt BETWEEN 0 AND 2
    WINDOW w AS (PARTITION BY url)
)
SELECT url, response_id, status_code IS NOT DISTINCT FROM 200 AS succeeded, status_code, error,
       (count(*) OVER so_far)::INT AS n_attempts, (sum(duration_ms) OVER so_far)::BIGINT AS total_ms
FROM tried
WINDOW so_far AS (PARTITION BY url ORDER BY attempt)
QUALIFY attempt = deciding
