SELECT q.url, coalesce(attempt, 0) AS attempt, depth, attempt IS NOT NULL AS captured,
       CASE WHEN r.attempt IS NULL THEN 404 ELSE status_code END AS status_code,
       content_type, sha256(body) AS body_sha256, error
FROM (SELECT url, min(depth) AS depth FROM frontier GROUP BY url) q
LEFT JOIN first_captures r ON r.url = q.url AND r.attempt BETWEEN 0 AND 2
