SELECT coalesce(host, '') AS host, coalesce(status_code, 0) AS status_code, coalesce(error_type, '') AS error_type,
       count(*) AS n_errors, count(DISTINCT url) AS n_urls, max(ts) AS last_at
FROM log_events
WHERE op = 'fetch' AND NOT ok
GROUP BY 1, 2, 3
