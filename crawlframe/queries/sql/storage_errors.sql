SELECT op, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, count(*) AS n_calls,
       count(*) FILTER (NOT ok) AS n_errors, n_errors / n_calls AS error_share
FROM log_events
WHERE op IN ('upload', 'download')
GROUP BY 1, 2
