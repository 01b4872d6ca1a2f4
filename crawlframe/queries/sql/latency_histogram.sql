SELECT node, op, le, count(*) FILTER (duration_ms <= le::DOUBLE) AS bucket_count,
       count(*) AS total_count, sum(duration_ms)::BIGINT AS sum_ms
FROM (
    SELECT *, unnest(['5', '10', '25', '50', '100', '250', '500', '1000', '2500', '5000', '10000', '+Inf']) AS le
    FROM log_events
)
WHERE duration_ms IS NOT NULL AND (op IN ('fetch', 'upload', 'download') OR (op = 'parse' AND ok))
GROUP BY node, op, le
