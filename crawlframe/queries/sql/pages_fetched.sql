SELECT *, (sum(n_fetched) OVER (PARTITION BY node ORDER BY hour_start))::BIGINT AS running_total
FROM (
    SELECT node, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, count(*) AS n_fetched
    FROM log_events
    WHERE op = 'fetch' AND status_code = 200
    GROUP BY ALL
)
