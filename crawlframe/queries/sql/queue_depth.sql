SELECT *, (sum(net_change) OVER (PARTITION BY queue_name ORDER BY interval_end))::BIGINT AS depth
FROM (
    SELECT queue_name, to_timestamp(floor(epoch(ts) / 5) * 5 + 5) AS interval_end, sum(delta)::BIGINT AS net_change
    FROM (SELECT DISTINCT * FROM queue_events)
    GROUP BY ALL
)
