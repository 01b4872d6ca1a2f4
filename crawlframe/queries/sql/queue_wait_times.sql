WITH pushes AS (
    SELECT queue_name, entry_id, min(ts) AS pushed_at FROM queue_events WHERE delta > 0 GROUP BY ALL
), waits AS (
    SELECT p.queue_name, pushed_at, (epoch_us(min(e.ts)) - epoch_us(pushed_at)) // 1000 AS wait_ms
    FROM pushes p
    LEFT JOIN queue_events e
        ON e.queue_name = p.queue_name AND e.entry_id = p.entry_id AND e.delta < 0 AND e.ts >= pushed_at
    GROUP BY p.queue_name, p.entry_id, pushed_at
)
SELECT queue_name, to_timestamp(floor(epoch(pushed_at) / 3600) * 3600) AS hour_start,
       count(*) AS n_entries, count(*) - count(wait_ms) AS n_waiting,
       list(wait_ms ORDER BY wait_ms NULLS LAST)[(count(wait_ms) + 1) // 2] AS p50_ms,
       list(wait_ms ORDER BY wait_ms NULLS LAST)[(19 * count(wait_ms) + 19) // 20] AS p95_ms,
       max(wait_ms) AS max_ms
FROM waits
GROUP BY 1, 2
