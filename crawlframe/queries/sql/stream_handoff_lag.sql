SELECT u.event_id, u.url, (epoch_us(min(d.ts)) - epoch_us(u.ts)) // 1000 AS lag_ms, lag_ms IS NULL AS stalled
FROM punctual_events u
LEFT JOIN punctual_events d ON d.op = 'download' AND d.url = u.url AND d.ts BETWEEN u.ts AND u.ts + INTERVAL 5 MINUTE
WHERE u.op = 'upload' AND u.ok AND u.url IS NOT NULL
GROUP BY u.event_id, u.url, u.ts
