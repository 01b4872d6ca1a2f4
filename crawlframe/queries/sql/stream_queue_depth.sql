SELECT queue_name, count(*) FILTER (delta > 0) AS n_pushed, count(*) FILTER (delta < 0) AS n_popped,
       sum(delta)::BIGINT AS depth, count(DISTINCT entry_id) FILTER (is_waiting) AS n_waiting,
       min(ts) FILTER (is_waiting) AS oldest_waiting_at
FROM (
    SELECT *, delta > 0 AND min(delta) OVER (PARTITION BY queue_name, entry_id) >= 0 AS is_waiting
    FROM (SELECT DISTINCT * FROM queue_events)
)
GROUP BY queue_name
