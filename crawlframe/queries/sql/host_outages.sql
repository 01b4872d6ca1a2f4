WITH runs AS (
    SELECT *, lead(ts) OVER in_order AS next_ts, row_number() OVER in_order AS place,
           place - row_number() OVER (PARTITION BY host, ok ORDER BY ts, event_id) AS run
    FROM log_events
    WHERE op = 'fetch' AND host IS NOT NULL
    WINDOW in_order AS (PARTITION BY host ORDER BY ts, event_id)
)
SELECT arg_min(event_id, place) AS first_event_id, host, min(ts) AS started_at, max(ts) AS last_failed_at,
       count(*) AS n_failures, coalesce(sum(duration_ms), 0)::BIGINT AS wasted_ms,
       last(next_ts ORDER BY place) AS recovered_at
FROM runs
WHERE NOT ok
GROUP BY host, run
HAVING count(*) >= 5
