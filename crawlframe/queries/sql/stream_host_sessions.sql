WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY host ORDER BY ts) + INTERVAL 60 SECOND, true) AS opens
    FROM punctual_events
    WHERE op = 'fetch' AND host IS NOT NULL
)
SELECT host, min(ts) AS started_at, max(ts) AS last_at, count(*) AS n_fetches, count(*) FILTER (NOT ok) AS n_failed
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY host ORDER BY ts) AS visit FROM marked)
GROUP BY host, visit
