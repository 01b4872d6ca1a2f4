SELECT coalesce(host, '') AS host, count(*) AS n_checked, count(*) FILTER (NOT ok) AS n_blocked,
       n_blocked / n_checked AS blocked_share
FROM log_events
WHERE op = 'robots'
GROUP BY 1
