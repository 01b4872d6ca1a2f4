SELECT host, to_timestamp((floor(epoch(ts) / 60) - minutes_back) * 60) AS window_start, count(*) AS n_fetches,
       count(*) FILTER (NOT ok) AS n_failed, count(*) FILTER (status_code IN (429, 503)) AS n_throttled
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM punctual_events)
WHERE op = 'fetch' AND host IS NOT NULL
GROUP BY 1, 2
HAVING n_fetches >= 10 AND 2 * n_failed >= n_fetches
