SELECT to_timestamp(floor(epoch(ts) / 5) * 5) AS window_start,
       count(*) FILTER (op = 'fetch' AND status_code = 200) AS pages_fetched,
       count(*) FILTER (op = 'fetch' AND NOT ok) AS fetch_errors,
       count(*) FILTER (op = 'robots' AND NOT ok) AS robots_blocked,
       count(*) FILTER (op = 'upload' AND NOT ok) AS upload_errors,
       count(*) FILTER (op = 'download' AND NOT ok) AS download_errors,
       count(*) FILTER (op = 'parse' AND ok) AS pages_parsed,
       coalesce(sum(n_links) FILTER (op = 'parse' AND ok), 0)::BIGINT AS links_found
FROM punctual_events
GROUP BY 1
