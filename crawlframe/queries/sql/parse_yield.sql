SELECT coalesce(host, '') AS host, make_timestamp(epoch_us(ts))::DATE AS day, count(*) AS pages_parsed,
       coalesce(sum(n_links), 0)::BIGINT AS links_found, count(*) FILTER (n_links = 0) AS linkless_pages
FROM log_events
WHERE op = 'parse' AND ok
GROUP BY 1, 2
