SELECT host, arg_min(scheme, item_id) || '://' || host || '/robots.txt' AS robots_url, count(*) AS n_items
FROM frontier JOIN parsed_urls USING (url)
WHERE scheme IN ('http', 'https') AND host != '' AND host NOT IN (SELECT host FROM robots_files)
GROUP BY host
