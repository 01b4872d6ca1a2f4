SELECT url, 0 AS depth, count(*) AS times_listed, url NOT IN (SELECT v.url FROM visited v) AS admitted
FROM (SELECT unnest(string_split(urls, ',')) AS url FROM start_urls)
WHERE url != ''
GROUP BY url
